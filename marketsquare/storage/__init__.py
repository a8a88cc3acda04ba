"""Atomically committed outputs, and scratch storage that survives executor loss."""
