"""Batch jobs. Each takes its inputs and an output folder, and commits its result atomically."""
