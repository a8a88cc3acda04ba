"""Readers for typed tables, vendor files and folders of CSV files with differing headers."""
