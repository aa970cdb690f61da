"""Readers and writers for tables, files and saved results."""
