"""Readers and writers for input tables, stored results and release files."""
