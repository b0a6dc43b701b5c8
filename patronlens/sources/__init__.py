"""Readers and writers for input tables, text files, reports and versioned tables."""
