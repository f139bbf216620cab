"""Readers and writers for tables, CSV exports and versioned folders."""
