"""Readers and writers for input tables, dump formats, versioned tables and databases."""
