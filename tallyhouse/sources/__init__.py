"""Readers and writers for input tables, job outputs, catalog tables, and delimited and XML files."""
