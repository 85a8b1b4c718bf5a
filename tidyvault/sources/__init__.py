"""Data I/O: table definitions, stored tables, input files and scratch space."""
