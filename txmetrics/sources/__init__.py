"""I/O for tables, output directories, topics and scratch space."""
