"""Data I/O: declared schemas, CSV extracts, databases, stored tables and scratch storage."""
