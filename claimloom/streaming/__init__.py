"""Incremental updates to stored tables, from scheduled batch runs or file streams."""
