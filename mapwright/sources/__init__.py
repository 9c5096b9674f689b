"""Readers and writers: the landing tables, CSV files and persisted tables."""
