"""Readers and writers: stored tables, CSV and JSON dialects, catalog tables."""
