"""Structured Streaming jobs over the transponder feed."""
