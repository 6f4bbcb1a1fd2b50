"""Structured Streaming jobs that keep snapshot-derived tables current as exports arrive."""
