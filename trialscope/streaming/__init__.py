"""Structured Streaming jobs that keep clean events, counts, marts and engagement current."""
