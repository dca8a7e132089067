"""Structured Streaming jobs. Each takes a streaming DataFrame, live or replayed."""
