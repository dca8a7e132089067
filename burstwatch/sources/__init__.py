"""Data input and output: tables, topics, replays and sinks."""
