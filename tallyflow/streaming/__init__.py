"""Structured Streaming pipelines: sources, word-stream operators, keyed state and runners."""
