"""Structured Streaming jobs that incrementally update features, loans and scores."""
