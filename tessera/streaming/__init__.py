"""Structured Streaming versions of the incremental analyses."""
