"""Inputs and outputs: typed Parquet tables and streams, delimited text, frame files, topics,
sinks and replay-safe snapshot tables."""
