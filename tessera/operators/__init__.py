"""Reusable plan pieces: top-k per group, distributed global ranking, size-checked broadcast
and blocked cosine similarity."""
