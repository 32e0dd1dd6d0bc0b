"""Operators that prepare text for training language models, each a plain DataFrame function."""
