"""Operators that prepare text, conversations and vectors for model training."""
