"""Operators that prepare text, vectors and conversations as training data for language models."""
