"""Operators that prepare text, vectors and chat turns as training data for language models."""
