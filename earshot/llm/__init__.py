"""Operators that prepare large document collections as training data."""
