"""Reusable DataFrame operators: per-group selection, windows, checks, merges."""
