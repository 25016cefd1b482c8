"""Readers and writers: stored tables, raw export files and the warehouse layout."""
