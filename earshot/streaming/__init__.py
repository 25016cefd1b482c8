"""Continuous loading and reports with Structured Streaming."""
