"""Structured Streaming runners and streaming aggregations."""
