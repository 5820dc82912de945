"""Readers for the message log, the commit history and the record tables."""
