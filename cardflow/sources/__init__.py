"""Readers for message topics and the raw text archive."""
