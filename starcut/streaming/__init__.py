"""Structured Streaming jobs over the member message topic."""
