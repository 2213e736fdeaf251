"""Structured Streaming jobs over raw tables arriving as files."""
