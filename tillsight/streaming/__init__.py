"""Structured Streaming jobs over till export files."""
