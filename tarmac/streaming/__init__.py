"""Structured Streaming monitors over replayed flight events."""
