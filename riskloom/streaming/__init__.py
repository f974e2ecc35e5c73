"""Structured Streaming jobs over arrival-ordered landing folders."""
