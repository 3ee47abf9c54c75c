"""Structured Streaming jobs that each maintain one result incrementally."""
