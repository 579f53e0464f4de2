"""Structured Streaming jobs that keep viewing metrics current as records arrive."""
