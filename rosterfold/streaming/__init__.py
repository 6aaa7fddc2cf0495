"""Structured Streaming versions of the jobs, reading from file sources."""
