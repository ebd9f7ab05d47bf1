"""Structured Streaming jobs that keep usage measures current as rows arrive."""
