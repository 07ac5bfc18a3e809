"""Structured Streaming jobs that process uploads from a landing zone."""
