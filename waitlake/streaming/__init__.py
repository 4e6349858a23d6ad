"""Structured Streaming jobs that process responses from a landing directory."""
