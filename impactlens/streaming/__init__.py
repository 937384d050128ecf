"""Structured Streaming jobs that keep results current as activity arrives."""
