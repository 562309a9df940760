"""Structured Streaming jobs over the request and upload tables."""
