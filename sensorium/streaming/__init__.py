"""Structured Streaming jobs and their idempotent batch sinks."""
