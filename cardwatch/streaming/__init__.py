"""Structured Streaming jobs and their idempotent epoch-keyed sinks."""
