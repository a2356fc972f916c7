"""Structured Streaming runners, stateful processors and idempotent sinks."""
