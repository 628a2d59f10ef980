"""Structured Streaming jobs that incrementally update tables as logs and events arrive."""
