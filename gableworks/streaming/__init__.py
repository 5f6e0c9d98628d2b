"""Structured Streaming jobs that update tables as new deliveries arrive."""
