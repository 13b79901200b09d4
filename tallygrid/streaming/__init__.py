"""Structured Streaming jobs that incrementally update the load's tables as deliveries arrive."""
