"""Incremental batch runs of the streaming jobs."""
