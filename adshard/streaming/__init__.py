"""Structured Streaming versions of the loading and monitoring jobs."""
