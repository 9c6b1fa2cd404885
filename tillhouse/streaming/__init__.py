"""Structured Streaming jobs that update the warehouse incrementally as data arrives."""
