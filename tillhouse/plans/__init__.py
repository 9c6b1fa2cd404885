"""Batch jobs that load and maintain the star schema."""
