"""Batch jobs, grouped by warehouse layer."""
