"""Batch jobs that read source directories and write their results to storage."""
