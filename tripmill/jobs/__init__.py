"""Batch jobs that write their results to storage and are safe to rerun."""
