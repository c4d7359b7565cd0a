"""Batch jobs that write files and tables. All are safe to rerun after an interruption."""
