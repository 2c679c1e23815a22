"""Batch jobs that read from and write to caller-supplied storage paths."""
