"""Batch jobs that modify stored tables: loading, publishing, exporting and maintenance."""
