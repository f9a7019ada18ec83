"""Idempotent incremental loads that update a table without a full rebuild."""
