"""Idempotent batch jobs that write to tables or topics."""
