"""Idempotent batch jobs that read inputs, apply operators and write the results."""
