"""Idempotent batch jobs. Each takes paths, composes operators and writes its results."""
