"""Structured Streaming jobs that incrementally update date-partitioned tables as files arrive."""
