"""Structured Streaming variants of the ingest and monitoring jobs."""
