"""Structured Streaming versions of the ingest, export and counting jobs."""
