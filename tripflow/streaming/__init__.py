"""Structured Streaming versions of the ingest, merge and revenue jobs."""
