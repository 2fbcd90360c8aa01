"""Structured Streaming ingestion jobs and progress monitors."""
