"""Structured Streaming ingestion into bronze and a report kept current per micro-batch."""
