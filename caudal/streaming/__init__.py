"""Structured Streaming ingestion of feed publications into current tables."""
