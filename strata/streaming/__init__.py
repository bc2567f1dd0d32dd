"""Structured Streaming ingestion of landing folders into date-partitioned tables."""
