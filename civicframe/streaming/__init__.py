"""Structured Streaming ingestion of sensor feeds."""
