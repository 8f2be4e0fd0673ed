"""Streaming ingestion of newly arrived monthly files."""
