"""Incremental ingestion of yearly count files with Structured Streaming."""
