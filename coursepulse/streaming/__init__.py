"""Structured Streaming ingestion of export files as they land."""
