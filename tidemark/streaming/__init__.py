"""Structured Streaming jobs: log ingestion and live monitors of the message feed."""
