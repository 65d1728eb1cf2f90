"""Structured Streaming jobs: activity-log ingestion and counts, chunked inventory merges."""
