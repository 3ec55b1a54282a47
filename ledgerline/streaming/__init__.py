"""File-stream ingestion and streaming upserts with Structured Streaming."""
