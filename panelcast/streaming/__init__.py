"""Incremental ingestion of store feed deliveries with Structured Streaming."""
