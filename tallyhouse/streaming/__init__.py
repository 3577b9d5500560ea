"""Structured Streaming jobs for ingestion, live tables and alerts. Late-arriving events are never dropped."""
