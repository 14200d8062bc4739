"""Incremental jobs on Structured Streaming: file ingestion, schema evolution, CDC upkeep, medallion loads."""
