"""Readers for the landed tables and raw files (Parquet, CSV, JSON, Markdown)."""
