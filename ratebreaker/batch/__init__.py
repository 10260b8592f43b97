"""Batch jobs that write tables: backfills, incremental merges, ingestion and state maintenance."""
