"""Structured Streaming jobs with checkpointing and exactly-once table writes."""
