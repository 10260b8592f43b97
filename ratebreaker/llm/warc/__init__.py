"""A Spark data source for web archives (WARC, ISO 28500), and deduplicated page archiving."""
