"""Data sources: stored tables, live streams and tables replayed as streams."""
