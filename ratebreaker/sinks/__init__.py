"""Sinks that write job output to external systems."""
