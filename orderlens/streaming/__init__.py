"""Incremental cleaning and continuously updated counts with Structured Streaming."""
