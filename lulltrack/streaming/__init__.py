"""Structured Streaming jobs that write their results to stored tables and recover on restart."""
