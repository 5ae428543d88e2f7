"""Streaming jobs that update stored tables from a landing directory exactly once, however late the data arrives."""
