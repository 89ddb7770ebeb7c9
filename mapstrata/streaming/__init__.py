"""Streaming jobs that incrementally update stored layers and tables from live feeds."""
