"""Restartable Structured Streaming jobs that connect topics, operators and tables."""
