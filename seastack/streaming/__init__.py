"""Incremental, restartable jobs built on Structured Streaming."""
