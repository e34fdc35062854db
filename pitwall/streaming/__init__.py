"""Structured Streaming ingestion of landing files, with restartable, exactly-once state."""
