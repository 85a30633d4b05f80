"""Checkpointed Structured Streaming jobs and the table maintenance they need."""
