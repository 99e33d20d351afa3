"""Structured Streaming jobs: checkpointed state, change logs and exactly-once landing."""
