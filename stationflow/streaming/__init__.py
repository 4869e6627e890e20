"""Structured Streaming jobs: checkpointed loading, merging and monitoring of arriving files."""
