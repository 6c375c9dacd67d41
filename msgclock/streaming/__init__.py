"""Checkpointed Structured Streaming jobs and exactly-once per-batch sinks."""
