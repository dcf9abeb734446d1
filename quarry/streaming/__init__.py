"""Structured Streaming jobs with checkpoints and batch-keyed, idempotent sinks."""
