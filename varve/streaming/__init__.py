"""Structured Streaming jobs. Each resumes from a checkpoint and is idempotent on batch replay."""
