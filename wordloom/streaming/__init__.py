"""Structured Streaming jobs. Each stores its checkpoint and tables in one job directory and resumes from it."""
