"""Streaming jobs. Each starts a Structured Streaming query that resumes from its checkpoint."""
