"""Structured Streaming jobs: the resumable consumer and incrementally maintained views."""
