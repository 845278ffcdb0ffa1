"""Structured Streaming jobs: topic consumers, live tables and alerts."""
