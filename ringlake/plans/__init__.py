"""Pipelines that load calls from the hot table through bronze and silver to gold."""
