"""Spark pipelines that turn a mobile network's raw call records and account changes into reports."""

__version__ = "0.1.0"
