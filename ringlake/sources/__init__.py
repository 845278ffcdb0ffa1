"""Data sources and sinks: Parquet exports, topics, lake tables and job state."""
