"""Structured Streaming routes: topic to Parquet, CSV files to Parquet, the
line-splitting producer, and running totals kept in checkpointed state."""
