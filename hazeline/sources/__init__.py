"""Data sources and sinks: Parquet, CSV, message topics, relational databases and the weather service."""
