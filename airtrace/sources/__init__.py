"""Data sources and sinks: Parquet layers and tables, topics and the serving table."""
