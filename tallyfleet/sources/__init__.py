"""Data sources and sinks: Parquet, SQLite, log files, JSON and CSV."""
