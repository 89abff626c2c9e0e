"""Data sinks: Parquet or text folders, and HTTP receivers."""
