"""Sources and sinks: broker- or file-backed topics, and Parquet tables."""
