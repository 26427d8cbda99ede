"""Data sources and sinks: declared schemas, Parquet and CSV input, result storage and the catalog."""
