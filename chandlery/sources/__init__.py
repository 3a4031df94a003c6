"""Table I/O: declared schemas, Parquet directories and shared scratch storage."""
