"""I/O for buckets, log files, Parquet tables and databases."""
