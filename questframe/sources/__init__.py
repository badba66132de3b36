"""Readers and writers for Parquet and CSV directories, catalog tables and directories partitioned by key."""
