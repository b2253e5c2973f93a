"""Readers and writers: text files, Parquet paths, catalog tables and versioned tables."""
