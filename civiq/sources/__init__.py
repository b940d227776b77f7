"""Readers and writers: Parquet tables by name, CSV and JSON with explicit
schemas, JDBC, and versioned Parquet snapshots."""
