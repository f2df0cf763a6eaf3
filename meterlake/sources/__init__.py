"""Readers and writers: Parquet tables, CSV, JDBC, region-partitioned and versioned stores."""
