"""Readers and writers: Parquet tables, the category-partitioned lake, CSV files and CSV batch lines."""
