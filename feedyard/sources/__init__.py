"""Readers: Parquet tables, numbered text lines, CSV files or CSV text in a column, JDBC."""
