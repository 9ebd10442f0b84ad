"""Writers: delimited text, CSV, JSON lines, Parquet and catalog tables."""
