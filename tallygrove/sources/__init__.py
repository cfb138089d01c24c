"""Schema definitions and I/O for Parquet tables, CSV files and downloaded archives."""
