"""Reading trips and zones: Parquet folders, CSV files and JDBC tables."""
