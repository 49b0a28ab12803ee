"""Writing trips: the Parquet lake, warehouse tables and JDBC tables."""
