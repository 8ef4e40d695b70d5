"""Writers: the raw zone, daily CSV files, the Parquet history table and JDBC targets."""
