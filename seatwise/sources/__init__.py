"""Where inventory data comes from: catalog tables, Parquet folders, JDBC."""
