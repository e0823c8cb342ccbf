"""Reading and writing tables: Parquet tables, CSV files, versioned outputs, staging tables and views."""
