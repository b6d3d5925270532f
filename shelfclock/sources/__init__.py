"""Reading and writing tables: Parquet folders, CSV files, the Spark catalog and databases."""
