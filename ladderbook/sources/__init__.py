"""Table schemas, Parquet readers, and writers for plain directories and stores."""
