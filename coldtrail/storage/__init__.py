"""Table storage: Parquet directories on any file system that Spark can access."""
