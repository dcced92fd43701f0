"""Table sources and sinks: Parquet folders, output folders and a relational database."""
