"""Data sources and sinks: table schemas, Parquet directories and relational databases."""
