"""Table schemas, Parquet/CSV/JDBC sources and sinks, catalog jobs and raw upload parsing."""
