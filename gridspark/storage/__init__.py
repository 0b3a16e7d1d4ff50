"""Storage layer: scratch space, versioned Parquet tables, the catalog and a JDBC database."""
