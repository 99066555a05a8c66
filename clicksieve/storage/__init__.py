"""Output storage: idempotent Parquet tables, shared directories and Cassandra."""
