"""Output sinks: transactional Parquet tables and relational databases."""
