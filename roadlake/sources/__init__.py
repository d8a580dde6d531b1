"""Message topics, Parquet streams, registry tables and object-store settings."""
