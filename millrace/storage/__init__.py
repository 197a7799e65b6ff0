"""Storage layer: shared folders, scratch space and named Parquet tables."""
