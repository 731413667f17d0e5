"""Storage layer: Parquet tables with atomic writes, and shared scratch space."""
