"""Storage for Parquet tables in three layers, and scratch space for intermediate results."""
