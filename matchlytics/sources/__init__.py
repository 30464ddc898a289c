"""I/O for Parquet tables, JSON Lines files, exports and scratch space."""
