"""Readers and writers for text files, Parquet inputs and commit-versioned tables."""
