"""Domain-independent join, ranking and caching utilities for large, skewed datasets."""
