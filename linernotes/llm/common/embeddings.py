"""Validation helpers for ``(vec_id, embedding)`` DataFrames."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_valid_embedding(dimensions: int | None = None) -> Column:
    """Check for a non-null id and a finite, nonzero vector, of length ``dimensions`` if given."""
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    is_valid = F.col("vec_id").isNotNull() & is_nonzero & is_finite
    return (
        is_valid
        if dimensions is None
        else (F.array_size("embedding") == dimensions) & is_valid
    )


def infer_dimensions(vectors: DataFrame) -> tuple[int, int]:
    """Return the most common length of valid vectors and its count, or zeros if there are none."""
    length_counts = (
        vectors.filter(is_valid_embedding())
        .groupBy(F.array_size("embedding").alias("length"))
        .count()
    )
    return tuple(
        length_counts.orderBy(F.desc("count"), F.desc("length")).first() or (0, 0)
    )
