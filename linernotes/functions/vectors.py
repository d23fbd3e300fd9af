"""Double-precision vector arithmetic on named array columns, evaluated entirely in the JVM."""

import math

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column
from pyspark.sql import functions as F

# Distances are compared and reported at this precision, so floating-point error cannot break a tie.
DISTANCE_DECIMALS = 9

# Up to this many dimensions, it is faster to sum each element as a separate column.
_MAX_UNROLLED_SUMS = 64


def zero_vector(dimensions: int) -> Column:
    """Return a zero vector of the given size."""
    return F.array_repeat(F.lit(0.0), dimensions)


def is_finite(vector_col: str, dimensions: int) -> Column:
    """Return whether the vector has exactly ``dimensions`` values, none null, NaN or infinite."""
    # Spark orders NaN above infinity, and array_contains returns null when it finds no match in an
    # array that contains nulls.
    all_finite = (
        (F.array_size(vector_col) == dimensions)
        & (F.array_max(vector_col) < math.inf)
        & ~F.array_contains(vector_col, F.lit(-math.inf).cast("float"))
    )
    return F.coalesce(all_finite, F.lit(False))


def is_valid_vector(vector_col: str, dimensions: int) -> Column:
    """Return whether the vector is finite and non-zero."""
    return is_finite(vector_col, dimensions) & (
        (F.array_max(vector_col) > 0) | (F.array_min(vector_col) < 0)
    )


def dot(left_col: str, right_col: str) -> Column:
    """Compute the dot product; null if either vector is null or their sizes differ."""
    products_sql = f"zip_with({_cast_to_double_array(left_col)}, {_cast_to_double_array(right_col)}, (x, y) -> x * y)"
    return F.expr(f"aggregate({products_sql}, 0d, (total, term) -> total + term)")


def norm(vector_col: str) -> Column:
    """Compute the Euclidean (L2) norm."""
    return _bind_squared_norm(vector_col, "sqrt(square)")


def unit_vector(vector_col: str, dimensions: int) -> Column:
    """L2-normalize the vector; null unless it has the expected size and a finite, non-zero norm."""
    is_valid_sql = f"array_size({vector_col}) = {dimensions} AND square > 0 AND square < double('inf')"
    normalized_sql = (
        f"transform({_cast_to_double_array(vector_col)}, x -> x / sqrt(square))"
    )
    return _bind_squared_norm(vector_col, f"if({is_valid_sql}, {normalized_sql}, NULL)")


def _bind_squared_norm(vector_col: str, expression: str) -> Column:
    """Evaluate a SQL expression with ``square`` bound to the squared norm, computed once.

    If it were a column, the optimizer could inline it into a loop and recompute it per element.
    """
    merge_sql = "(total, x) -> total + x * x"
    return F.expr(
        f"aggregate({_cast_to_double_array(vector_col)}, 0d, {merge_sql}, square -> {expression})"
    )


def _cast_to_double_array(vector_col: str) -> str:
    return f"CAST({vector_col} AS array<double>)"


def round_distance(distance: Column) -> Column:
    """Round a distance to ``DISTANCE_DECIMALS`` places, normalizing negative zero to zero."""
    scale = 10.0**DISTANCE_DECIMALS
    return F.rint(distance * scale) / scale + 0.0


def unit_cosine_distance(left_col: str, right_col: str) -> Column:
    """Compute the cosine distance between unit vectors as one minus their dot product."""
    return round_distance(1 - dot(left_col, right_col))


def cosine_distance(left_col: str, right_col: str, dimensions: int) -> Column:
    """Compute the cosine distance between vectors of any norm; 0 where it is undefined."""
    norm_product = norm(left_col) * norm(right_col)
    similarity = F.try_divide(dot(left_col, right_col), norm_product)
    both_valid = is_valid_vector(left_col, dimensions) & is_valid_vector(
        right_col, dimensions
    )
    return F.when(both_valid, round_distance(1 - similarity)).otherwise(0.0)


def vector_sum(vector_col: str, dimensions: int) -> Column:
    """Aggregate vectors into their element-wise sum, treating null vectors as zero.

    Uses map-side aggregation, so each task shuffles one vector per group regardless of group size.
    """
    if dimensions <= _MAX_UNROLLED_SUMS:
        sum_exprs = (
            f"coalesce(sum(get({vector_col}, {i})), 0d)" for i in range(dimensions)
        )
        return F.expr(f"array({', '.join(sum_exprs)})")
    dense_vector = array_to_vector(
        F.coalesce(F.col(vector_col), zero_vector(dimensions))
    )
    return vector_to_array(Summarizer.sum(dense_vector))
