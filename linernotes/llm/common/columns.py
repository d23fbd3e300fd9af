"""Column expression helpers."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_or_empty(name: str) -> Column:
    """Replace nulls in a string column with the empty string, keeping the column name."""
    return F.coalesce(F.col(name), F.lit("")).alias(name)


def hash128(value: Column) -> Column:
    """Return a 128-bit hash struct ``(high, low)``, as 64 bits collide across billions of rows."""
    return F.struct(
        F.xxhash64(value).alias("high"), F.xxhash64(F.lit(1), value).alias("low")
    )


def long_array_literal(values: Iterable[int]) -> Column:
    """Build a constant bigint array, sent to Spark as a single literal regardless of its length."""
    elements = F.split(F.lit(",".join(map(str, values))), ",")
    return F.array_remove(elements, "").cast("array<bigint>")


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a pseudorandom number in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)
