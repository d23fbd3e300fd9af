r"""A TSV export format that round-trips losslessly.

Nulls are written as ``\N`` and special characters as backslash escapes. Unlike quoting, escaping
keeps every review on one line, so large files remain splittable for parallel reads.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes.functions.fields import split_fields
from linernotes.schema import REVIEW_COLUMNS, REVIEW_TYPES

_NULL_MARKER = r"\N"

# Backslash is escaped in octal, so every backslash in a file starts an escape sequence and plain
# string replacement unescapes unambiguously. It must be escaped first and unescaped last.
_ESCAPES = (("\\", r"\134"), ("\t", r"\t"), ("\n", r"\n"), ("\r", r"\r"))


def write_escaped_reviews(reviews: DataFrame, path: str) -> None:
    """Write the five review columns to a new directory of headerless UTF-8 files."""
    line = F.concat_ws(
        "\t", *(_escape(F.col(name).cast("string")) for name in REVIEW_COLUMNS)
    )
    reviews.select(line).write.mode("errorifexists").text(path)


def read_escaped_reviews(spark: SparkSession, path: str) -> DataFrame:
    """Read reviews written by ``write_escaped_reviews``, restoring the original values exactly."""
    fields = spark.read.text(path).select(split_fields(F.col("value")).alias("fields"))
    return fields.select(
        *(
            _unescape(F.get("fields", position)).cast(data_type).alias(name)
            for position, (name, data_type) in enumerate(REVIEW_TYPES.items())
        )
    )


def _escape(value: Column) -> Column:
    for character, escape in _ESCAPES:
        value = F.replace(value, F.lit(character), F.lit(escape))
    return F.coalesce(value, F.lit(_NULL_MARKER))


def _unescape(field: Column) -> Column:
    value = F.nullif(field, F.lit(_NULL_MARKER))
    for character, escape in reversed(_ESCAPES):
        value = F.replace(value, F.lit(escape), F.lit(character))
    return value
