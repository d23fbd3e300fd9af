"""Reader for raw review exports: tab-separated files, each with its own header.

Columns are resolved by name per file, so column order may vary. Types are declared, not inferred:
a numeric product id keeps its leading zeros, and a malformed number becomes null. Quotes are
treated as literal characters unless ``quoted`` is set; see ``functions.fields.parse_quoted_fields``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes.functions.fields import is_blank, split_fields, typed
from linernotes.schema import REVIEW_COLUMNS, REVIEW_TYPES
from linernotes.sources.lines import read_lines_with_headers


def read_raw_reviews(spark: SparkSession, path: str, quoted: bool = False) -> DataFrame:
    """Read the raw files at ``path`` and return the five typed review columns."""
    return parse_raw_lines(read_lines_with_headers(spark, path), quoted).select(
        *REVIEW_COLUMNS
    )


def parse_raw_lines(lines_df: DataFrame, quoted: bool = False) -> DataFrame:
    """Parse lines into review columns using their ``header``, dropping blank and header lines.

    Repeated headers are dropped too. ``fits_header`` is true if the line has the same number of
    fields as its header.
    """
    line, header = F.col("line_text"), F.col("header")
    data_df = lines_df.filter(
        ~is_blank(line) & ~line.eqNullSafe(F.array_join(header, "\t"))
    )
    if quoted:
        data_df = data_df.withColumn(
            "header", split_fields(F.array_join(header, "\t"), quoted)
        )
    return data_df.withColumn("fields", split_fields(line, quoted)).select(
        *lines_df.drop("header").columns,
        F.array_size("fields").eqNullSafe(F.array_size(header)).alias("fits_header"),
        *(
            typed(_get_field_by_name(name), dtype).alias(name)
            for name, dtype in REVIEW_TYPES.items()
        ),
    )


def _get_field_by_name(name: str) -> Column:
    return F.get("fields", (F.array_position("header", name) - 1).cast("int"))
