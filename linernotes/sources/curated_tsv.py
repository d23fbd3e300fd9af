"""Curated TSV format: five positional review columns with no header or quoting."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes.functions.fields import is_blank, split_fields, typed
from linernotes.schema import REVIEW_COLUMNS, REVIEW_TYPES
from linernotes.sources.lines import read_lines

# The string that represents null in this format.
NULL_TEXT = "None"


def read_curated_reviews(
    spark: SparkSession, path: str, product_id: str | None = None
) -> DataFrame:
    """Read curated files into the five typed review columns, optionally filtered to one product."""
    lines = read_lines(spark, path).filter(~is_blank(F.col("line_text")))
    if product_id is None:
        return parse_curated_lines(lines).select(*REVIEW_COLUMNS)
    # Pre-filter by substring to avoid parsing lines that cannot match the product ID.
    candidates = parse_curated_lines(
        lines.filter(F.col("line_text").contains(product_id))
    )
    return candidates.filter(F.col("product_id") == product_id).select(*REVIEW_COLUMNS)


def parse_curated_lines(lines: DataFrame) -> DataFrame:
    """Add the review columns and ``n_fields`` to lines. Fields beyond the fifth are ignored."""
    review_columns = (
        typed(F.nullif(F.get("fields", position), F.lit(NULL_TEXT)), data_type).alias(
            name
        )
        for position, (name, data_type) in enumerate(REVIEW_TYPES.items())
    )
    with_fields = lines.withColumn("fields", split_fields(F.col("line_text")))
    return with_fields.select(
        *lines.columns, F.array_size("fields").alias("n_fields"), *review_columns
    )


def format_curated_line() -> Column:
    """Serialize a review as one line. Tabs and line breaks cannot be escaped and become spaces."""
    fields = []
    for name in REVIEW_COLUMNS:
        field = F.coalesce(F.col(name).cast("string"), F.lit(NULL_TEXT))
        for separator in ("\t", "\r\n", "\n"):
            field = F.replace(field, F.lit(separator), F.lit(" " * len(separator)))
        fields.append(field)
    # Double a trailing carriage return, since the reader strips one as part of a CRLF line ending.
    extra_cr = F.when(F.col("review_body").endswith("\r"), "\r").otherwise("")
    return F.concat(F.concat_ws("\t", *fields), extra_cr)


def write_curated_reviews(
    reviews: DataFrame, path: str, single_file: bool = False
) -> None:
    """Write curated files to a new directory. If it exists, fail without modifying it.

    ``single_file`` writes all lines in one task, so it is only suitable for small outputs.
    """
    lines = reviews.select(format_curated_line())
    (lines.repartition(1) if single_file else lines).write.mode("errorifexists").text(
        path
    )
