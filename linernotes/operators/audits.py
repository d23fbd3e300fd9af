"""Data quality checks for raw lines, curated files and stored vectors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.functions.fields import is_blank, quoting_status
from linernotes.functions.ratings import is_valid_rating
from linernotes.functions.text import has_min_sentences
from linernotes.functions.vectors import is_finite, norm
from linernotes.scaling.skew import Lookup
from linernotes.schema import REVIEW_COLUMNS
from linernotes.sources.raw_tsv import parse_raw_lines

STATUS_LOADED = "loaded"

# Maximum allowed deviation of a unit vector's norm from 1.
UNIT_NORM_TOLERANCE = 0.05


def with_line_status(parsed_df: DataFrame) -> DataFrame:
    """Add a ``status`` column to parsed raw lines: the first failed check, or "loaded".

    Among valid lines with the same review id, all but the first (by file name and line number)
    are marked "repeat".
    """
    failed_check = F.coalesce(
        F.when(~F.col("fits_header"), "field_count"),
        *(
            F.when(F.isnull(name), name)
            for name in ("review_id", "customer_id", "product_id")
        ),
        F.when(~is_valid_rating(F.col("star_rating")), "star_rating"),
    )
    source_position = F.struct("file_name", "line_no")
    duplicate_ids = (
        parsed_df.filter(failed_check.isNull())
        .groupBy("review_id")
        .agg(
            F.min(source_position).alias("first_origin"), F.count("*").alias("n_lines")
        )
        .filter(F.col("n_lines") > 1)
        .drop("n_lines")
    )
    status = F.coalesce(
        failed_check,
        F.when(source_position > F.col("first_origin"), "repeat"),
        F.lit(STATUS_LOADED),
    )
    joined_df = Lookup.of(duplicate_ids).join_onto(parsed_df, ["review_id"], "left")
    return joined_df.select(*parsed_df.columns, status.alias("status"))


def audit_quoting(lines: DataFrame) -> DataFrame:
    """Parse the numbered raw lines that have a quoted field and report their quoting ``status``.

    The lines are parsed with quoting enabled. If all are well formed, the files can safely be
    read that way. If the result is empty, the quoting option has no effect.
    """
    line = F.col("line_text")
    parsed_df = parse_raw_lines(
        lines.filter(line.startswith('"') | line.contains('\t"')), quoted=True
    )
    status = quoting_status(line).alias("status")
    return parsed_df.select("file_name", "line_no", status, *REVIEW_COLUMNS)


def audit_curated_lines(parsed_df: DataFrame) -> DataFrame:
    """Count the parsed curated lines that fail each check, per file. A line may fail several."""
    is_blank_line = is_blank(F.col("line_text"))
    missing_key = (
        F.isnull("customer_id") | F.isnull("review_id") | F.isnull("product_id")
    )
    count_conditions = {
        "n_lines": F.lit(True),
        "n_blank": is_blank_line,
        "n_wrong_width": ~is_blank_line & (F.col("n_fields") != len(REVIEW_COLUMNS)),
        "n_missing_key": ~is_blank_line & missing_key,
        "n_bad_rating": ~is_blank_line & ~is_valid_rating(F.col("star_rating")),
        "n_short": ~is_blank_line & ~has_min_sentences("review_body"),
    }
    review_id = F.when(~is_blank_line, F.col("review_id")).alias("review_id")
    counts_per_id = parsed_df.groupBy("file_name", review_id).agg(
        *(
            F.count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        )
    )
    duplicate_ids = (
        counts_per_id.groupBy("review_id")
        .agg((F.sum("n_lines") > 1).alias("repeated"))
        .filter(F.col("repeated") & F.col("review_id").isNotNull())
    )
    flagged_df = Lookup.of(duplicate_ids).join_onto(
        counts_per_id, ["review_id"], "left"
    )
    return flagged_df.groupBy("file_name").agg(
        *(F.sum(name).alias(name) for name in count_conditions),
        F.sum(F.when(F.col("repeated"), F.col("n_lines")).otherwise(0)).alias(
            "n_repeated_id"
        ),
    )


def audit_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    """Report the row count, vector norm and first failed check for each sentence key."""
    norms_df = vectors.withColumn(
        "norm", F.when(is_finite("vector", dimensions), norm("vector"))
    )
    status = (
        F.when(F.isnull("vector"), "missing")
        .when(F.array_size("vector") != dimensions, "wrong_length")
        .when(F.isnull("norm"), "not_finite")
        .when(F.col("norm") == 0, "zero")
        .when(F.abs(F.col("norm") - 1) > UNIT_NORM_TOLERANCE, "not_unit")
        .otherwise("ok")
    )
    key_counts = norms_df.groupBy(
        "sentence_key", status.alias("status"), "norm"
    ).count()
    return key_counts.select(
        "sentence_key", F.col("count").alias("n_copies"), "status", "norm"
    )
