"""Process a change data capture (CDC) feed of reviews whose events may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.scaling.ranking import top_k_per_group
from linernotes.schema import REVIEW_COLUMNS, REVIEW_SCHEMA

ADD, EDIT, REMOVE = "add", "edit", "remove"

# Schema of a review version. Deletes are stored as tombstones so that an older, late-arriving
# change cannot restore the review. Rows that have never changed have a null change id and time.
VERSION_SCHEMA = (
    f"{REVIEW_SCHEMA}, changed_at timestamp_ntz, change_id bigint, removed boolean"
)

_VERSION_ORDER_COLUMNS = ("changed_at", "change_id")


def get_latest_versions(changes: DataFrame) -> DataFrame:
    """Return the latest change for each review id, breaking ties by highest change id.

    Changes with a null review id or timestamp, or an unknown change type, are ignored.
    """
    valid_df = changes.dropna(subset=["review_id", "changed_at"]).filter(
        F.col("change_type").isin(ADD, EDIT, REMOVE)
    )
    latest_df = top_k_per_group(
        valid_df, ["review_id"], [F.desc(name) for name in _VERSION_ORDER_COLUMNS], 1
    )
    is_removed = (F.col("change_type") == REMOVE).alias("removed")
    return latest_df.select(*REVIEW_COLUMNS, *_VERSION_ORDER_COLUMNS, is_removed)


def filter_newer_versions(incoming_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Keep incoming versions that are newer than the stored version of their review, if any."""
    version = F.struct(*_VERSION_ORDER_COLUMNS)
    stored_versions = stored_df.dropna(subset="change_id").select(
        "review_id", version.alias("held")
    )
    joined_df = incoming_df.join(stored_versions, "review_id", "left")
    return joined_df.filter(F.isnull("held") | (version > F.col("held"))).select(
        *incoming_df.columns
    )


def drop_deleted_reviews(versions: DataFrame) -> DataFrame:
    """Filter out tombstones and return only the review columns."""
    return versions.filter(~F.col("removed")).select(*REVIEW_COLUMNS)
