"""A versioned review table updated by merging a change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes.operators.changes import (
    VERSION_SCHEMA,
    get_latest_versions,
    drop_deleted_reviews,
    filter_newer_versions,
)
from linernotes.scaling.materialize import compute_content_fingerprint
from linernotes.scaling.skew import Lookup
from linernotes.sources.commits import list_commits
from linernotes.sources.stored import StoredTable


class ReviewStore:
    """Reviews keyed by id. Each merge creates a new version and writes only the changed reviews.

    The latest change is stored with each review, so batches can be replayed or arrive out of order.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(spark, path, VERSION_SCHEMA, key=["review_id"])

    @property
    def version(self) -> int:
        """The latest version number, or -1 if nothing has been committed."""
        return self.table.next_version - 1

    def initialize(self, reviews: DataFrame) -> None:
        """Write the initial snapshot, including duplicates and null ids, unless a version exists."""
        change_defaults = {
            "changed_at": F.lit(None),
            "change_id": F.lit(None),
            "removed": F.lit(False),
        }
        self.table.replace(reviews.withColumns(change_defaults), version=0)

    def merge(
        self, change_feed: DataFrame, version: int | None = None, label: str = ""
    ) -> None:
        """Apply the upserts and deletes in the change feed."""
        self.table.update(
            filter_newer_versions(get_latest_versions(change_feed), self.table.read()),
            version,
            label,
        )

    def merge_once(self, change_feed: DataFrame) -> int:
        """Merge the feed unless identical content was already merged, and return its version."""
        fingerprint = compute_content_fingerprint(change_feed)
        for commit in list_commits(self.table.spark, self.table.path):
            if commit.label == fingerprint:
                return commit.version
        self.merge(change_feed, label=fingerprint)
        return self.version

    def read(self, version: int | None = None) -> DataFrame:
        """Return the reviews as of ``version``, by default the latest."""
        return drop_deleted_reviews(
            self.table.read(before=None if version is None else version + 1)
        )

    def transition(self, version: int) -> DataFrame:
        """Return the pre- and post-merge reviews, with ``before`` and ``after`` presence flags."""
        delta = self.table.read_delta(version)
        changed_ids = Lookup.of_stored(
            delta.select("review_id", F.lit(False).alias("after"))
        )
        previous = drop_deleted_reviews(self.table.read(before=version))
        previous_flagged = changed_ids.join_onto(previous, ["review_id"], "left")
        upserted = drop_deleted_reviews(delta).withColumns(
            {"before": F.lit(False), "after": F.lit(True)}
        )
        return upserted.unionByName(
            previous_flagged.withColumn("before", F.lit(True)).fillna({"after": True})
        )
