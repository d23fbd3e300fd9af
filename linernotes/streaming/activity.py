"""Streaming jobs based on running review counts per customer and product.

The counts are kept only in Spark's state store, which reads and writes just the keys in each batch.
The jobs process count changes, so the cost of a batch depends on its size rather than on history.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes.functions.splitters import STANDARD_SPLITTER, Splitter
from linernotes.operators.activity import (
    ENTITY_COLUMNS,
    ENTITY_SCHEMA,
    Activity,
    ActivityThresholds,
    compute_entity_counts,
    entity_id,
)
from linernotes.operators.profile import (
    PROFILE_SCHEMA,
    select_top_entities,
    build_profile_rows,
)
from linernotes.scaling.materialize import cached, checkpoint
from linernotes.schema import ENTITY_KEYS, REVIEW_COLUMNS, REVIEW_SCHEMA
from linernotes.streaming.held import PendingReviewIndex, entity_key
from linernotes.streaming.job import StreamJob


def _with_running_counts(stream: DataFrame) -> DataFrame:
    """Union incoming reviews with the updated running counts of their customers and products."""
    return stream.unionByName(compute_entity_counts(stream), allowMissingColumns=True)


def _extract_new_reviews(batch_df: DataFrame) -> DataFrame:
    return batch_df.filter(F.isnull("entity")).drop("entity", "review_count", "n_rows")


def _extract_count_changes(batch_df: DataFrame) -> DataFrame:
    """Return each batch entity's new totals and pre-batch ``count_before`` and ``rows_before``."""
    totals_df = batch_df.filter(F.isnotnull("entity")).select(
        *ENTITY_COLUMNS, "review_count", "n_rows"
    )
    increments_df = compute_entity_counts(
        _extract_new_reviews(batch_df)
    ).withColumnsRenamed({"review_count": "count_added", "n_rows": "rows_added"})
    union_df = totals_df.unionByName(increments_df, allowMissingColumns=True)
    changes_df = union_df.groupBy(*ENTITY_COLUMNS).agg(
        F.sum("review_count").alias("review_count"),
        F.sum("n_rows").alias("n_rows"),
        (F.sum("review_count") - F.sum("count_added")).alias("count_before"),
        (F.sum("n_rows") - F.sum("rows_added")).alias("rows_before"),
    )
    return checkpoint(changes_df)


class RunningProfile(StreamJob):
    """Publishes an exact profile of all reviews seen so far after each batch.

    Totals and medians come from a histogram of review counts, in which each changed entity moves
    to the bin for its new count. Counts never decrease, so the new top entities are always among
    the previous top entities and the changed ones.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.histogram = self._table(
            "histogram",
            "entity string, review_count bigint, n_entities bigint, n_named bigint, n_rows bigint",
        )
        self.leaders = self._table("leaders", f"{ENTITY_SCHEMA}, review_count bigint")
        self.profile = self._table("profile", PROFILE_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return _with_running_counts(stream.select("review_id", *ENTITY_KEYS.values()))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        changes_df = _extract_count_changes(batch_df)
        self.histogram.replace(self._new_histogram(changes_df, batch_id), batch_id)
        candidates_df = self.leaders.read(before=batch_id).union(
            changes_df[self.leaders.schema.names]
        )
        latest_df = candidates_df.groupBy(*ENTITY_COLUMNS).agg(
            F.max("review_count").alias("review_count")
        )
        self.leaders.replace(select_top_entities(latest_df, "review_count"), batch_id)
        self.profile.replace(
            build_profile_rows(self._summary(), self.leaders.read()), batch_id
        )

    def _new_histogram(self, changes_df: DataFrame, batch_id: int) -> DataFrame:
        def build_bin_deltas(count_col: str, rows_col: str, sign: int) -> DataFrame:
            has_id = entity_id().isNotNull().cast("int")
            seen_df = changes_df.filter(F.col(rows_col) > 0)
            return seen_df.select(
                "entity", count_col, F.lit(sign), sign * has_id, sign * F.col(rows_col)
            )

        metric_columns = ("n_entities", "n_named", "n_rows")
        return (
            self.histogram.read(before=batch_id)
            .union(build_bin_deltas("count_before", "rows_before", -1))
            .union(build_bin_deltas("review_count", "n_rows", 1))
            .groupBy("entity", "review_count")
            .agg(*(F.sum(name).alias(name) for name in metric_columns))
            .filter(F.col("n_entities") > 0)
        )

    def _summary(self) -> DataFrame:
        aggregates = [
            F.zeroifnull(F.sum("n_rows") / len(ENTITY_KEYS)).alias("n_reviews")
        ]
        for entity in ENTITY_KEYS:
            matches_type = F.col("entity") == entity
            id_count = F.zeroifnull(F.sum(F.when(matches_type, F.col("n_named"))))
            median = F.percentile(
                F.when(matches_type, F.col("review_count")), 0.5, F.col("n_entities")
            )
            aggregates += [
                id_count.alias(f"n_{entity}s"),
                median.alias(f"median_per_{entity}"),
            ]
        return self.histogram.read().agg(*aggregates)

    def read(self) -> DataFrame:
        return self.profile.read()


class RunningCuration(StreamJob):
    """Curates incoming reviews, buffering each until its customer and product meet the thresholds.

    Counts never decrease, so a customer or product crosses its threshold in exactly one batch, and
    its pending reviews are checked only then. Changing the thresholds requires a new ``folder``.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        thresholds: ActivityThresholds,
        splitter: Splitter = STANDARD_SPLITTER,
    ):
        super().__init__(spark, folder)
        self.thresholds = thresholds
        self.splitter = splitter
        self.held = PendingReviewIndex(spark, f"{folder}/held")
        self.curated = self._table("curated", REVIEW_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return _with_running_counts(stream.select(*REVIEW_COLUMNS))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        changes_df = _extract_count_changes(batch_df)
        meets_threshold = self.thresholds.reached
        activity = Activity(
            changes_df.withColumn("awaited", F.when(~meets_threshold(), entity_key()))
        )
        eligible_df = self.splitter.long_enough(_extract_new_reviews(batch_df))
        entity_types = tuple(ENTITY_KEYS)
        annotated_df = activity.attach(eligible_df, value="awaited", names=entity_types)
        waits_for = F.array_compact(F.array(*entity_types)).alias("waits_for")
        crossed_df = changes_df.filter(
            (F.col("rows_before") > 0)
            & ~meets_threshold("count_before")
            & meets_threshold()
        )

        resolved_df = self.held.wake(
            crossed_df.select(entity_key().alias("awaited")), batch_id
        )
        with cached(annotated_df.select(*REVIEW_COLUMNS, waits_for)) as incoming_df:
            ready_df = incoming_df.filter(F.size("waits_for") == 0).select(
                *REVIEW_COLUMNS
            )
            released_df = resolved_df.filter("is_released").select(*REVIEW_COLUMNS)
            self.curated.update(ready_df.union(released_df), batch_id)
            self.held.update(incoming_df, resolved_df, batch_id)

    def read(self) -> DataFrame:
        return self.curated.read()
