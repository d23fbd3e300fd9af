"""Streaming jobs over review files and the change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes.functions.ratings import NEGATIVE, POSITIVE, sentiment
from linernotes.jobs.review_store import ReviewStore
from linernotes.operators.changes import ADD
from linernotes.schema import REVIEW_SCHEMA
from linernotes.sources.lines import with_headers
from linernotes.sources.raw_tsv import parse_raw_lines
from linernotes.streaming.job import StreamJob, deduplicate_stream


class FileIngestionJob(StreamJob):
    """Parses raw review lines from ``stream_lines`` and appends them to a typed table."""

    def __init__(self, spark: SparkSession, folder: str, quoted: bool = False):
        super().__init__(spark, folder)
        self.quoted = quoted
        self.reviews = self._table("reviews", f"file_name string, {REVIEW_SCHEMA}")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.reviews.update(
            parse_raw_lines(with_headers(batch_df), self.quoted), batch_id
        )

    def read(self) -> DataFrame:
        return self.reviews.read()


class ReviewUpsertJob(StreamJob):
    """Merges the change feed into a review store, with no cutoff for late-arriving changes."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.store = ReviewStore(spark, f"{folder}/reviews")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store.merge(batch_df, batch_id)

    def read(self) -> DataFrame:
        active_df = self.store.table.read().filter(~F.col("removed"))
        return active_df.select(
            "review_id",
            "change_id",
            "customer_id",
            "product_id",
            "star_rating",
            "review_body",
        )


class DailySentimentJob(StreamJob):
    """Counts each product's added reviews by sentiment and event date.

    There is no watermark: a late-arriving change updates the row for its event date, and is counted
    in ``n_late`` if it was delayed by more than ``late_hours``.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, late_hours: int = 24):
        super().__init__(spark, folder)
        self.late_hours = late_hours
        self.days = self._table(
            "days",
            "product_id string, review_day date, "
            "n_positive bigint, n_negative bigint, n_other bigint, n_late bigint",
            key=["product_id", "review_day"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        late_cutoff = F.timestamp_add("HOUR", F.lit(self.late_hours), "changed_at")
        additions_df = (
            stream.filter(F.col("change_type") == ADD)
            .dropna(subset=["product_id", "changed_at"])
            .select(
                "change_id",
                "product_id",
                F.to_date("changed_at").alias("review_day"),
                sentiment(F.col("star_rating")).alias("sentiment"),
                (F.col("received_at") > late_cutoff).alias("late"),
            )
        )
        return (
            deduplicate_stream(additions_df, "change_id")
            .groupBy(*self.days.key)
            .agg(
                F.count_if(F.col("sentiment") == POSITIVE).alias("n_positive"),
                F.count_if(F.col("sentiment") == NEGATIVE).alias("n_negative"),
                F.count_if(F.isnull("sentiment")).alias("n_other"),
                F.count_if("late").alias("n_late"),
            )
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.days.update(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.days.read()
