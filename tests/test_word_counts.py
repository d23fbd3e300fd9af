"""Test that per-product word counts scale to more text with more tasks, not larger ones."""

import pytest
from pyspark.sql import functions as F

from linernotes.plans import text
from tests import awkward
from tests.support import configured

# Keep the file in a single task to mimic one input split of a large table.
SIZE_LIMIT_CONFIG = {
    "spark.linernotes.spreadBytes": "0",
    "spark.linernotes.wordCountBytes": "20000",
}
N_WORDS = 100_000


@pytest.fixture(scope="module")
def wordy_dir(spark, tmp_path_factory):
    """Write synthetic reviews with no repeated words. A third of the reviews belong to one product."""
    data_dir = tmp_path_factory.mktemp("wordy")
    unique_words = F.sequence(F.col("id") * 50, F.col("id") * 50 + 49).cast(
        "array<string>"
    )
    spark.range(N_WORDS // 50, numPartitions=1).select(
        F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 101).cast("string"),
        (F.col("id") % 2 * 4 + 1).cast("int"),
        F.array_join(unique_words, ". "),
    ).toDF("product_id", "star_rating", "review_body").write.parquet(
        f"{data_dir}/reviews.parquet"
    )
    awkward.write_table(data_dir / "encoder_words.parquet", "encoder_words", [])
    return str(data_dir)


def _max_aggregation_rows_per_task(spark, monkeypatch, plan, data_dir):
    """Return the maximum input row count per task for aggregations by product and word."""
    df_class, row_counts = type(spark.range(0)), []
    original_group_by = df_class.groupBy

    def spy_group_by(df, *columns):
        if {"product_id", "word"} <= {
            name for name in columns if isinstance(name, str)
        }:
            task_counts_df = original_group_by(
                df.select(F.spark_partition_id().alias("task")), "task"
            ).count()
            row_counts.extend(row["count"] for row in task_counts_df.collect())
        return original_group_by(df, *columns)

    monkeypatch.setattr(df_class, "groupBy", spy_group_by)
    with configured(spark, SIZE_LIMIT_CONFIG):
        plan(spark, data_dir)
    return max(row_counts)


def test_vocabulary_aggregation_bounds_rows_per_task(spark, monkeypatch, wordy_dir):
    max_rows = _max_aggregation_rows_per_task(
        spark, monkeypatch, text.sentiment_vocabulary, wordy_dir
    )
    assert max_rows < N_WORDS / 10


def test_distinctive_words_aggregation_bounds_rows_per_task(
    spark, monkeypatch, wordy_dir
):
    max_rows = _max_aggregation_rows_per_task(
        spark, monkeypatch, text.class_distinctive_words, wordy_dir
    )
    assert max_rows < N_WORDS / 5
