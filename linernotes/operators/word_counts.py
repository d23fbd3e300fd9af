"""Per-product word counts, with task memory that does not grow with the corpus.

Most products have little text, so there are almost as many (product, word) pairs as tokens, and
map-side aggregation would hold all the words of a file split in memory. Instead, sentences are
repartitioned by product first, with the partition count scaled to the text size.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linernotes.scaling.skew import ShardLayout
from linernotes.settings import WORD_COUNT_BYTES

_TYPICAL_SENTENCE_BYTES = 64


def plan_product_layout(
    texts_df: DataFrame, column: str = "review_body"
) -> ShardLayout:
    """Plan shards for the sentences of these texts, or of a subset, from text size alone."""
    n_sentences = F.ceil(F.zeroifnull(F.octet_length(column)) / _TYPICAL_SENTENCE_BYTES)
    sizes_df = texts_df.select("product_id", n_sentences.alias("n_sentences"))
    sentences_per_task = max(
        WORD_COUNT_BYTES.get(texts_df.sparkSession) // _TYPICAL_SENTENCE_BYTES, 1
    )
    return ShardLayout.measure(
        sizes_df, ["product_id"], sentences_per_task, weight="n_sentences"
    )


def count_per_product(
    sentences_df: DataFrame,
    explode_fn: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    count_exprs: Mapping[str, Column],
    layout: ShardLayout | None = None,
) -> DataFrame:
    """Aggregate the output of ``explode_fn`` by product and ``keys``.

    ``count_exprs`` must be additive, and ``explode_fn`` must preserve its input columns. If
    ``layout`` is omitted, computing one costs an extra scan of the sentences.
    """
    layout = layout or plan_product_layout(sentences_df, "normalized")
    aggregates = [expr.alias(name) for name, expr in count_exprs.items()]
    is_sharded = layout.n_shards > 1
    unsharded_df = sentences_df.filter(~is_sharded).repartition(
        layout.partitions, "product_id"
    )
    unsharded_counts = (
        explode_fn(unsharded_df).groupBy("product_id", *keys).agg(*aggregates)
    )
    if not layout.splits_keys:
        return unsharded_counts
    salt = F.xxhash64("normalized", F.spark_partition_id())
    sharded_df = explode_fn(layout.scatter(sentences_df.filter(is_sharded), salt))
    sharded_counts = (
        sharded_df.groupBy(*layout.columns, *keys)
        .agg(*aggregates)
        .repartition(layout.partitions, "product_id", *keys)
        .groupBy("product_id", *keys)
        .agg(*(F.sum(name).alias(name) for name in count_exprs))
    )
    return unsharded_counts.union(sharded_counts)
