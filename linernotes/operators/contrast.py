"""Exact cosine distances between groups of sentences.

The mean distance between two groups is ``1 - dot(sum_a, sum_b) / n_pairs``, where each sum is over
a group's unit vectors. Each group is therefore aggregated to one vector before any comparison.
"""

from collections.abc import Mapping
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linernotes.functions.ratings import NEGATIVE, POSITIVE, is_valid_rating
from linernotes.functions.splitters import STANDARD_SPLITTER, Splitter
from linernotes.functions.vectors import dot, round_distance, vector_sum
from linernotes.operators.class_reports import ClassTexts, compute_class_sizes
from linernotes.operators.classes import assign_sentiment_classes
from linernotes.operators.encoders import SentenceEncoder
from linernotes.operators.similarity import average_distance
from linernotes.operators.vector_groups import (
    VectorGroups,
    compute_group_sums,
    with_unit_vector,
)
from linernotes.scaling.materialize import checkpoint
from linernotes.scaling.skew import repartition_if_small
from linernotes.schema import CLASS_KEYS, STAR_RATINGS


def _summary() -> Column:
    """Pack a group's sums and its mean within-group distance into a struct."""
    within_distance = average_distance().alias("avg_distance")
    return F.struct("n_sentences", "n_usable", "direction", within_distance)


def _sentence_count(summary_col: str) -> Column:
    return F.coalesce(F.col(f"{summary_col}.n_sentences"), F.lit(0))


def _mean_distance_between(left_col: str, right_col: str) -> Column:
    def count_pairs(count_field: str) -> Column:
        return F.col(f"{left_col}.{count_field}").cast("double") * F.col(
            f"{right_col}.{count_field}"
        )

    total_distance = count_pairs("n_usable") - dot(
        f"{left_col}.direction", f"{right_col}.direction"
    )
    return round_distance(F.try_divide(total_distance, count_pairs("n_sentences")))


def compute_class_contrast(unit_vectors: DataFrame, dimensions: int) -> DataFrame:
    """Compute the mean distance within and between the two classes of each product."""
    summaries = compute_group_sums(unit_vectors, CLASS_KEYS, dimensions).withColumn(
        "summary", _summary()
    )
    by_sentiment = summaries.groupBy("product_id").pivot(
        "sentiment", [POSITIVE, NEGATIVE]
    )
    return by_sentiment.agg(F.first("summary")).select(
        "product_id",
        _sentence_count(POSITIVE).alias("n_positive"),
        _sentence_count(NEGATIVE).alias("n_negative"),
        F.col(f"{POSITIVE}.avg_distance").alias("positive_distance"),
        F.col(f"{NEGATIVE}.avg_distance").alias("negative_distance"),
        _mean_distance_between(POSITIVE, NEGATIVE).alias("between_distance"),
    )


def compute_rating_distances(vectors: DataFrame, dimensions: int) -> DataFrame:
    """Compute the mean distance of usable sentences within and between all star ratings."""
    rated_df = vectors.filter(is_valid_rating(F.col("star_rating")))
    rating_sums = compute_group_sums(
        with_unit_vector(rated_df, dimensions), ["star_rating"], dimensions
    )
    usable_sums = rating_sums.withColumn("n_sentences", F.col("n_usable"))
    summary_by_rating = F.map_from_entries(
        F.collect_list(F.struct("star_rating", _summary()))
    )
    rating_pairs = (
        F.struct(F.lit(a).alias("rating_a"), F.lit(b).alias("rating_b"))
        for a, b in combinations_with_replacement(STAR_RATINGS, 2)
    )
    pairs_df = (
        usable_sums.agg(summary_by_rating.alias("by_rating"))
        .select("by_rating", F.inline(F.array(*rating_pairs)))
        .withColumns(
            {side: F.try_element_at("by_rating", f"rating_{side}") for side in "ab"}
        )
    )
    is_same_rating = F.col("rating_a") == F.col("rating_b")
    distance = F.when(is_same_rating, F.col("a.avg_distance")).otherwise(
        _mean_distance_between("a", "b")
    )
    return pairs_df.select(
        "rating_a",
        "rating_b",
        _sentence_count("a").alias("n_a"),
        _sentence_count("b").alias("n_b"),
        distance.alias("avg_distance"),
    )


def compute_silhouettes(classes: VectorGroups) -> DataFrame:
    """Compute each usable sentence's mean distance to its own and its product's other class.

    The ``silhouette`` score ranges from -1 to 1 and is negative when the other class is closer.
    """
    product_window = Window.partitionBy("product_id").orderBy("sentiment")

    def get_other_class_value(column: str) -> Column:
        return F.coalesce(
            F.lag(column).over(product_window), F.lead(column).over(product_window)
        )

    own_distance = F.col("own_distance")
    other_distance = F.col("other_distance")
    own_total = F.col("n_usable") - dot("unit", "direction")
    other_total = F.col("n_other") - dot("unit", "other_direction")
    with classes.cached():
        class_sums = classes.sums().withColumns(
            {
                "n_other": get_other_class_value("n_usable"),
                "other_direction": get_other_class_value("direction"),
            }
        )
        distances = checkpoint(
            classes.join(class_sums).select(
                *classes.keys,
                *classes.ids,
                round_distance(F.try_divide(own_total, F.col("n_usable") - 1)).alias(
                    "own_distance"
                ),
                round_distance(F.try_divide(other_total, "n_other")).alias(
                    "other_distance"
                ),
            )
        )
    relative_margin = F.try_divide(
        other_distance - own_distance, F.greatest(own_distance, other_distance)
    )
    silhouette = F.when(own_distance == other_distance, 0.0).otherwise(relative_margin)
    return distances.withColumn("silhouette", silhouette)


def compute_cross_review_distance(
    unit_vectors: DataFrame, key: str, dimensions: int
) -> DataFrame:
    """Compute the mean distance between usable sentences of different reviews, per ``key``.

    Each review's within-review pairs are subtracted from the sum over all pairs.
    """
    review_sums = compute_group_sums(
        unit_vectors, [key, "review_id"], dimensions
    ).filter(F.col("n_usable") > 0)
    squared_norm = dot("direction", "direction")
    totals = review_sums.groupBy(key).agg(
        F.count("*").alias("n_reviews"),
        F.sum("n_usable").alias("n_sentences"),
        F.sum(F.pow("n_usable", 2)).alias("inner_pairs"),
        F.sum(squared_norm).alias("inner_cosines"),
        vector_sum("direction", dimensions).alias("direction"),
    )
    n_cross_pairs = F.pow("n_sentences", 2) - F.col("inner_pairs")
    distance = round_distance(
        1 - F.try_divide(squared_norm - F.col("inner_cosines"), n_cross_pairs)
    )
    return totals.filter(F.col("n_reviews") >= 2).select(
        key, "n_reviews", "n_sentences", distance.alias("avg_distance")
    )


def compare_encoders(
    reviews: DataFrame,
    encoders: Mapping[str, SentenceEncoder],
    splitter: Splitter = STANDARD_SPLITTER,
) -> DataFrame:
    """Report ``<name>_distance`` and ``<name>_center`` for each encoder, per class.

    Only classes with at least two sentences are included. The center is a sentence's text, or null
    if the encoder produces no unit vector for any sentence in the class.
    """
    review_lengths = splitter.measure(
        repartition_if_small(assign_sentiment_classes(reviews))
    )
    sizes = checkpoint(
        compute_class_sizes(review_lengths, F.sum("n_sentences").alias("n_sentences"))
    )
    max_dimensions = max(encoder.dimensions for encoder in encoders.values())
    class_texts = ClassTexts.of(
        reviews, max_dimensions, splitter, sizes=sizes
    ).with_large_saved()
    comparison_df = sizes.select(*CLASS_KEYS, "n_sentences").filter("n_sentences >= 2")
    for name, encoder in encoders.items():
        report_df = class_texts.center_report(encoder, k=0).drop("n_sentences")
        comparison_df = comparison_df.join(report_df, list(CLASS_KEYS), "left").select(
            *comparison_df.columns,
            F.coalesce("avg_distance", F.lit(0.0)).alias(f"{name}_distance"),
            F.col("sentence").alias(f"{name}_center"),
        )
    return comparison_df
