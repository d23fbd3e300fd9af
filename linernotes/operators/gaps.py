"""Compare a product's two classes: distinctive words, and distance gaps with standard errors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linernotes.functions.ratings import NEGATIVE, POSITIVE
from linernotes.functions.splitters import STANDARD_SPLITTER, Splitter
from linernotes.functions.text import words
from linernotes.functions.vectors import dot, round_distance, vector_sum
from linernotes.operators.classes import assign_sentiment_classes
from linernotes.operators.encoders import SentenceEncoder, encode_unit_vectors
from linernotes.operators.word_counts import count_per_product
from linernotes.scaling.materialize import checkpoint
from linernotes.scaling.ranking import top_k_per_group
from linernotes.scaling.skew import Lookup, ShardLayout
from linernotes.schema import CLASS_KEYS

SENTIMENTS = (POSITIVE, NEGATIVE)


def value_for_sentiment(sentiment: str, value: Column | str) -> Column:
    """Return an aggregate that selects ``value`` from a product's row for the given sentiment."""
    value = F.col(value) if isinstance(value, str) else value
    return F.max(F.when(F.col("sentiment") == sentiment, value))


def compute_gap_standard_errors(
    reviews: DataFrame, encoder: SentenceEncoder, splitter: Splitter = STANDARD_SPLITTER
) -> DataFrame:
    """Compute each product's two mean within-class distances, their gap and the standard errors.

    Only products with at least two reviews in each class are included. The errors are
    leave-one-review-out jackknife estimates. Leaving out a review only subtracts its sums from the
    class sums, so the estimates are computed exactly in linear time. Each review must have at
    least two sentences.
    """
    review_sums = _compute_review_sums(reviews, encoder, splitter)
    n_copies = F.col("copies")
    loo_distance = F.col("without_it")
    weighted_df = review_sums.withColumn(
        "scaled", F.transform("own_direction", lambda x: x * n_copies)
    )
    class_sums = weighted_df.groupBy(*CLASS_KEYS).agg(
        F.sum(n_copies).alias("reviews"),
        F.sum(n_copies * F.col("own_sentences")).alias("n_sentences"),
        F.sum(n_copies * F.col("own_usable")).alias("n_usable"),
        vector_sum("scaled", encoder.dimensions).alias("direction"),
    )

    def compute_mean_distance(
        n: Column, n_usable: Column, direction_col: str
    ) -> Column:
        return F.try_divide(
            n_usable * n_usable - dot(direction_col, direction_col), n * (n - 1)
        )

    n = F.col("n_sentences")
    n_usable = F.col("n_usable")
    leave_one_out_df = checkpoint(
        Lookup.of(
            class_sums.withColumn(
                "distance", compute_mean_distance(n, n_usable, "direction")
            )
        )
        .join_onto(review_sums, CLASS_KEYS)
        .withColumn(
            "rest", F.zip_with("direction", "own_direction", lambda x, y: x - y)
        )
        .withColumn(
            "without_it",
            compute_mean_distance(
                n - F.col("own_sentences"), n_usable - F.col("own_usable"), "rest"
            ),
        )
        .select(*CLASS_KEYS, "reviews", "distance", n_copies, loo_distance)
    )
    means = leave_one_out_df.groupBy(*CLASS_KEYS).agg(
        (F.sum(n_copies * loo_distance) / F.sum(n_copies)).alias("mean")
    )
    sum_of_squares = F.sum(n_copies * (loo_distance - F.col("mean")) ** 2)
    class_variances = (
        Lookup.of(means)
        .join_onto(leave_one_out_df, CLASS_KEYS)
        .groupBy(*CLASS_KEYS, "reviews", "distance")
        .agg((sum_of_squares * (1 - 1 / F.col("reviews"))).alias("variance"))
    )
    return class_variances.groupBy("product_id").agg(
        *(
            value_for_sentiment(label, "reviews").alias(f"{label}_reviews")
            for label in SENTIMENTS
        ),
        *(
            round_distance(value_for_sentiment(label, "distance")).alias(
                f"{label}_distance"
            )
            for label in SENTIMENTS
        ),
        round_distance(
            value_for_sentiment(NEGATIVE, "distance")
            - value_for_sentiment(POSITIVE, "distance")
        ).alias("gap"),
        *(
            round_distance(value_for_sentiment(label, F.sqrt("variance"))).alias(
                f"{label}_error"
            )
            for label in SENTIMENTS
        ),
        round_distance(F.sqrt(F.sum("variance"))).alias("gap_error"),
    )


def _compute_review_sums(
    reviews: DataFrame, encoder: SentenceEncoder, splitter: Splitter
) -> DataFrame:
    """Return the copy count and per-copy sums of each distinct review body in a class.

    Only products with at least two reviews in each class are included.
    """
    bodies = assign_sentiment_classes(reviews).select(*CLASS_KEYS, "review_body")
    min_class_size = F.least(
        *(F.count_if(F.col("sentiment") == label) for label in SENTIMENTS)
    ).alias("smaller")
    eligible_products = (
        bodies.groupBy("product_id").agg(min_class_size).filter(F.col("smaller") >= 2)
    )
    eligible_bodies = Lookup.of(eligible_products.drop("smaller")).join_onto(
        bodies, ["product_id"], "semi"
    )
    hashed_df = eligible_bodies.withColumn("body", F.unhex(F.sha2("review_body", 256)))
    totals = (
        encode_unit_vectors(hashed_df, encoder, splitter)
        .groupBy(*CLASS_KEYS, "body")
        .agg(
            F.count_if(F.col("sentence_pos") == 1).alias("copies"),
            F.count("*").alias("n_sentences"),
            F.count("unit").alias("n_usable"),
            vector_sum("unit", encoder.dimensions).alias("direction"),
        )
    )
    n_copies = F.col("copies")
    return checkpoint(
        totals.select(
            *CLASS_KEYS,
            n_copies,
            (F.col("n_sentences") / n_copies).alias("own_sentences"),
            (F.col("n_usable") / n_copies).alias("own_usable"),
            F.transform("direction", lambda total: total / n_copies).alias(
                "own_direction"
            ),
        )
    )


def find_distinctive_words(
    sentences: DataFrame, k: int = 10, layout: ShardLayout | None = None
) -> DataFrame:
    """Return the ``k`` most distinctive words per class, for products with words in both classes.

    A word is assigned to the class in which a larger share of the sentences contain it. ``n_own``
    and ``n_other`` count the sentences containing it in that class and in the other class, and
    ``score`` is the log-likelihood ratio (G-test statistic) of that split. Pass the reviews'
    ``plan_product_layout`` result as ``layout`` to avoid a pass over the sentences.
    """
    # Append an empty-string sentinel to every sentence so the same aggregation also counts sentences.
    distinct_words = F.array_append(F.array_distinct(words("normalized")), "")
    word_counts = checkpoint(
        count_per_product(
            sentences.select(*CLASS_KEYS, "normalized"),
            lambda df: df.withColumn("word", F.explode(distinct_words)),
            ["word"],
            {label: F.count_if(F.col("sentiment") == label) for label in SENTIMENTS},
            layout,
        )
    )
    sentence_counts = word_counts.filter(
        (F.col("word") == "") & (F.least(*SENTIMENTS) > 0)
    ).drop("word")
    totals_lookup = Lookup.of(
        sentence_counts.withColumnsRenamed(
            {label: f"all_{label}" for label in SENTIMENTS}
        )
    )
    n_with_word = [F.col(label) for label in SENTIMENTS]
    class_totals = [F.col(f"all_{label}") for label in SENTIMENTS]
    n_without_word = [total - count for total, count in zip(class_totals, n_with_word)]

    def compute_llr_term(observed: list[Column], i: int) -> Column:
        expected = sum(observed).cast("double") * class_totals[i] / sum(class_totals)
        return F.when(
            observed[i] > 0, observed[i] * F.log(observed[i] / expected)
        ).otherwise(0.0)

    score = 2 * sum(
        compute_llr_term(observed, i)
        for observed in (n_with_word, n_without_word)
        for i in (0, 1)
    )
    scaled_rate_diff = (
        n_with_word[0].cast("decimal(19)") * class_totals[1]
        - n_with_word[1].cast("decimal(19)") * class_totals[0]
    )

    def choose_by_dominant_class(
        if_positive: Column | str, if_negative: Column | str
    ) -> Column:
        return F.when(scaled_rate_diff > 0, if_positive).otherwise(if_negative)

    scored_df = (
        totals_lookup.join_onto(word_counts, ["product_id"])
        .filter(scaled_rate_diff != 0)
        .select(
            "product_id",
            choose_by_dominant_class(*SENTIMENTS).alias("sentiment"),
            "word",
            choose_by_dominant_class(*n_with_word).alias("n_own"),
            choose_by_dominant_class(*reversed(n_with_word)).alias("n_other"),
            F.round(score, 6).alias("score"),
        )
    )
    top_words = top_k_per_group(scored_df, CLASS_KEYS, [F.desc("score"), "word"], k)
    return top_words.select(*CLASS_KEYS, "place", "word", "n_own", "n_other", "score")
