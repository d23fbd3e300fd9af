"""Split review bodies into numbered sentences and words, and resolve sentence keys to text."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linernotes.functions.keys import parse_sentence_key
from linernotes.functions.splitters import STANDARD_SPLITTER, Splitter
from linernotes.functions.text import MIN_SENTENCES, has_tokens, normalize
from linernotes.operators.word_counts import count_per_product
from linernotes.scaling.skew import Lookup, ShardLayout, repartition_if_small


def explode_sentences(
    reviews: DataFrame, splitter: Splitter = STANDARD_SPLITTER
) -> DataFrame:
    """Explode ``review_body`` into one row per sentence, with a 1-based ``sentence_pos``."""
    return explode_with_positions(
        splitter.cut(repartition_if_small(reviews)).drop("review_body")
    )


def explode_with_positions(split_reviews: DataFrame) -> DataFrame:
    """Explode the ``sentences`` array into one row per ``sentence`` with its ``sentence_pos``."""
    # Without the coalesce, the optimizer would split the text again just to test for an empty array.
    explode_expr = F.posexplode(F.coalesce("sentences", F.array())).alias(
        "sentence_pos", "sentence"
    )
    exploded = split_reviews.select("*", explode_expr).drop("sentences")
    return exploded.withColumn("sentence_pos", F.col("sentence_pos") + 1)


def align_sentences(
    reviews: DataFrame, old_splitter: Splitter, new_splitter: Splitter
) -> DataFrame:
    """Return the sentences from ``new_splitter`` with their positions under ``old_splitter``.

    ``old_first_pos`` and ``old_last_pos`` are the positions of the old sentences that contain the
    first and last word. ``is_unchanged`` is true if the sentence spans exactly one old sentence.
    """
    other_columns = reviews.drop("review_body").columns
    word_positions = (_word_positions(name).alias(name) for name in ("old", "new"))
    split_reviews = new_splitter.cut(
        old_splitter.cut(reviews, "old"), "new"
    ).withColumn("words", F.arrays_zip(*word_positions))

    def old_positions_at(boundary: str) -> Column:
        return F.filter("words", lambda word: word["new"][boundary])["old"].alias(
            boundary
        )

    zipped = F.arrays_zip(
        "new", old_positions_at("opens"), old_positions_at("closes")
    ).alias("sentences")
    first_word = F.col("sentence.opens")
    last_word = F.col("sentence.closes")
    return explode_with_positions(split_reviews.select(*other_columns, zipped)).select(
        *other_columns,
        "sentence_pos",
        F.col("sentence.new").alias("sentence"),
        first_word["pos"].alias("old_first_pos"),
        last_word["pos"].alias("old_last_pos"),
        (
            first_word["opens"]
            & last_word["closes"]
            & (first_word["pos"] == last_word["pos"])
        ).alias("is_unchanged"),
    )


def _word_positions(sentences_column: str) -> Column:
    """Return each word's sentence ``pos`` and whether it is first (``opens``) or last (``closes``)."""

    def build_word_structs(n_words: Column, sentence_index: Column) -> Column:
        def build_word_struct(word_pos: Column) -> Column:
            boundary_flags = (word_pos == 1).alias("opens"), (
                word_pos == n_words
            ).alias("closes")
            return F.struct((sentence_index + 1).alias("pos"), *boundary_flags)

        return F.transform(F.sequence(F.lit(1), n_words), build_word_struct)

    word_counts = F.transform(
        sentences_column, lambda sentence: F.size(F.split(sentence, " "))
    )
    return F.flatten(F.transform(word_counts, build_word_structs))


def get_sentences_with_words(
    reviews: DataFrame, splitter: Splitter = STANDARD_SPLITTER
) -> DataFrame:
    """Return the sentences that have at least one word, with their ``normalized`` text."""
    sentences = explode_sentences(reviews, splitter).filter(has_tokens("sentence"))
    return sentences.withColumn("normalized", normalize("sentence"))


def get_training_sentences(
    reviews: DataFrame, splitter: Splitter = STANDARD_SPLITTER
) -> DataFrame:
    """Return the sentences that contain words, from reviews with multiple sentences.

    Sentences without words still count towards a review's length.
    """
    return get_sentences_with_words(splitter.long_enough(reviews), splitter)


def compute_sentence_totals(
    reviews: DataFrame, keys: Sequence[str], splitter: Splitter = STANDARD_SPLITTER
) -> DataFrame:
    """Count each group's reviews with a non-null body, their sentences and training sentences."""
    split_reviews = splitter.cut(
        repartition_if_small(reviews.dropna(subset="review_body"))
    ).select(*keys, "sentences")
    n_sentences = F.array_size("sentences")
    n_with_tokens = F.array_size(F.filter("sentences", has_tokens))
    return split_reviews.groupBy(*keys).agg(
        F.count("*").alias("n_reviews"),
        F.sum(n_sentences).alias("n_sentences"),
        F.sum(F.when(n_sentences >= MIN_SENTENCES, n_with_tokens).otherwise(0)).alias(
            "n_tokenized"
        ),
    )


def compare_splitters(
    reviews: DataFrame, splitters: Mapping[str, Splitter]
) -> DataFrame:
    """Count sentences, multi-sentence reviews and differing reviews for each splitter.

    A review differs if its sentence count does not match that of the first splitter.
    """
    sentence_counts = repartition_if_small(reviews.select("review_body"))
    for name, splitter in splitters.items():
        sentence_counts = splitter.measure(sentence_counts, name)
    sentence_counts = sentence_counts.drop("review_body")
    splitter_stats = (
        F.struct(
            F.lit(name).alias("splitter"),
            F.coalesce(F.sum(name), F.lit(0)).alias("n_sentences"),
            F.count_if(sentence_counts[name] >= MIN_SENTENCES).alias("n_long_enough"),
            F.count_if(sentence_counts[name] != sentence_counts[0]).alias(
                "n_differing"
            ),
        )
        for name in splitters
    )
    return sentence_counts.agg(F.array(*splitter_stats).alias("figures")).select(
        F.inline("figures")
    )


def build_vocabulary(
    sentences: DataFrame, keys: Sequence[str], layout: ShardLayout | None = None
) -> DataFrame:
    """Count each word's occurrences, and the sentences and products containing it, per group.

    Passing the reviews' ``layout`` from ``plan_product_layout`` saves a pass over the sentences.
    """

    def explode_words(df: DataFrame) -> DataFrame:
        tokenized = df.withColumn("tokens", F.sort_array(F.split("normalized", " ")))
        exploded = tokenized.select(
            "*", F.posexplode_outer("tokens").alias("index", "word")
        )
        return exploded.filter(F.col("word") != "")

    is_first_occurrence = ~F.col("word").eqNullSafe(F.get("tokens", F.col("index") - 1))
    aggregates = {
        "n_uses": F.count("*"),
        "n_sentences": F.count_if(is_first_occurrence),
    }
    texts = sentences.select(*keys, "product_id", "normalized")
    per_product = count_per_product(
        texts, explode_words, [*keys, "word"], aggregates, layout
    )
    return per_product.groupBy(*keys, "word").agg(
        F.sum("n_uses").alias("n_uses"),
        F.sum("n_sentences").alias("n_sentences"),
        F.count("*").alias("n_products"),
    )


def with_sentence_text(
    df: DataFrame, reviews: DataFrame, splitter: Splitter = STANDARD_SPLITTER
) -> DataFrame:
    """Resolve ``sentence_key`` to ``review_id``, ``sentence_pos``, ``sentence`` and a ``status``.

    The status is "found", or the reason the lookup failed: "bad_key", "no_review" or "no_position".
    Duplicate review ids resolve to the lexicographically smallest body. ``df`` is read twice, and
    its keys must have been generated with the same ``splitter``.
    """
    parsed = df.withColumns(parse_sentence_key(F.col("sentence_key")))
    review_ids = Lookup.of(parsed.select("review_id").dropna().distinct())
    bodies = reviews.select("review_id", "review_body").dropna()
    matched_bodies = (
        review_ids.join_onto(bodies, ["review_id"], "semi")
        .groupBy("review_id")
        .agg(F.min("review_body").alias("review_body"))
    )
    status = (
        F.when(F.isnull("review_id"), "bad_key")
        .when(F.isnull("sentences"), "no_review")
        .when(F.isnull("sentence"), "no_position")
        .otherwise("found")
    )
    return (
        Lookup.of(splitter.cut(matched_bodies).drop("review_body"))
        .join_onto(parsed, ["review_id"], "left")
        .withColumn("sentence", F.get("sentences", F.col("sentence_pos") - 1))
        .select(*parsed.columns, "sentence", status.alias("status"))
    )
