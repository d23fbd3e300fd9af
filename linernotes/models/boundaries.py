"""An unsupervised statistical sentence splitter, based on Punkt (Kiss and Strunk, 2006).

The model learns which words are abbreviations and which are sentence starters when capitalized. It
uses them to suppress the standard splitter's boundaries after abbreviations, initials, ordinal
numbers and ellipses, unless the next word clearly starts a new sentence.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes.functions.splitters import Splitter
from linernotes.functions.text import normalize_whitespace, split_into_sentences
from linernotes.scaling.materialize import checkpoint, compute_content_fingerprint
from linernotes.scaling.skew import Lookup, repartition_if_small

# Values from the paper: P(period | abbreviation) and the abbreviation score threshold.
_ABBREVIATION_PERIOD_RATE = 0.99
_MIN_ABBREVIATION_SCORE = 0.3

_MIN_STARTER_COUNT = 10

# Normalized text has no newlines, so they can safely delimit reviews and sentences.
_REVIEW_BOUNDARY_MARKER = "\n"

# Matches a word (possibly with internal periods, as in "e.g") plus any trailing period and
# adjacent boundary markers.
_WORD_PATTERN = (
    r"\n?(?<![\p{L}\p{N}'’])\p{L}++(?:\.\p{L}(?!\p{L})){0,5}+(?:\.(?!\.)\n?)?"
)

MODEL_SCHEMA = "word string, is_abbreviation boolean, is_starter boolean"


@dataclass(frozen=True, eq=False)
class BoundaryModel(Splitter):
    """A sentence splitter backed by a materialized table of abbreviations and sentence starters.

    Words are stored in lowercase without a trailing period. The table grows with the vocabulary,
    so it is joined to the candidate boundaries rather than collected to the driver.
    """

    words: DataFrame

    @classmethod
    def fit(cls, reviews: DataFrame) -> "BoundaryModel":
        """Fit the model on all review bodies."""
        word_stats = checkpoint(_compute_word_stats(reviews))
        period_rate, review_end_rate = word_stats.agg(
            F.try_divide(F.sum("n_dotted"), F.sum("n_uses")),
            F.try_divide(F.sum("n_last"), F.sum("n_dotted")),
        ).first()
        # Common sentence-final words also precede a period, but unlike abbreviations they often
        # end reviews too.
        rarely_ends_review = F.col("n_last") <= F.col("n_dotted") * review_end_rate / 2
        meets_min_score = (
            _abbreviation_score(F.lit(period_rate)) >= _MIN_ABBREVIATION_SCORE
        )
        # Unlike a proper noun, a sentence starter is often lowercase or mostly sentence-initial.
        often_lowercase = F.col("n_lowercase") > F.col("n_uses") / 4
        often_starts_review = F.col("n_first") >= F.greatest(
            F.col("n_uses") * review_end_rate / 2, F.lit(_MIN_STARTER_COUNT)
        )
        word_flags = word_stats.select(
            "word",
            F.coalesce(meets_min_score & rarely_ends_review, F.lit(False)).alias(
                "is_abbreviation"
            ),
            (often_lowercase | often_starts_review).alias("is_starter"),
        )
        return cls(
            checkpoint(
                word_flags.filter(F.col("is_abbreviation") | F.col("is_starter"))
            )
        )

    def save(self, path: str) -> None:
        """Write the model as Parquet to a new directory."""
        self.words.write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BoundaryModel":
        """Load a saved model, or any Parquet table that matches ``MODEL_SCHEMA``."""
        return cls(spark.read.schema(MODEL_SCHEMA).parquet(path))

    @cached_property
    def fingerprint(self) -> str:
        return "trained" + compute_content_fingerprint(self.words)

    def cut(self, reviews: DataFrame, name: str = "sentences") -> DataFrame:
        def append_separator(segment: Column, index: Column) -> Column:
            return F.concat(
                segment,
                F.when(F.array_contains("_undone", index), " ").otherwise(
                    _REVIEW_BOUNDARY_MARKER
                ),
            )

        hashed_reviews = reviews.withColumn(
            "_body", F.unhex(F.sha2("review_body", 256))
        )
        joined = Lookup.of(self._undone_cuts(hashed_reviews)).join_onto(
            hashed_reviews, ["_body"], "left"
        )
        delimited_text = F.array_join(
            F.transform(split_into_sentences("review_body"), append_separator), ""
        )
        sentences = F.array_remove(F.split(delimited_text, _REVIEW_BOUNDARY_MARKER), "")
        return joined.select(*reviews.columns, sentences.alias(name))

    @cached_property
    def _lookups(self) -> tuple[Lookup, Lookup]:
        """Lookup tables of abbreviations (join key ``last``) and starters (join key ``next``)."""
        word_with_period = F.concat("word", F.lit(".")).alias("last")
        abbreviations = self.words.filter("is_abbreviation").select(
            word_with_period, "is_abbreviation"
        )
        starters = self.words.filter("is_starter").select(
            F.col("word").alias("next"), "is_starter"
        )
        return Lookup.of_stored(abbreviations), Lookup.of_stored(starters)

    def _undone_cuts(self, hashed_reviews: DataFrame) -> DataFrame:
        """Return the indices of the standard splitter's false boundaries, per affected body."""
        abbreviations, starters = self._lookups
        is_abbreviated = F.col("is_initial") | F.isnotnull("is_abbreviation")
        boundaries = abbreviations.join_onto(
            _find_period_boundaries(hashed_reviews), ["last"], "left"
        )
        candidates = starters.join_onto(
            boundaries.filter(is_abbreviated | F.col("trails_on")), ["next"], "left"
        )
        false_boundaries = candidates.filter(
            (is_abbreviated & F.isnull("is_starter")) | F.col("trails_on")
        )
        return false_boundaries.groupBy("_body").agg(
            F.collect_set("index").alias("_undone")
        )


def _find_period_boundaries(hashed_reviews: DataFrame) -> DataFrame:
    """Return one row per standard-splitter boundary after a period, with the adjacent words."""
    segment = F.col("piece")
    next_segment = F.get("pieces", F.col("index") + 1)
    last_word = F.ltrim(F.substring_index(segment, " ", -1), F.lit("\"'(["))
    next_capitalized_word = F.regexp_extract(
        next_segment, r"^\p{Lu}\p{Ll}*+(?![\p{L}.])", 0
    )
    # A lowercase next word only indicates a continuation if the author capitalizes sentences.
    is_continuation = _starts_lowercase(next_segment) & ~_starts_lowercase(
        F.get("pieces", 0)
    )
    is_ordinal_or_ellipsis = last_word.rlike(r"^[0-9]++.$") | segment.endswith("...")
    return (
        repartition_if_small(hashed_reviews.select("_body", "review_body"))
        .select("_body", split_into_sentences("review_body").alias("pieces"))
        .select("*", F.posexplode_outer("pieces").alias("index", "piece"))
        .filter(next_segment.isNotNull() & segment.endswith("."))
        .select(
            "_body",
            "index",
            F.lower(last_word).alias("last"),
            F.lower(next_capitalized_word).alias("next"),
            last_word.rlike(r"^\p{Lu}.$").alias("is_initial"),
            (is_continuation & is_ordinal_or_ellipsis).alias("trails_on"),
        )
    )


def _compute_word_stats(reviews: DataFrame) -> DataFrame:
    """Count occurrences per word: total, with a period, lowercase, and first or last in a review."""
    text = F.concat(
        F.lit(_REVIEW_BOUNDARY_MARKER),
        normalize_whitespace("review_body"),
        F.lit(_REVIEW_BOUNDARY_MARKER),
    )
    raw_tokens = repartition_if_small(reviews).select(
        F.explode(F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0))
    )
    raw_token = F.col("col")
    token = F.trim(raw_token, F.lit(_REVIEW_BOUNDARY_MARKER))
    conditions = {
        "n_uses": F.lit(True),
        "n_dotted": token.endswith("."),
        "n_lowercase": _starts_lowercase(token),
        "n_first": raw_token.startswith(_REVIEW_BOUNDARY_MARKER),
        "n_last": raw_token.endswith(_REVIEW_BOUNDARY_MARKER),
    }
    by_word = (
        raw_tokens.groupBy(raw_token)
        .count()
        .groupBy(F.lower(F.rtrim(token, F.lit("."))).alias("word"))
    )
    return by_word.agg(
        *(
            F.sum(F.col("count") * condition.cast("int")).alias(name)
            for name, condition in conditions.items()
        )
    )


def _abbreviation_score(period_rate: Column) -> Column:
    """Return the log-likelihood ratio that a word always takes a period.

    The ratio is scaled to favour short words and words with internal periods.
    """
    n_with_period = F.col("n_dotted")
    n_without_period = F.col("n_uses") - F.col("n_dotted")

    def log_likelihood(rate: Column) -> Column:
        return n_with_period * F.log(rate) + n_without_period * F.log(1 - rate)

    log_ratio = 2 * (
        log_likelihood(F.lit(_ABBREVIATION_PERIOD_RATE)) - log_likelihood(period_rate)
    )
    n_letters = F.length(F.replace("word", F.lit("."), F.lit("")))
    n_periods = F.length("word") - n_letters + 1
    return (
        log_ratio * F.exp(-n_letters) * n_periods * F.pow(n_letters, -n_without_period)
    )


def _starts_lowercase(text: Column) -> Column:
    return text.rlike(r"^\p{Ll}")
