"""Bag-of-words sentiment classification of reviews as positive or negative."""

import math
from dataclasses import dataclass

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.functions.ratings import NEGATIVE, POSITIVE, sentiment
from linernotes.functions.text import normalize_whitespace, has_tokens, tokens
from linernotes.operators.word_table import WordTable
from linernotes.scaling.materialize import checkpoint

HOLDOUT, UNCLASSED = "holdout", "unclassed"

# Sentinel that can never be a real token. It is appended once per review, so the word count
# aggregation also counts reviews.
_REVIEW_MARKER = "."


def _distinct_words():
    return F.array_distinct(tokens(normalize_whitespace("review_body")))


@dataclass(frozen=True)
class SentimentModel:
    """A Naive Bayes classifier over each review's distinct words, trained in one aggregation."""

    word_log_odds: DataFrame
    prior_log_odds: float

    @classmethod
    def fit(cls, reviews: DataFrame, smoothing: float = 1.0) -> "SentimentModel":
        """Fit the model on the ``review_body`` of reviews labelled with a ``sentiment``."""
        labels = (POSITIVE, NEGATIVE)
        word = F.explode(F.array_append(_distinct_words(), _REVIEW_MARKER)).alias(
            "word"
        )
        counts = checkpoint(
            reviews.select("sentiment", word)
            .groupBy("word")
            .agg(
                *(
                    F.count_if(F.col("sentiment") == label).alias(label)
                    for label in labels
                )
            )
        )
        is_word = F.col("word") != _REVIEW_MARKER
        totals = counts.groupBy(is_word).agg(
            *(F.sum(F.col(label) + smoothing) for label in labels)
        )
        log_ratios = {
            is_word_total: math.log(pos / neg)
            for is_word_total, pos, neg in totals.collect()
        }
        log_odds = F.log((F.col(POSITIVE) + smoothing) / (F.col(NEGATIVE) + smoothing))
        weight = F.array(log_odds - log_ratios.get(True, 0.0)).alias("vector")
        return cls(
            counts.filter(is_word).select("word", weight), log_ratios.get(False, 0.0)
        )

    def score(self, reviews: DataFrame) -> DataFrame:
        """Add a ``p_positive`` column. Out-of-vocabulary words are ignored."""
        word_table = WordTable(self.word_log_odds, dimensions=1)
        log_odds_sums = word_table.with_sums(
            reviews, F.array_join(_distinct_words(), " ")
        )
        p_positive = 1 / (1 + F.exp(-self.prior_log_odds - F.get("vector", 0)))
        return log_odds_sums.select(*reviews.columns, p_positive.alias("p_positive"))


@dataclass(frozen=True)
class HoldoutMetrics:
    """Evaluation metrics against rating-based labels.

    Accuracy is None if the holdout set is empty, and AUC is None unless it has both classes.
    """

    n_reviews: int
    accuracy: float | None
    area_under_roc: float | None


def classify_unlabelled(reviews: DataFrame) -> tuple[DataFrame, HoldoutMetrics]:
    """Train on reviews whose rating gives a sentiment label, and score the unlabelled ones.

    Labelled reviews from the latest year are held out and also scored, to evaluate the model on
    text newer than its training data. The ``role`` column distinguishes holdout from unlabelled
    rows. Reviews with no tokens are dropped.
    """
    year = F.year("review_date")
    latest_year = reviews.agg(F.max(year)).first()[0]
    role = F.when(F.isnull("sentiment"), UNCLASSED).when(year == latest_year, HOLDOUT)
    dataset = (
        reviews.filter(has_tokens("review_body"))
        .withColumn("sentiment", sentiment(F.col("star_rating")))
        .withColumn("role", role)
    )
    model = SentimentModel.fit(dataset.filter(F.isnull("role")))
    scored = checkpoint(
        model.score(dataset.filter(F.isnotnull("role"))).drop("review_body")
    )
    return scored.drop("sentiment"), _evaluate_holdout(
        scored.filter(F.col("role") == HOLDOUT)
    )


def _evaluate_holdout(holdout: DataFrame) -> HoldoutMetrics:
    is_positive = F.col("sentiment") == POSITIVE
    is_correct = (F.col("p_positive") > 0.5) == is_positive
    n_reviews, n_positive, accuracy = holdout.agg(
        F.count("*"), F.count_if(is_positive), F.avg(is_correct.cast("double"))
    ).first()
    auc = None
    if 0 < n_positive < n_reviews:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="p_positive")
        auc = evaluator.evaluate(
            holdout.withColumn("label", is_positive.cast("double"))
        )
    return HoldoutMetrics(n_reviews, accuracy, auc)
