"""A document quality classifier, co-trained on two views (Blum and Mitchell, COLT 1998).

One logistic regression model uses only the text, and the other only the page metadata. In each
round, both score every unlabelled document, and a sample of each model's confident predictions
becomes pseudo-labels for the other. Both are calibrated on held-out labelled rows, so an
uninformative view produces no pseudo-labels and has little effect on the combined score.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linernotes.kernels.arrow import to_lists, to_matrix
from linernotes.llm.common.columns import (
    long_array_literal,
    text_or_empty,
    deterministic_uniform,
)
from linernotes.scaling.materialize import checkpoint
from linernotes.scaling.skew import repartition_if_small

VIEWS = ("content", "metadata")

# Byte classes whose relative frequencies are used as content features.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\r\n",
    bytes(range(0x80, 0x100)),
    string.punctuation.encode().translate(None, b".,"),
    *(char.encode() for char in string.punctuation),
)
_BYTE_CLASS_MATRIX = np.array(
    [[byte in byte_class for byte in range(256)] for byte_class in _BYTE_CLASSES],
    np.float64,
)
_CONTENT_WIDTH = len(_BYTE_CLASSES) + 9

# Metadata values are hashed into this many indicator features.
_METADATA_WIDTH = 128
_N_METADATA_FIELDS = 3

# Every nth labelled row of each class is held out for calibration.
_CALIBRATION_STRIDE = 3


@dataclass(frozen=True)
class CoTrainingSettings:
    """Hyperparameters for co-training.

    Models are fitted on at most ``max_labelled`` labelled rows, sampled by hash. In each of
    ``rounds``, a view pseudo-labels about ``per_round`` documents per class, sampled from all that
    it predicts with at least ``confidence``. A pseudo-label has sample weight ``pseudo_weight``,
    relative to 1 for a true label.
    """

    max_labelled: int = 20_000
    rounds: int = 3
    per_round: int = 500
    confidence: float = 0.95
    pseudo_weight: float = 0.2


@dataclass(frozen=True)
class QualityModel:
    """The prior log-odds of a good document, and each view's calibrated coefficients.

    ``exchanged`` records the number of pseudo-labels each view produced in each round.
    """

    prior: float
    coefficients: dict[str, np.ndarray]
    exchanged: tuple[dict[str, int], ...] = ()

    def log_odds(self, view: str) -> Column:
        """Return a view's calibrated log-odds, computed from the feature column of that name."""
        *weights, intercept = (
            f"{value!r}d" for value in self.coefficients[view].tolist()
        )
        if view == "content":
            terms = (f"content[{i}] * {weight}" for i, weight in enumerate(weights))
        else:
            terms = (
                f"array({', '.join(weights)})[metadata[{i}]]"
                for i in range(_N_METADATA_FIELDS)
            )
        return F.expr(" + ".join([intercept, *terms]))

    def score(self, views: DataFrame) -> DataFrame:
        """Replace the views with ``content_score``, ``metadata_score``, ``score`` and ``keep``.

        Scores are probabilities that a document is good. The views are combined as independent
        evidence, and ``keep`` is true for a score of at least 0.5. Text with no words has all-zero
        features and scores 0.
        """
        has_words = F.array_max("content") > 0
        log_odds_df = views.withColumns(
            {"keep": has_words} | {v: self.log_odds(v) for v in VIEWS}
        )
        combined_score = _sigmoid(F.col("content") + F.col("metadata") - self.prior)
        score = F.when(F.col("keep"), combined_score).otherwise(0.0)
        return log_odds_df.select(
            *(name for name in views.columns if name not in VIEWS),
            *(_sigmoid(F.col(view)).alias(f"{view}_score") for view in VIEWS),
            score.alias("score"),
            (score >= 0.5).alias("keep"),
        )

    def accepted(self, docs: DataFrame) -> DataFrame:
        """Filter to the rows the model keeps, scoring each independently with no join on id."""
        views = repartition_if_small(docs).select(
            F.struct("*").alias("doc"), _content(), _metadata_features()
        )
        return self.score(views).filter("keep").select("doc.*")


def build_document_views(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute and checkpoint ``(doc_id, label, content, metadata)`` for every document row.

    The content view is built from the full ``text``, treating null as empty. The metadata view is
    built from ``source``, ``lang`` and ``n_chars``, treating null as its own category. ``labels``
    has ``(doc_id, quality)``, where 1 is good and 0 is bad. Other values are ignored, and a
    document with conflicting labels or a null id is unlabelled. Duplicate rows are preserved and
    other columns are ignored. Empty input returns no rows.
    """
    grouped_labels = labels.filter(F.col("quality").isin(0, 1)).groupBy("doc_id")
    consistent_labels_df = grouped_labels.agg(F.avg("quality").alias("label")).filter(
        F.col("label").isin(0, 1)
    )
    input_df = repartition_if_small(
        docs.select("doc_id", "text", "source", "lang", "n_chars")
    )
    views = input_df.select("doc_id", _content(), _metadata_features())
    return checkpoint(
        views.join(consistent_labels_df, "doc_id", "left").select(
            "doc_id", "label", *VIEWS
        )
    )


def co_train(
    views: DataFrame, settings: CoTrainingSettings = CoTrainingSettings()
) -> QualityModel:
    """Co-train a quality model on the output of ``build_document_views``.

    Training requires at least two labelled documents per class. With fewer, the returned model
    scores every text that contains words as 0.5, and therefore keeps it.
    """
    nonempty_df = views.filter(F.array_max("content") > 0)
    labelled_df = nonempty_df.filter(F.isnotnull("label"))
    unlabelled_df = nonempty_df.filter(F.isnull("label"))
    sample_key = deterministic_uniform("doc_id")
    sample_fraction = 2 * settings.max_labelled / max(labelled_df.count(), 1)
    shuffled_df = labelled_df.filter(sample_key < sample_fraction).orderBy(
        sample_key, *VIEWS
    )
    sample = shuffled_df.limit(settings.max_labelled).toArrow()
    negative_idx, positive_idx = (
        np.flatnonzero(sample["label"].to_numpy() == label) for label in (0, 1)
    )
    if min(len(negative_idx), len(positive_idx)) < 2:
        zero_coefficients = {
            view: np.zeros(_build_design_matrix(view, sample[view]).shape[1])
            for view in VIEWS
        }
        return QualityModel(0.0, zero_coefficients)

    holdout_idx = np.concatenate(
        [negative_idx[::_CALIBRATION_STRIDE], positive_idx[::_CALIBRATION_STRIDE]]
    )
    calibration = sample.take(holdout_idx)
    training = sample.take(np.setdiff1d(np.arange(sample.num_rows), holdout_idx))
    mean_target = _platt_targets(calibration["label"].to_numpy()).mean()
    prior = math.log(mean_target / (1 - mean_target))
    pseudo_labelled: dict[str, list[pa.Table]] = {view: [] for view in VIEWS}
    exchange_counts: list[dict[str, int]] = []

    def fit() -> QualityModel:
        weight = settings.pseudo_weight
        coefficients = {
            v: _fit_view(v, training, pseudo_labelled[v], weight, calibration)
            for v in VIEWS
        }
        return QualityModel(prior, coefficients, tuple(exchange_counts))

    model = fit()
    for round_no in range(settings.rounds):
        new_labels = _sample_pseudo_labels(unlabelled_df, model, settings, round_no)
        for source_view, target_view in zip(VIEWS, reversed(VIEWS)):
            pseudo_labelled[target_view].append(new_labels[source_view])
        exchange_counts.append(
            {source_view: new_labels[source_view].num_rows for source_view in VIEWS}
        )
        model = fit()
    return model


def extract_content_features(text: bytes) -> np.ndarray:
    """Extract byte class frequencies, repetition ratios and length statistics from UTF-8 text."""
    words = text.split()
    if not words:
        return np.zeros(_CONTENT_WIDTH)
    n_words = len(words)
    lengths = np.fromiter(map(len, words), np.int64, n_words)
    hashes = np.fromiter(map(hash, words), np.int64, n_words)
    frequencies = np.unique(hashes, return_counts=True)[1]
    trigram_hashes = np.sort(
        (hashes[:-2] * 1_000_003 + hashes[1:-1]) * 1_000_003 + hashes[2:]
    )
    lines = [line for line in text.splitlines() if line]
    byte_counts = _BYTE_CLASS_MATRIX @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    word_counts = (
        n_words - len(frequencies),
        frequencies.max() - 1,
        np.count_nonzero(hashes[1:] == hashes[:-1]),
        np.count_nonzero(trigram_hashes[1:] == trigram_hashes[:-1]),
        np.count_nonzero(lengths <= 3),
    )
    ratios = byte_counts / len(text), np.divide(word_counts, n_words)
    text_stats = (
        n_words,
        lengths.sum() / n_words,
        n_words / len(lines),
        len(lines) / len(set(lines)),
    )
    return np.concatenate([*map(np.sqrt, ratios), np.log(text_stats)])


def _content() -> Column:
    def featurize(texts: pa.Array) -> pa.Array:
        features = [extract_content_features(text.as_py()) for text in texts]
        return to_lists(np.array(features, np.float32).reshape(-1, _CONTENT_WIDTH))

    # Mark the UDF nondeterministic so the optimizer does not inline it at every feature reference.
    featurize_udf = F.arrow_udf(featurize, "array<float>").asNondeterministic()
    return featurize_udf(text_or_empty("text").cast("binary")).alias("content")


def _metadata_features() -> Column:
    """Return the hashed feature indices for a page's source, language and log2 size bucket."""
    fields = F.col("source"), F.col("lang"), F.floor(F.log2("n_chars"))
    hashes = (F.xxhash64(F.lit(i), field) for i, field in enumerate(fields))
    return F.array(
        *(F.pmod(hashed, F.lit(_METADATA_WIDTH)) for hashed in hashes)
    ).alias("metadata")


def _sigmoid(log_odds: Column) -> Column:
    return (1 + F.tanh(log_odds / 2)) / 2


def _build_design_matrix(view: str, values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a view's column to a matrix, appending a column of ones for the intercept."""
    if view == "content":
        features = to_matrix(values, _CONTENT_WIDTH)
    else:
        features = np.zeros((len(values), _METADATA_WIDTH))
        np.put_along_axis(features, to_matrix(values, _N_METADATA_FIELDS), 1, axis=1)
    return np.column_stack([features, np.ones(len(features))])


def _sample_pseudo_labels(
    unlabelled_df: DataFrame,
    model: QualityModel,
    settings: CoTrainingSettings,
    round_no: int,
) -> dict[str, pa.Table]:
    """Return a pseudo-labelled sample of each view's confident predictions.

    A confident prediction must also differ from the prior by at least 1 in log-odds, so class
    imbalance alone cannot produce pseudo-labels.
    """
    threshold = math.log(settings.confidence / (1 - settings.confidence))
    low = min(-threshold, model.prior - 1)
    high = max(threshold, model.prior + 1)

    def assign_stratum(view_idx: int, view: str) -> Column:
        log_odds = model.log_odds(view)
        return F.when(log_odds <= low, 2 * view_idx).when(
            log_odds >= high, 2 * view_idx + 1
        )

    strata = F.array(
        *(assign_stratum(view_idx, view) for view_idx, view in enumerate(VIEWS))
    )
    confident_df = unlabelled_df.withColumn("lesson", F.explode(strata)).filter(
        F.isnotnull("lesson")
    )
    counts = dict(confident_df.groupBy("lesson").count().collect())
    stratum_size = F.get(
        long_array_literal(counts.get(stratum, 0) for stratum in range(2 * len(VIEWS))),
        "lesson",
    )
    # Each round takes the next slice of a fixed hash order, so that it samples new documents.
    is_sampled = (
        F.floor(
            deterministic_uniform("doc_id", *VIEWS) * stratum_size / settings.per_round
        )
        == round_no
    )
    label = (F.col("lesson") % 2).cast("double").alias("label")
    sampled_df = (
        confident_df.filter(is_sampled)
        .select("doc_id", label, *VIEWS, "lesson")
        .distinct()
    )
    sample = sampled_df.toArrow().sort_by("doc_id")
    source_view_idx = sample["lesson"].to_numpy() // 2
    return {
        view: sample.filter(source_view_idx == view_idx)
        for view_idx, view in enumerate(VIEWS)
    }


def _fit_view(
    view: str,
    training: pa.Table,
    pseudo_labelled: Sequence[pa.Table],
    pseudo_weight: float,
    calibration: pa.Table,
) -> np.ndarray:
    """Fit one view on true and pseudo-labels, and fold Platt scaling into the coefficients."""
    design = np.vstack(
        [
            _build_design_matrix(view, table[view])
            for table in (training, *pseudo_labelled)
        ]
    )
    labels = np.concatenate(
        [table["label"].to_numpy() for table in (training, *pseudo_labelled)]
    )
    weights = np.where(np.arange(len(labels)) < training.num_rows, 1.0, pseudo_weight)
    # Ratios vary by about 0.1 and indicators by 1, so equal regularization needs different penalties.
    coefficients = _fit_logistic_regression(
        design, labels, weights, 0.01 if view == "content" else 1.0
    )
    margins = _build_design_matrix(view, calibration[view]) @ coefficients
    calibration_design = np.column_stack([margins, np.ones(len(margins))])
    targets = _platt_targets(calibration["label"].to_numpy())
    slope, intercept = _fit_logistic_regression(
        calibration_design, targets, np.ones(len(margins)), 1.0
    )
    coefficients *= slope
    coefficients[-1] += intercept
    return coefficients


def _platt_targets(labels: np.ndarray) -> np.ndarray:
    """Smooth labels away from 0 and 1 to avoid overconfidence, more so for smaller classes."""
    n_positive = labels.sum()
    return np.where(
        labels == 1,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(labels) - n_positive + 2),
    )


def _fit_logistic_regression(
    design: np.ndarray, targets: np.ndarray, weights: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit L2-regularized logistic regression using damped Newton steps.

    The last coefficient is the intercept, which is almost unpenalized.
    """
    l2_penalties = np.append(np.full(design.shape[1] - 1, penalty), 1e-6)

    def loss(candidate: np.ndarray) -> float:
        margins = design @ candidate
        return (
            weights @ (np.logaddexp(0, margins) - targets * margins)
            + l2_penalties @ candidate**2 / 2
        )

    coefficients = np.zeros(design.shape[1])
    while True:
        predicted = (1 + np.tanh(design @ coefficients / 2)) / 2
        gradient = (
            design.T @ (weights * (predicted - targets)) + l2_penalties * coefficients
        )
        weighted_design = (
            design * np.sqrt(weights * predicted * (1 - predicted))[:, None]
        )
        step = np.linalg.solve(
            weighted_design.T @ weighted_design + np.diag(l2_penalties), gradient
        )
        previous_loss = loss(coefficients)
        while (new_loss := loss(coefficients - step)) > previous_loss:
            step /= 2
        coefficients -= step
        if previous_loss - new_loss < 1e-4:
            return coefficients
