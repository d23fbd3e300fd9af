"""Interchangeable sentence encoders that convert the ``sentence`` column to a unit vector."""

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linernotes.functions.splitters import STANDARD_SPLITTER, Splitter
from linernotes.functions.text import normalize
from linernotes.functions.vectors import zero_vector
from linernotes.kernels.arrow import tokenize_texts, to_lists, to_unit_lists
from linernotes.operators.classes import assign_sentiment_classes
from linernotes.operators.sentences import explode_sentences
from linernotes.operators.vector_groups import VectorGroups
from linernotes.operators.word_table import WordTable
from linernotes.scaling.blocks import VALUES_PER_TASK
from linernotes.scaling.skew import ShardLayout
from linernotes.schema import CLASS_KEYS, SENTENCE_IDS

_TYPICAL_SENTENCES_PER_REVIEW = 5


class SentenceEncoder(Protocol):
    """Encoder interface required by the similarity reports.

    ``keeps_order`` is true if encoding preserves partitioning and row order within partitions.
    """

    dimensions: int
    keeps_order: bool

    def encode(self, sentences: DataFrame) -> DataFrame:
        """Add ``unit``: the unit vector of the raw ``sentence``, or null if it has none."""


class WordTableEncoder:
    """Encode a sentence as the L2-normalized sum of its pretrained word vectors.

    Out-of-vocabulary words are skipped, and ``n_known`` counts the remaining words.
    """

    def __init__(self, word_vectors: DataFrame, dimensions: int | None = None):
        """Create an encoder from a table with a unique ``word`` column and a ``vector`` column.

        ``dimensions`` defaults to the length of the vectors.
        """
        self._table = WordTable(word_vectors, dimensions=dimensions)
        self.dimensions = self._table.dimensions
        self.keeps_order = self._table.sums_in_place

    def encode(self, sentences: DataFrame) -> DataFrame:
        """Add ``n_known`` and ``unit``."""
        return self._table.with_units(sentences, normalize("sentence"))


@dataclass(frozen=True)
class HashedEncoder:
    """Encode word counts with MD5 feature hashing. Needs no model but only measures word overlap."""

    dimensions: int = 64
    keeps_order = True

    def encode(self, sentences: DataFrame) -> DataFrame:
        """Add ``unit``."""
        return sentences.withColumn("unit", self._counts(to_unit_lists))

    def count(self, sentences: DataFrame) -> DataFrame:
        """Add the unnormalized ``vector``, whose values sum to the number of words."""
        return sentences.withColumn("vector", self._counts(to_lists))

    def _counts(self, to_arrow: Callable[[np.ndarray], pa.Array]) -> Column:
        n_buckets = self.dimensions

        def hash_to_bucket(word: str) -> int:
            digest = hashlib.md5(word.encode(), usedforsecurity=False).digest()
            return int.from_bytes(digest[:4], "big") % n_buckets

        @F.arrow_udf("array<double>")
        def count_buckets(normalized: pa.Array) -> pa.Array:
            vocabulary, token_ids, row_indices = tokenize_texts(normalized)
            buckets = np.fromiter(map(hash_to_bucket, vocabulary), np.int64)[token_ids]
            counts = np.bincount(
                row_indices * n_buckets + buckets, minlength=len(normalized) * n_buckets
            )
            return to_arrow(counts.reshape(-1, n_buckets).astype(np.float64))

        return count_buckets(normalize("sentence"))


@dataclass(frozen=True)
class ModelEncoder:
    """Encode sentences by running an arbitrary Python model on the executors.

    ``load`` is called once per task and returns a function that maps a list of raw sentences to a
    matrix with one row per sentence. That function receives at most ``batch_size`` sentences per
    call.
    """

    load: Callable[[], Callable[[list[str]], np.ndarray]]
    dimensions: int
    batch_size: int = 1024
    keeps_order = True

    def encode(self, sentences: DataFrame) -> DataFrame:
        """Add ``unit``, which is null where the model's vector is zero or not finite."""
        load = self.load
        dimensions = self.dimensions
        batch_size = self.batch_size

        @F.arrow_udf("array<double>")
        def run_model(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model = load()
            for batch in batches:
                vectors = np.empty((len(batch), dimensions))
                for start in range(0, len(batch), batch_size):
                    texts = batch[start : start + batch_size].to_pylist()
                    output = np.asarray(model(texts))
                    if output.shape != (len(texts), dimensions):
                        raise ValueError(
                            f"Expected {len(texts)} vectors of {dimensions}, got {output.shape}."
                        )
                    vectors[start : start + batch_size] = output
                yield to_unit_lists(vectors)

        return sentences.withColumn("unit", run_model("sentence"))


def encode_unit_vectors(
    reviews: DataFrame, encoder: SentenceEncoder, splitter: Splitter = STANDARD_SPLITTER
) -> DataFrame:
    """Return one row per sentence with its ``unit`` vector, or null if the encoder produces none."""
    return encoder.encode(explode_sentences(reviews, splitter))


def with_vectors(sentences: DataFrame, encoder: SentenceEncoder) -> DataFrame:
    """Add ``vector``: each sentence's unit vector, or the zero vector if it has none."""
    vector = F.coalesce("unit", zero_vector(encoder.dimensions))
    return encoder.encode(sentences).withColumn("vector", vector).drop("unit")


def embed(
    reviews: DataFrame, encoder: SentenceEncoder, splitter: Splitter = STANDARD_SPLITTER
) -> DataFrame:
    """Return one row per sentence with its embedding in ``vector``."""
    return with_vectors(explode_sentences(reviews, splitter), encoder)


def plan_class_layout(
    reviews: DataFrame, dimensions: int, class_counts: DataFrame | None = None
) -> ShardLayout:
    """Plan shards for the sentence vectors of these reviews, or a subset, without encoding them.

    Pass each class's precomputed ``n_rows`` as ``class_counts`` to avoid a scan.
    """
    reviews_per_task = VALUES_PER_TASK // (dimensions * _TYPICAL_SENTENCES_PER_REVIEW)
    if class_counts is None:
        return ShardLayout.measure(
            assign_sentiment_classes(reviews), CLASS_KEYS, reviews_per_task
        )
    return ShardLayout.measure(
        class_counts, CLASS_KEYS, reviews_per_task, weight="n_rows"
    )


def get_class_sentences(
    reviews: DataFrame, splitter: Splitter = STANDARD_SPLITTER
) -> DataFrame:
    """Explode positive and negative reviews into sentences, with their class keys and ids."""
    bodies = assign_sentiment_classes(reviews).select(
        *CLASS_KEYS, "review_id", "review_body"
    )
    return explode_sentences(bodies, splitter)


def encode_in_place(sentences: DataFrame, encoder: SentenceEncoder) -> VectorGroups:
    """Encode the output of ``get_class_sentences`` without repartitioning the vectors.

    Suitable for a small number of classes.
    """
    unit_vectors = encoder.encode(sentences).select(*sentences.columns, "unit")
    return VectorGroups(unit_vectors, CLASS_KEYS, SENTENCE_IDS, encoder.dimensions)


def encode_classes(
    reviews: DataFrame,
    encoder: SentenceEncoder,
    layout: ShardLayout | None = None,
    splitter: Splitter = STANDARD_SPLITTER,
) -> VectorGroups:
    """Encode the sentences of every class and shard the vectors. Scales to any number of classes."""
    layout = layout or plan_class_layout(reviews, encoder.dimensions)
    return encode_in_place(get_class_sentences(reviews, splitter), encoder).arranged(
        layout
    )
