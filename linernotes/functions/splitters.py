"""Pluggable strategies for splitting the ``review_body`` column into sentences."""

import hashlib
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.functions.text import (
    MIN_SENTENCES,
    has_min_sentences,
    split_into_sentences,
    sentence_count,
)


class Splitter(ABC):
    """Sentence splitter interface used by curation and the similarity jobs.

    Implementations split only on whitespace and preserve all of the text.
    """

    @property
    @abstractmethod
    def fingerprint(self) -> str:
        """Alphanumeric identifier that distinguishes splitters with different behaviour."""

    @abstractmethod
    def cut(self, reviews: DataFrame, output_col: str = "sentences") -> DataFrame:
        """Add an array column of sentences in order: null for a null body, empty for a blank one."""

    def measure(self, reviews: DataFrame, output_col: str = "n_sentences") -> DataFrame:
        """Add a sentence count column."""
        return self.cut(reviews, output_col).withColumn(
            output_col, F.array_size(output_col)
        )

    def long_enough(
        self, reviews: DataFrame, min_sentences: int = MIN_SENTENCES
    ) -> DataFrame:
        """Filter to reviews with at least ``min_sentences`` sentences."""
        return (
            self.measure(reviews, "_length")
            .filter(F.col("_length") >= min_sentences)
            .drop("_length")
        )


@dataclass(frozen=True)
class StandardSplitter(Splitter):
    """Splits after every sentence terminator, and counts sentences without materializing them."""

    fingerprint = "standard"

    def cut(self, reviews: DataFrame, output_col: str = "sentences") -> DataFrame:
        return reviews.withColumn(output_col, split_into_sentences("review_body"))

    def measure(self, reviews: DataFrame, output_col: str = "n_sentences") -> DataFrame:
        return reviews.withColumn(output_col, sentence_count("review_body"))

    def long_enough(
        self, reviews: DataFrame, min_sentences: int = MIN_SENTENCES
    ) -> DataFrame:
        return reviews.filter(has_min_sentences("review_body", min_sentences))


@dataclass(frozen=True)
class AbbreviationSplitter(Splitter):
    """Splits like ``StandardSplitter``, except after the given abbreviations, such as "dr."."""

    abbreviations: Sequence[str]

    @property
    def fingerprint(self) -> str:
        serialized = "\n".join(sorted(set(self.abbreviations)))
        return "listed" + hashlib.sha256(serialized.encode()).hexdigest()[:16]

    def cut(self, reviews: DataFrame, output_col: str = "sentences") -> DataFrame:
        return reviews.withColumn(
            output_col, split_into_sentences("review_body", self.abbreviations)
        )


STANDARD_SPLITTER = StandardSplitter()
