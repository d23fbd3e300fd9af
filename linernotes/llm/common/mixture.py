"""Target mixture weights for the sources of a corpus."""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def source_key() -> Column:
    """Return a non-null string key that is unique per ``source`` and preserves its sort order."""
    return F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))


@dataclass(frozen=True)
class Mixture:
    """Relative weights of the named sources, each of which has its own queue.

    All other sources, including null, share a final queue with weight ``rest``.
    """

    named: Mapping[str, float]
    rest: float = 0.0

    def __post_init__(self) -> None:
        if not all(0 <= weight < math.inf for weight in self.weights):
            raise ValueError("Weights must be finite and not negative.")

    @classmethod
    def measure(
        cls,
        df: DataFrame,
        size: Column,
        max_sources: int | None = None,
        min_share: float = 0.0,
    ) -> "Mixture":
        """Compute the observed mixture, weighting each ``source`` by its total ``size``.

        By default, every non-null source is named. ``max_sources`` limits this to the largest
        sources, and ``min_share`` pools the smallest until no queue falls below that fraction.
        """
        sizes = df.groupBy("source").agg(F.sum(size).alias("size"))
        total = sizes.agg(F.sum("size")).first()[0] or 0
        eligible = sizes.filter(
            F.col("source").isNotNull() & (F.col("size") >= total * min_share)
        )
        ranked = eligible.orderBy(F.desc("size"), "source")
        named = dict(
            ranked.collect() if max_sources is None else ranked.take(max_sources)
        )
        if named and 0 < total - sum(named.values()) < total * min_share:
            named.popitem()
        return cls(named, total - sum(named.values()))

    @property
    def weights(self) -> list[float]:
        """The weights, in queue index order."""
        return [*self.named.values(), self.rest]

    def tempered(self, exponent: float = 0.5) -> "Mixture":
        """Downweight queues above the mean weight, from ``x * mean`` to ``x**exponent * mean``.

        Other weights are unchanged, so the resulting mixture never requires repeating a document.
        """
        mean = sum(self.weights) / max(sum(weight > 0 for weight in self.weights), 1)
        *named, rest = (
            w if w <= mean else mean * (w / mean) ** exponent for w in self.weights
        )
        return Mixture(dict(zip(self.named, named)), rest)

    def queue(self) -> Column:
        """Return the queue index for each row's ``source``."""
        position = F.array_position(
            F.lit(list(self.named)).cast("array<string>"), F.col("source")
        )
        return (
            F.when(position > 0, position - 1)
            .otherwise(len(self.named))
            .cast("int")
            .alias("queue")
        )
