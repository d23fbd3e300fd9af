"""Build each class's center report directly from review text, without shuffling its vectors."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linernotes.functions.splitters import STANDARD_SPLITTER, Splitter
from linernotes.kernels.centers import find_centers_and_neighbors, iter_complete_groups
from linernotes.operators.classes import assign_sentiment_classes
from linernotes.operators.encoders import (
    SentenceEncoder,
    plan_class_layout,
    encode_in_place,
    encode_classes,
)
from linernotes.operators.sentences import explode_with_positions
from linernotes.operators.similarity import N_NEIGHBOURS, center_report
from linernotes.operators.vector_groups import ColocatedGroups, VectorGroups
from linernotes.scaling.blocks import get_task_count
from linernotes.scaling.materialize import checkpoint
from linernotes.scaling.skew import find_oversized_keys, repartition_if_small
from linernotes.schema import CLASS_KEYS, SENTENCE_IDS
from linernotes.settings import BLOCK_VECTORS

# With the default block size and 32 dimensions, one task handles a class of up to 4 MB of text.
_TEXT_BYTES_PER_BLOCK_VALUE = 32_768
_TEXT_BYTES_PER_TASK = 128 * 1024 * 1024

_REPORT_SCHEMA = (
    "product_id string, sentiment string, place int, n_sentences bigint, avg_distance double, "
    "review_id string, sentence_pos int, sentence string, distance double"
)


def compute_class_sizes(reviews: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute each class's row count (``n_rows``), text size (``n_bytes``) and extra aggregates."""
    n_rows = F.count("*").alias("n_rows")
    n_bytes = F.sum(F.octet_length("review_body")).alias("n_bytes")
    return (
        assign_sentiment_classes(reviews)
        .groupBy(*CLASS_KEYS)
        .agg(n_rows, n_bytes, *aggregates)
    )


@dataclass(frozen=True)
class ClassTexts:
    """Reviews of all classes, split by whether a class's vectors fit in a single task.

    The ``small`` classes are shuffled as text, then encoded and reported on in the same task.
    The few ``large`` classes are encoded in their existing partitions and aggregated across tasks.
    ``large_sizes`` holds the measured ``n_rows`` of each large class.
    """

    small: DataFrame
    large: DataFrame | None
    splitter: Splitter
    n_tasks: int
    large_sizes: DataFrame | None = None

    @classmethod
    def of(
        cls,
        reviews: DataFrame,
        dimensions: int,
        splitter: Splitter = STANDARD_SPLITTER,
        superset: DataFrame | None = None,
        sizes: DataFrame | None = None,
    ) -> "ClassTexts":
        """Split reviews by class size, optionally measured on a ``superset`` that is cheaper to read.

        Pass an existing ``compute_class_sizes`` result as ``sizes`` to avoid a scan.
        """
        max_class_bytes = (
            BLOCK_VECTORS.get(reviews.sparkSession)
            * _TEXT_BYTES_PER_BLOCK_VALUE
            // dimensions
        )
        if sizes is None:
            sizes = compute_class_sizes(reviews if superset is None else superset)
        large_keys, n_bytes = find_oversized_keys(
            sizes, F.col("n_bytes"), max_class_bytes
        )
        n_tasks = get_task_count(reviews.sparkSession, n_bytes / _TEXT_BYTES_PER_TASK)
        if large_keys.is_empty:
            return cls(reviews, None, splitter, n_tasks)
        splits = (
            large_keys.join_onto(assign_sentiment_classes(reviews), CLASS_KEYS, how)
            for how in ("anti", "semi")
        )
        return cls(*splits, splitter, n_tasks, large_keys.rows)

    def with_large_saved(self) -> "ClassTexts":
        """Checkpoint the large classes, if any, so that several encoders can reuse them."""
        if self.large is None:
            return self
        projected_df = self.large.select(
            "product_id", "star_rating", "review_id", "review_body"
        )
        return replace(self, large=checkpoint(projected_df))

    def center_report(
        self, encoder: SentenceEncoder, k: int = N_NEIGHBOURS
    ) -> DataFrame:
        """Return the ``similarity.center_report`` rows for all classes."""
        if encoder.keeps_order:
            small_report = self._within_tasks(encoder, k)
        else:
            small_report = center_report(
                encode_classes(self.small, encoder, splitter=self.splitter), k
            )
        if self.large is None:
            return small_report
        return small_report.union(center_report(self._encoded_large(encoder), k))

    def encoded(self, encoder: SentenceEncoder) -> ColocatedGroups:
        """Return the sentence vectors of all classes. Requires an encoder with ``keeps_order``."""
        small_groups = self._gathered(encoder)
        if self.large is None:
            return ColocatedGroups(small_groups, None)
        return ColocatedGroups(small_groups, self._encoded_large(encoder))

    def _encoded_large(self, encoder: SentenceEncoder) -> VectorGroups:
        layout = plan_class_layout(self.large, encoder.dimensions, self.large_sizes)
        return encode_classes(self.large, encoder, layout, self.splitter)

    def _within_tasks(self, encoder: SentenceEncoder, k: int) -> DataFrame:
        dimensions = encoder.dimensions
        columns = StructType.fromDDL(_REPORT_SCHEMA).names

        def build_partition_report(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for classes in iter_complete_groups(batches, CLASS_KEYS):
                report = find_centers_and_neighbors(
                    classes, CLASS_KEYS, SENTENCE_IDS, dimensions, k
                )
                yield from report.select(columns).to_batches()

        return self._gathered(encoder).rows.mapInArrow(
            build_partition_report, _REPORT_SCHEMA
        )

    def _gathered(self, encoder: SentenceEncoder) -> VectorGroups:
        bodies = assign_sentiment_classes(self.small).select(
            *CLASS_KEYS, "review_id", "review_body"
        )
        split_df = self.splitter.cut(repartition_if_small(bodies)).drop("review_body")
        partitioned_df = split_df.repartition(self.n_tasks, *CLASS_KEYS)
        sentences = explode_with_positions(
            partitioned_df.sortWithinPartitions(*CLASS_KEYS)
        )
        return encode_in_place(sentences, encoder)
