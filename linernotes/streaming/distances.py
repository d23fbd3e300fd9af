"""Streaming jobs that compute sentence distances incrementally."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes.functions.splitters import STANDARD_SPLITTER, Splitter
from linernotes.functions.vectors import unit_cosine_distance
from linernotes.operators.changes import ADD, EDIT
from linernotes.operators.classes import assign_sentiment_classes
from linernotes.operators.encoders import SentenceEncoder
from linernotes.operators.sentences import explode_sentences
from linernotes.operators.similarity import average_distance
from linernotes.operators.vector_groups import (
    CLASS_SUMS_SCHEMA,
    update_group_sums,
    compute_group_sums,
    with_unit_vector,
)
from linernotes.scaling.skew import Lookup
from linernotes.schema import CLASS_KEYS
from linernotes.streaming.job import StreamJob, deduplicate_stream


class RunningClassDistance(StreamJob):
    """Maintains the exact average pairwise distance of each class as sentence vectors arrive.

    Each class is stored as the sum of its unit vectors, which covers all pairs across batches
    without retaining earlier vectors. Each batch upserts only the classes it affects.
    """

    def __init__(self, spark: SparkSession, folder: str, dimensions: int):
        super().__init__(spark, folder)
        self.dimensions = dimensions
        schema = f"{CLASS_SUMS_SCHEMA}, avg_distance double"
        self.classes = self._table("classes", schema, key=CLASS_KEYS)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(assign_sentiment_classes(stream), "sentence_key")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_sums_df = compute_group_sums(
            with_unit_vector(batch_df, self.dimensions), CLASS_KEYS, self.dimensions
        )
        stored_sums_df = self.classes.read(before=batch_id)
        totals_df = update_group_sums(
            stored_sums_df, batch_sums_df, CLASS_KEYS, self.dimensions
        )
        self.classes.update(
            totals_df.withColumn("avg_distance", average_distance()), batch_id
        )

    def read(self) -> DataFrame:
        return self.classes.read().drop("direction")


class CenterDistanceScorer(StreamJob):
    """Scores each sentence of added and edited reviews by cosine distance to its class center.

    The distance is null if the class has no center or the sentence has no unit vector.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        encoder: SentenceEncoder,
        splitter: Splitter = STANDARD_SPLITTER,
    ):
        super().__init__(spark, folder)
        self.encoder = encoder
        self.splitter = splitter
        self.centers = self._table(
            "centers", "product_id string, sentiment string, center array<double>"
        )
        self.scores = self._table(
            "scores",
            "change_id bigint, sentence_pos int, product_id string, sentiment string, "
            "sentence string, distance double",
        )
        self._measured_centers: Lookup | None = None

    def fix_centers(self, centers_df: DataFrame) -> None:
        """Store each class's ``unit`` vector as its center, unless centers are already stored."""
        self.centers.replace(centers_df.withColumnRenamed("unit", "center"), version=0)

    def prepare(self, stream: DataFrame) -> DataFrame:
        upserts_df = assign_sentiment_classes(
            stream.filter(F.col("change_type").isin(ADD, EDIT))
        )
        bodies_df = upserts_df.select("change_id", *CLASS_KEYS, "review_body")
        return deduplicate_stream(bodies_df, "change_id")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        sentences_df = explode_sentences(batch_df, self.splitter)
        center_lookup = self._fixed_centers()
        if self.encoder.keeps_order:
            # Join first: if the centers are too large to broadcast, this shuffles text, not vectors.
            joined_df = self.encoder.encode(
                center_lookup.join_onto(sentences_df, CLASS_KEYS, "left")
            )
        else:
            joined_df = center_lookup.join_onto(
                self.encoder.encode(sentences_df), CLASS_KEYS, "left"
            )
        distance = unit_cosine_distance("unit", "center")
        self.scores.update(joined_df.withColumn("distance", distance), batch_id)

    def read(self) -> DataFrame:
        return self.scores.read()

    def _fixed_centers(self) -> Lookup:
        """Return the center lookup. Stored centers never change, so it is cached once non-empty."""
        if self._measured_centers is None or self._measured_centers.is_empty:
            self._measured_centers = Lookup.of_stored(self.centers.read())
        return self._measured_centers
