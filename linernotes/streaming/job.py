"""Base class and helpers for checkpointed streaming jobs with idempotent batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from linernotes.kernels.arrow import unique_id_indices
from linernotes.scaling.materialize import cached
from linernotes.sources.stored import StoredTable

# The jobs keep every id in state, so default to disk-backed RocksDB unless the session overrides it.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and tables in one shared directory.

    Each batch uses its batch id as the table version. If the job stops mid-batch, Spark replays
    the batch: writes that were already committed are skipped, and the rest are applied.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations, including any stateful operators."""
        return stream

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of prepared rows to the job's tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed batch."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval`` (e.g. "1 minute") or with availableNow."""
        for key, value in _STATE_STORE_CONFIG.items():
            if self.spark.conf.get(key, None) is None:
                self.spark.conf.set(key, value)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .trigger(**trigger)
        )
        checkpoint_path = f"{self.folder}/checkpoint"
        return writer.foreachBatch(self._run_batch).start(
            checkpointLocation=checkpoint_path
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all input that has arrived since the last run, and return the result."""
        self.start(stream).awaitTermination()
        return self.read()

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Cache the batch so stateful operators run exactly once, however many actions read it.
        with cached(batch_df):
            self.process(batch_df, batch_id)

    def _table(self, name: str, schema: str, key: Sequence[str] = ()) -> StoredTable:
        return StoredTable(self.spark, f"{self.folder}/{name}", schema, key)


def deduplicate_stream(stream: DataFrame, id_column: str) -> DataFrame:
    """Keep the first row per id, however late its duplicates arrive. Only ids are kept in state.

    Streaming deduplication has no map-side step, so each Arrow batch is deduplicated before the
    shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(unique_id_indices(batch[id_column]))

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        [id_column]
    )
