"""Size thresholds that select execution strategies. None of them affects exact results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer setting that can be overridden in the Spark configuration."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Lookup tables up to this measured size are broadcast; larger ones use a salted shuffle join.
BROADCAST_BYTES = Setting("spark.linernotes.broadcastBytes", 64 * 1024 * 1024)

# Keys with at most this many rows are not worth splitting across tasks.
MIN_SHARD_ROWS = Setting("spark.linernotes.minShardRows", 1024)

# Spark's minimum file split size. Inputs with fewer bytes per core are repartitioned to all cores.
SPREAD_BYTES = Setting("spark.linernotes.spreadBytes", 4 * 1024 * 1024)

# Maximum number of vectors a task multiplies as one matrix. Larger sets are processed in blocks.
BLOCK_VECTORS = Setting("spark.linernotes.blockVectors", 4096)

# Approximate text size per word count task. Counting takes about 20 times as much memory.
WORD_COUNT_BYTES = Setting("spark.linernotes.wordCountBytes", 8 * 1024 * 1024)
