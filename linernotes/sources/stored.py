"""Versioned Parquet tables with crash-safe, idempotent overwrites, appends and upserts."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linernotes.scaling.ranking import top_k_per_group
from linernotes.scaling.skew import Lookup
from linernotes.sources.commits import Commit, commit, list_commits

SNAPSHOT = "snapshot"
DELTA = "delta"

# Compact into a new snapshot once this many upserts have accumulated, to keep reads cheap.
_MAX_UPSERTS = 16


class StoredTable:
    """A merge-on-read table made of a snapshot and later deltas, each a versioned commit.

    Without a key, deltas append rows. With a key, a delta row replaces all earlier rows with the
    same key, using null-safe equality. In both cases an update writes only the changed rows.
    Writing a version that already exists is a no-op, so replaying a micro-batch with its batch id
    as the version is idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str] = (),
        write_options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.key = list(key)
        self._write_options = dict(write_options or {})

    @property
    def next_version(self) -> int:
        """The latest committed version plus one, or 0 if the table has no commits."""
        return max(
            (c.version + 1 for c in list_commits(self.spark, self.path)), default=0
        )

    @property
    def exists(self) -> bool:
        """Whether any version has been written."""
        return self.next_version > 0

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state just before version ``before`` was written."""
        live_commits = self._live_commits(before)
        if not self.key or len(live_commits) <= 1:
            return self._scan(live_commits)
        base, *deltas = live_commits
        upserts_df = self._latest_rows(deltas)
        key = F.struct(*self.key)
        upserted_keys = Lookup.of_stored(self._scan(deltas).select(key.alias("_key")))
        unchanged_df = upserted_keys.join_onto(
            self._scan([base]).withColumn("_key", key), ["_key"], "anti"
        )
        return unchanged_df.drop("_key").unionByName(upserts_df)

    def read_delta(self, version: int) -> DataFrame:
        """Read the rows written by the delta commit at ``version``."""
        commits = list_commits(self.spark, self.path)
        return self._scan(
            [c for c in commits if (c.version, c.kind) == (version, DELTA)]
        )

    def replace(
        self, rows: DataFrame, version: int | None = None, label: str = ""
    ) -> None:
        """Overwrite the table with ``rows``."""
        self._write(rows, SNAPSHOT, version, label)

    def update(
        self, rows: DataFrame, version: int | None = None, label: str = ""
    ) -> None:
        """Append ``rows``, or upsert them (one per key) if the table has a key."""
        self._write(rows, DELTA, version, label)
        if self.key and len(self._live_commits()) > _MAX_UPSERTS:
            self.compact()

    def compact(self) -> None:
        """Rewrite the table as a single snapshot without changing its data or version."""
        live_commits = self._live_commits()
        if len(live_commits) > 1:
            commit(
                self.spark,
                self.path,
                live_commits[-1].version,
                SNAPSHOT,
                self.read().write.parquet,
            )

    def superseded_paths(self) -> list[str]:
        """List commit directories that the last two versions do not need, for retention jobs."""
        retained = {*self._live_commits(), *self._live_commits(self.next_version - 1)}
        commits = list_commits(self.spark, self.path)
        return [
            c.path
            for c in commits
            if c not in retained and c.version < commits[-1].version
        ]

    def _write(
        self, rows: DataFrame, kind: str, version: int | None, label: str
    ) -> None:
        next_version = self.next_version
        version = next_version if version is None else version
        if version >= next_version:
            writer = rows.to(self.schema).write.options(**self._write_options)
            commit(self.spark, self.path, version, kind, writer.parquet, label)

    def _live_commits(self, before: int | None = None) -> list[Commit]:
        commits = list_commits(self.spark, self.path)
        commits = [c for c in commits if before is None or c.version < before]
        snapshots = [c for c in commits if c.kind == SNAPSHOT]
        if not snapshots:
            return commits
        return [
            snapshots[-1],
            *(c for c in commits if c.version > snapshots[-1].version),
        ]

    def _latest_rows(self, deltas: list[Commit]) -> DataFrame:
        if len(deltas) == 1:
            return self._scan(deltas)
        delta_dfs = (
            self._scan([c]).withColumn("_version", F.lit(c.version)) for c in deltas
        )
        union_df = reduce(DataFrame.unionByName, delta_dfs)
        return top_k_per_group(union_df, self.key, [F.desc("_version")], 1).select(
            *self.schema.names
        )

    def _scan(self, commits: list[Commit]) -> DataFrame:
        if not commits:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*(c.path for c in commits))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with ``schema`` that the optimizer recognizes as empty."""
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(1).select(*null_columns).filter(F.lit(False))
