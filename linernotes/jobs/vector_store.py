"""Incrementally encode reviews into a persistent table of keyed sentence vectors.

Vectors are several times larger than their text, so each is written once and never rewritten. The
table is bucketed by review id, and the text is shuffled to match. A migration writes only the
vectors of changed sentences, the new positions of unchanged ones, and the re-split text.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linernotes.folders import exists
from linernotes.functions.keys import sentence_key
from linernotes.functions.splitters import STANDARD_SPLITTER, Splitter
from linernotes.kernels.arrow import unique_id_indices
from linernotes.models.saved_splitters import load_splitter, save_splitter
from linernotes.operators.encoders import SentenceEncoder, with_vectors
from linernotes.operators.sentences import align_sentences, explode_with_positions
from linernotes.scaling.blocks import VALUES_PER_TASK, get_task_count
from linernotes.scaling.materialize import checkpoint_partitioned
from linernotes.scaling.ranking import first_per_group
from linernotes.sources.buckets import read_buckets, write_buckets
from linernotes.sources.commits import Commit, commit, list_commits
from linernotes.sources.stored import DELTA, SNAPSHOT, create_empty_df

REVIEWS_PER_COMMIT = 200_000_000

_MIGRATION = "migration"
_SHORT_SENTENCE_BYTES = 32

# Partition column for the vectors, so that reviews can be listed by scanning first sentences only.
_IS_FIRST_COLUMN = "is_first"

_VECTOR_COLUMNS = ["sentence_key", "product_id", "star_rating", "vector"]
_OLD_POSITION_COLUMNS = ["old_first_pos", "old_last_pos"]
_SCHEMA = (
    "sentence_key string, product_id string, star_rating int, vector array<double>, "
    "review_id string, body_hash bigint, old_first_pos int, old_last_pos int"
)
_REVIEW_COLUMNS = ["review_id", "body_hash", "product_id", "star_rating"]
_POSITION_MAPPING_SCHEMA = (
    "review_id string, body_hash bigint, product_id string, star_rating int, "
    "sentences array<string>, new_positions array<int>, changed array<struct<"
    "sentence_pos: int, sentence: string, old_first_pos: int, old_last_pos: int>>"
)
_DEDUP_ORDER_COLUMNS = ("review_body", "product_id", "star_rating")


class VectorStore:
    """A table of sentence vectors by key, stored with the splitter that produced the keys.

    Every commit records its splitter, and changing the splitter is a single commit, so readers
    never see keys from two splitters. A migration commit depends on the earlier commits, which must
    be retained. Reviews with a null id are skipped. To keep keys unique, reviews are deduplicated
    by id, keeping the first row ordered by body, product and rating.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._splitters = f"{path}/splitters"

    @property
    def splitter(self) -> Splitter:
        """The splitter that produced the stored keys."""
        return self._splitter_of(self._commits())

    @property
    def is_migrated(self) -> bool:
        """Whether a migration has ever been committed."""
        return any(entry.kind != DELTA for entry in self._commits())

    def read(self) -> DataFrame:
        """Read each sentence's ``sentence_key``, ``product_id``, ``star_rating`` and ``vector``."""
        return self._rows(self._commits()).select(_VECTOR_COLUMNS)

    def with_text(self, reviews: DataFrame | None) -> DataFrame:
        """Like ``read``, plus the ``sentence`` text and its positions before the last migration.

        The text is looked up by splitting ``reviews`` with the table's splitter. If ``reviews`` is
        None, the sentences saved by the last migration are used.
        """
        commits = self._commits()
        vectors_df = self._rows(commits)
        if reviews is not None:
            deduped_df = _deduplicate_reviews(
                reviews, _max_bucket_count(*commits) or get_task_count(self.spark)
            )
            text_df = (
                self._splitter_of(commits)
                .cut(deduped_df)
                .select("review_id", "sentences")
            )
            vectors_df = vectors_df.drop("sentences").join(
                text_df.hint("merge"), "review_id", "left"
            )
        sentence_col = F.get("sentences", F.col("sentence_pos") - 1).alias("sentence")
        return vectors_df.select(*_VECTOR_COLUMNS, sentence_col, *_OLD_POSITION_COLUMNS)

    def add(
        self,
        reviews: DataFrame,
        encoder: SentenceEncoder,
        splitter: Splitter = STANDARD_SPLITTER,
        reviews_per_commit: int = REVIEWS_PER_COMMIT,
    ) -> None:
        """Encode and append the sentences of all reviews that are not yet in the table.

        Work is committed in batches of whole reviews, so an interrupted run loses at most one
        batch.
        """
        commits = self._commits()
        if commits and self.splitter.fingerprint != splitter.fingerprint:
            raise FileExistsError(f"{self.path} holds the keys of another splitter.")
        save_splitter(self.spark, splitter, self._splitters)
        pending_df = reviews.dropna(subset="review_id").join(
            self._known(commits), "review_id", "anti"
        )
        n_reviews, n_buckets = _count_reviews_and_buckets(
            pending_df, encoder.dimensions
        )
        n_buckets = max(n_buckets, _max_bucket_count(*commits))
        for batch_df in _partition_reviews(
            pending_df, math.ceil(n_reviews / reviews_per_commit)
        ):
            sentences = explode_with_positions(
                splitter.cut(_deduplicate_reviews(batch_df, n_buckets)).drop(
                    "review_body"
                )
            )
            write_fn = partial(_write_vectors, sentences, encoder, n_buckets)
            self._commit(DELTA, write_fn, splitter, n_buckets)

    def migrate(
        self, reviews: DataFrame, encoder: SentenceEncoder, splitter: Splitter
    ) -> bool:
        """Replace the table with ``reviews`` split by ``splitter``, unless already migrated to it.

        Stored vectors are reused where both the sentence and its review body are unchanged. Returns
        whether this call replaced the table.
        """
        commits = self._commits()
        old_splitter = self.splitter
        if self.is_migrated and old_splitter.fingerprint == splitter.fingerprint:
            return False
        save_splitter(self.spark, splitter, self._splitters)
        n_buckets = (
            _max_bucket_count(*commits)
            or _count_reviews_and_buckets(reviews, encoder.dimensions)[1]
        )
        existing_df = self._known(commits).hint("merge")
        deduped_df = _deduplicate_reviews(reviews, n_buckets).join(
            existing_df, "review_id", "left"
        )
        is_same_body = F.col("stored_hash") == F.col("body_hash")
        old_position_cols = {
            name: F.when(is_same_body, F.col(name)) for name in _OLD_POSITION_COLUMNS
        }
        sentences = align_sentences(deduped_df, old_splitter, splitter).withColumns(
            old_position_cols
        )

        def write_migration(path: str) -> None:
            write_buckets(
                _build_position_mapping(sentences, n_buckets),
                f"{path}/moves",
                "review_id",
                n_buckets,
            )
            mapping_df = self._scan(
                f"{path}/moves", _POSITION_MAPPING_SCHEMA, n_buckets
            )
            changed_df = mapping_df.select(*_REVIEW_COLUMNS, F.inline("changed"))
            _write_vectors(changed_df, encoder, n_buckets, f"{path}/vectors")

        self._commit(_MIGRATION, write_migration, splitter, n_buckets)
        return True

    def _commits(self) -> list[Commit]:
        return list_commits(self.spark, self.path)

    def _commit(
        self,
        kind: str,
        write_fn: Callable[[str], None],
        splitter: Splitter,
        n_buckets: int,
    ) -> None:
        version = max((entry.version + 1 for entry in self._commits()), default=0)
        commit(
            self.spark,
            self.path,
            version,
            kind,
            write_fn,
            f"{splitter.fingerprint}-{n_buckets}",
        )

    def _splitter_of(self, commits: list[Commit]) -> Splitter:
        fingerprint = (
            commits and commits[-1].label.partition("-")[0]
        ) or STANDARD_SPLITTER.fingerprint
        return load_splitter(self.spark, fingerprint, self._splitters)

    def _rows(self, commits: list[Commit]) -> DataFrame:
        """Replay the commits and return the resulting table, with each key's ``sentence_pos``.

        Rows written or retained by a migration also have the ``sentences`` of their review.
        """
        columns = [
            "*",
            _parse_sentence_position(),
            F.lit(None).cast("array<string>").alias("sentences"),
        ]
        table_df = create_empty_df(self.spark, StructType.fromDDL(_SCHEMA)).select(
            columns
        )
        for entry in commits:
            path = entry.path
            n_buckets = _max_bucket_count(entry)
            if entry.kind == _MIGRATION:
                commit_df = self._scan(f"{path}/vectors", _SCHEMA, n_buckets).select(
                    columns
                )
                table_df = _apply_migration(
                    table_df,
                    commit_df,
                    self._scan(f"{path}/moves", _POSITION_MAPPING_SCHEMA, n_buckets),
                )
            else:
                commit_df = self._scan(path, _SCHEMA, n_buckets).select(columns)
                table_df = (
                    commit_df
                    if entry.kind == SNAPSHOT
                    else table_df.unionByName(commit_df)
                )
        return table_df

    def _known(self, commits: list[Commit]) -> DataFrame:
        """Return each stored ``review_id`` with the ``stored_hash`` of its encoded body."""
        columns = ["review_id", F.col("body_hash").alias("stored_hash")]
        existing_df = create_empty_df(self.spark, StructType.fromDDL(_SCHEMA)).select(
            columns
        )
        for entry in commits:
            commit_df = self._reviews_of(entry).select(columns)
            existing_df = (
                existing_df.unionByName(commit_df) if entry.kind == DELTA else commit_df
            )
        return existing_df

    def _reviews_of(self, entry: Commit) -> DataFrame:
        """Return one row for each review in a commit."""
        if entry.kind == _MIGRATION:
            return self._scan(
                f"{entry.path}/moves",
                _POSITION_MAPPING_SCHEMA,
                _max_bucket_count(entry),
            )
        first_sentences_path = f"{entry.path}/{_IS_FIRST_COLUMN}=true"
        path = (
            first_sentences_path
            if exists(self.spark, first_sentences_path)
            else entry.path
        )
        return self._scan(path, _SCHEMA, _max_bucket_count(entry)).filter(
            _parse_sentence_position() == 1
        )

    def _scan(self, path: str, schema: str, n_buckets: int) -> DataFrame:
        if not n_buckets:
            return self.spark.read.schema(schema).parquet(path)
        return read_buckets(self.spark, path, schema, "review_id", n_buckets)


def _max_bucket_count(*commits: Commit) -> int:
    """Return the largest bucket count among the commits, or 0 if none is bucketed."""
    return max(
        (int(entry.label.partition("-")[2] or 0) for entry in commits), default=0
    )


def _count_reviews_and_buckets(reviews: DataFrame, dimensions: int) -> tuple[int, int]:
    """Return the review count and a bucket count at which each task can sort its vectors."""
    n_reviews, n_bytes = reviews.agg(
        F.count("*"), F.sum(F.octet_length("review_body"))
    ).first()
    n_values = (n_bytes or 0) / _SHORT_SENTENCE_BYTES * dimensions
    return n_reviews, get_task_count(reviews.sparkSession, n_values / VALUES_PER_TASK)


def _deduplicate_reviews(reviews: DataFrame, n_buckets: int) -> DataFrame:
    """Keep one row per review id, in its bucket. Each batch is deduplicated before the shuffle."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sorted_batch = batch.sort_by(
                [(name, "ascending") for name in batch.schema.names]
            )
            yield sorted_batch.take(unique_id_indices(sorted_batch["review_id"]))

    valid_df = reviews.filter(F.col("review_id").isNotNull()).select(
        "review_id", *_DEDUP_ORDER_COLUMNS
    )
    bucketed_df = valid_df.mapInArrow(deduplicate_batches, valid_df.schema).repartition(
        n_buckets, "review_id"
    )
    deduped_df = first_per_group(bucketed_df, ["review_id"], _DEDUP_ORDER_COLUMNS)
    return deduped_df.withColumn("body_hash", F.xxhash64("review_body"))


def _parse_sentence_position() -> Column:
    return F.substring_index("sentence_key", ",", -1).cast("int").alias("sentence_pos")


def _with_sentence_key(sentences: DataFrame) -> DataFrame:
    key = sentence_key(F.col("review_id"), F.col("sentence_pos"))
    return sentences.withColumn("sentence_key", key)


def _write_vectors(
    sentences: DataFrame, encoder: SentenceEncoder, n_buckets: int, path: str
) -> None:
    # Spark skips this shuffle if the sentences are already partitioned by bucket.
    encoded_df = with_vectors(
        _with_sentence_key(sentences.repartition(n_buckets, "review_id")), encoder
    )
    output_df = encoded_df.to(StructType.fromDDL(_SCHEMA))
    if not getattr(encoder, "keeps_order", False):
        output_df = output_df.repartition(n_buckets, "review_id")
    output_df = output_df.withColumn(_IS_FIRST_COLUMN, _parse_sentence_position() == 1)
    write_buckets(output_df, path, "review_id", n_buckets, _IS_FIRST_COLUMN)


def _build_position_mapping(aligned_df: DataFrame, n_buckets: int) -> DataFrame:
    """Collect each review's ``sentences``, its ``changed`` sentences and its ``new_positions``.

    ``new_positions`` is indexed by old position, with null for a sentence that no longer exists.
    """
    is_reused = F.col("is_unchanged") & F.col("old_first_pos").isNotNull()
    reused_col = F.when(
        is_reused, F.struct(F.col("old_first_pos").alias("old"), "sentence_pos")
    )
    changed_col = F.when(
        ~is_reused, F.struct("sentence_pos", "sentence", *_OLD_POSITION_COLUMNS)
    )
    grouped_df = (
        aligned_df.repartition(n_buckets, "review_id")
        .groupBy(_REVIEW_COLUMNS)
        .agg(
            F.sort_array(F.collect_list(F.struct("sentence_pos", "sentence"))).alias(
                "numbered"
            ),
            F.sort_array(F.collect_list(reused_col)).alias("kept"),
            F.collect_list(changed_col).alias("changed"),
        )
    )

    def pad_with_nulls(sentence: Column, index: Column) -> Column:
        n_removed = (
            sentence["old"] - F.coalesce(F.get("kept", index - 1)["old"], F.lit(0)) - 1
        )
        padding = F.array_repeat(F.lit(None).cast("int"), n_removed)
        return F.concat(padding, F.array(sentence["sentence_pos"]))

    new_positions = F.flatten(F.transform("kept", pad_with_nulls)).alias(
        "new_positions"
    )
    sentences = F.col("numbered.sentence").alias("sentences")
    mapping_df = grouped_df.select(
        *_REVIEW_COLUMNS, sentences, new_positions, "changed"
    )
    return mapping_df.to(StructType.fromDDL(_POSITION_MAPPING_SCHEMA))


def _apply_migration(
    existing_df: DataFrame, new_df: DataFrame, mapping_df: DataFrame
) -> DataFrame:
    """Re-key the existing rows that a migration retained and combine them with its new rows."""
    stored_id = F.col("review_id").alias("stored_id")
    old_position_cols = (
        F.col("sentence_pos").alias(name) for name in _OLD_POSITION_COLUMNS
    )
    stored_df = existing_df.select(stored_id, "vector", *old_position_cols).unionByName(
        new_df.select(stored_id, "vector", *_OLD_POSITION_COLUMNS, "sentence_pos"),
        allowMissingColumns=True,
    )
    joined_df = stored_df.join(
        mapping_df.hint("merge"), F.col("stored_id") == F.col("review_id")
    )
    new_position = F.coalesce(
        "sentence_pos", F.get("new_positions", F.col("old_first_pos") - 1)
    )
    # Re-aliasing review_id lets a later union with these rows preserve their bucketing.
    remapped_df = joined_df.withColumns(
        {"review_id": F.col("stored_id"), "sentence_pos": new_position}
    )
    return _with_sentence_key(
        remapped_df.filter(F.col("sentence_pos").isNotNull())
    ).select(existing_df.columns)


def _partition_reviews(reviews: DataFrame, n_partitions: int) -> list[DataFrame]:
    """Hash-partition reviews by id, checkpointing once so each result scans only its partition."""
    if n_partitions <= 1:
        return [reviews] * n_partitions
    partition_col = F.pmod(F.xxhash64("review_id"), F.lit(n_partitions)).alias("part")
    partitioned_df = reviews.select("review_id", *_DEDUP_ORDER_COLUMNS, partition_col)
    checkpointed_df = checkpoint_partitioned(
        partitioned_df.hint("rebalance", "part"), "part"
    )
    return [
        checkpointed_df.filter(F.col("part") == i).drop("part")
        for i in range(n_partitions)
    ]
