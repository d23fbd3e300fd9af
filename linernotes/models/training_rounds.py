"""Data-parallel Word2Vec training in synchronous rounds, for corpora too large for a single task.

Each model has one vocabulary and one Huffman tree, built from its global word counts, and one table
of word and node vectors. A single epoch is split into rounds that each double the amount of text
seen, so shards synchronize most often while the vectors are changing fastest. In each round, a
shard receives only the vectors its text needs, and its updates are merged back into the table.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.functions.keys import uniform_hash
from linernotes.functions.text import words
from linernotes.functions.vectors import vector_sum, zero_vector
from linernotes.kernels.arrow import to_lists
from linernotes.kernels.huffman import HuffmanTree
from linernotes.kernels.skip_gram import SkipGramConfig, init_word_vectors, train_shard
from linernotes.scaling.blocks import apply_to_blocks, group_by_block, get_task_count
from linernotes.scaling.materialize import checkpoint, checkpoint_partitioned
from linernotes.scaling.ranking import row_number_per_group
from linernotes.scaling.skew import Lookup

_SHARD_KEYS = ["model", "round", "shard"]
_ITEM_KEYS = ["model", "is_node", "item"]

_WORDS_PER_BLOCK = 65_536
_MAX_COPIES_PER_ROW = 65_536


@dataclass(frozen=True)
class TrainingSchedule:
    """Controls how an epoch is split into rounds and shards.

    The first round is a single shard of at most ``first_round`` tokens, so models up to that size
    train in one round. Later rounds use ``shards`` shards, or more if a shard would otherwise
    exceed ``shard_tokens``.
    """

    first_round: int = 100_000
    shards: int = 8
    shard_tokens: int = 1_000_000


def train_in_rounds(
    corpus: DataFrame,
    keys: Sequence[str],
    how: SkipGramConfig,
    schedule: TrainingSchedule,
) -> DataFrame:
    """Train the models and return the key columns, ``word``, ``n_uses`` and ``vector``.

    ``corpus`` must contain the key columns, ``normalized`` and ``model``, plus each model's
    ``model_seed`` and ``n_tokens``.
    """
    sentences = checkpoint_partitioned(
        _assign_rounds_and_shards(corpus, schedule), "round"
    )
    tokens = sentences.select(
        *keys, "model_seed", *_SHARD_KEYS, F.explode(words("normalized"))
    )
    word_counts = checkpoint(
        tokens.groupBy(tokens.columns).count().withColumnRenamed("col", "word")
    )
    size_aggs = F.sum("count").alias("n_tokens"), F.count("*").alias("n_words")
    round_sizes = sorted(word_counts.groupBy("round").agg(*size_aggs).collect())
    n_blocks = sum(size.n_words for size in round_sizes) / _WORDS_PER_BLOCK
    vocabulary = Lookup.of(_build_vocabulary(word_counts, keys, how, n_blocks))
    shard_items = checkpoint_partitioned(
        _get_shard_items(word_counts, vocabulary), "round"
    )

    word_items = vocabulary.rows.withColumn("is_node", F.lit(False))
    vectors = word_items.select(*_ITEM_KEYS, "vector")
    for round_no, n_tokens, _ in round_sizes:
        # Twice the vocabulary size is an upper bound: there are fewer nodes than words, and no
        # vector is larger than a vocabulary row.
        vector_lookup = Lookup(vectors, 2 * vocabulary.n_bytes)
        in_round = F.col("round") == round_no
        shard_vectors = vector_lookup.join_onto(
            shard_items.filter(in_round), _ITEM_KEYS, "left"
        )
        shard_vectors = shard_vectors.withColumn(
            "vector", F.coalesce("vector", zero_vector(how.dimensions))
        )
        inputs, min_tasks = (
            sentences[in_round],
            shard_vectors,
        ), n_tokens / schedule.shard_tokens
        sentence_groups, vector_groups = (
            group_by_block(df, ["model"], "shard", min_tasks) for df in inputs
        )
        updates = sentence_groups.cogroup(vector_groups).applyInArrow(
            lambda shard, items: train_shard(shard, items, how),
            "model bigint, is_node boolean, item bigint, stiffness double, pull array<double>",
        )
        vectors = checkpoint(_apply_updates(vectors, updates, how.dimensions))
    return (
        word_items.drop("vector")
        .join(vectors, _ITEM_KEYS)
        .select(*keys, "word", "n_uses", "vector")
    )


def _assign_rounds_and_shards(
    corpus: DataFrame, schedule: TrainingSchedule
) -> DataFrame:
    """Assign each sentence a round and a shard by hashing its text and its duplicate index."""
    last_copy = F.col("count") - 1
    batch_starts = F.sequence(F.lit(0), last_copy, F.lit(_MAX_COPIES_PER_ROW))
    copy_indices = F.sequence(
        "first_copy", F.least(F.col("first_copy") + _MAX_COPIES_PER_ROW - 1, last_copy)
    )
    indexed_sentences = (
        corpus.groupBy(corpus.columns)
        .count()
        .withColumn("first_copy", F.explode(batch_starts))
        .repartition("normalized", "first_copy")
        .withColumn("copy", F.explode(copy_indices))
    )
    hash_columns = "model_seed", "normalized", "copy"
    n_tokens = F.col("n_tokens")
    is_first_round = F.col("round") == 0
    last_round = F.ceil(F.log2(n_tokens / schedule.first_round))
    round_no = F.greatest(
        last_round + F.ceil(F.log2(uniform_hash(*hash_columns))), F.lit(0)
    )
    required_shards = F.ceil(n_tokens * F.col("begin") / schedule.shard_tokens)
    n_shards = F.when(is_first_round, 1).otherwise(
        F.greatest(required_shards, F.lit(schedule.shards))
    )
    return (
        indexed_sentences.withColumn("round", round_no.cast("int"))
        .withColumn("end", F.pow(2.0, F.col("round") - last_round))
        .withColumn("begin", F.when(is_first_round, 0.0).otherwise(F.col("end") / 2))
        .withColumn("shard", F.pmod(F.xxhash64(*hash_columns), n_shards))
        .drop("count", "first_copy", "copy")
    )


def _build_vocabulary(
    word_counts: DataFrame, keys: Sequence[str], how: SkipGramConfig, min_tasks: float
) -> DataFrame:
    """Return each word with its index (``item``), Huffman ``path`` and initial ``vector``."""
    totals = word_counts.groupBy(*keys, "model", "model_seed", "word").agg(
        F.sum("count").alias("n_uses")
    )
    n_tasks = get_task_count(word_counts.sparkSession, min_tasks)
    ranked = row_number_per_group(totals, ["model"], ["n_uses", "word"], n_tasks)
    indexed_words = ranked.select(*totals.columns, (F.col("place") - 1).alias("item"))
    indexed_words = checkpoint(
        indexed_words.withColumn("block", F.floor(F.col("item") / _WORDS_PER_BLOCK))
    )

    def build_tree(histogram: pa.Table) -> pa.Table:
        tree = HuffmanTree.of(
            histogram["n_uses"].to_numpy(), histogram["count"].to_numpy()
        )
        return pa.Table.from_pylist([tree._asdict()])

    def add_paths_and_vectors(block: pa.Table, trees: pa.Table) -> pa.Table:
        (tree,) = trees.select(HuffmanTree._fields).to_pylist()
        model_config = replace(how, seed=block["model_seed"][0].as_py())
        initial_vectors = to_lists(
            init_word_vectors(block["word"].to_pylist(), model_config)
        )
        paths = HuffmanTree(**tree).paths(block["item"].to_numpy())
        return (
            block.select(columns)
            .append_column("path", paths)
            .append_column("vector", initial_vectors)
        )

    tree_schema = "n_words bigint, starts array<bigint>, places array<bigint>"
    histograms = indexed_words.groupBy("model", "n_uses").count()
    trees = apply_to_blocks(
        histograms, ["model"], build_tree, tree_schema, min_tasks=n_tasks
    )
    block_ids = F.sequence(F.lit(0), F.floor((F.col("n_words") - 1) / _WORDS_PER_BLOCK))
    replicated_trees = group_by_block(
        trees.withColumn("block", F.explode(block_ids)), ["model"], "block", n_tasks
    )
    columns = indexed_words.columns
    schema = f"{indexed_words.schema.toNullable().toDDL()}, path array<bigint>, vector array<double>"
    word_blocks = group_by_block(indexed_words, ["model"], "block", n_tasks)
    return word_blocks.cogroup(replicated_trees).applyInArrow(
        add_paths_and_vectors, schema
    )


def _get_shard_items(word_counts: DataFrame, vocabulary: Lookup) -> DataFrame:
    """Return each shard's words with their Huffman paths, and the tree nodes on those paths."""
    path_lookup = replace(
        vocabulary, rows=vocabulary.rows.select("model", "word", "item", "path")
    )
    shard_words = path_lookup.join_onto(
        word_counts.select(*_SHARD_KEYS, "word"), ["model", "word"]
    )
    path_steps = shard_words.select(*_SHARD_KEYS, F.explode("path").alias("step"))
    shard_nodes = path_steps.select(
        *_SHARD_KEYS, F.shiftright("step", 1).alias("item")
    ).distinct()
    items = shard_words.unionByName(shard_nodes, allowMissingColumns=True)
    return items.withColumn("is_node", F.isnull("word"))


def _apply_updates(
    vectors: DataFrame, updates: DataFrame, dimensions: int
) -> DataFrame:
    """Add the shards' summed updates (``pull``) to the vectors, damped by total ``stiffness``."""
    totals = (
        vectors.unionByName(updates, allowMissingColumns=True)
        .groupBy(*_ITEM_KEYS)
        .agg(
            vector_sum("vector", dimensions).alias("vector"),
            vector_sum("pull", dimensions).alias("pull"),
            F.sum("stiffness").alias("stiffness"),
        )
    )
    damping = F.coalesce(
        F.try_divide(-F.expm1(-F.col("stiffness")), "stiffness"), F.lit(1.0)
    )
    updated_vector = F.zip_with(
        "vector", "pull", lambda value, delta: value + delta * damping
    )
    return totals.select(*_ITEM_KEYS, updated_vector.alias("vector"))
