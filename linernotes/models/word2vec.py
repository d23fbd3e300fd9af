"""Train any number of Word2Vec models in parallel, each on a corpus of any size.

MLlib's estimator fits one model per call and holds the whole vocabulary on a single machine. The
study needs one model per product and class with no vocabulary pruning, so models are stored as
DataFrame rows instead. Training runs for one epoch, using the synchronous rounds in
``training_rounds``. Most models are small enough to finish in the first round, so a single task
both counts their words and trains them.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linernotes.functions.ratings import NEGATIVE, POSITIVE
from linernotes.functions.text import words
from linernotes.kernels.skip_gram import SkipGramConfig, train_model
from linernotes.models.training_rounds import TrainingSchedule, train_in_rounds
from linernotes.operators.gaps import SENTIMENTS, value_for_sentiment
from linernotes.operators.neighbours import find_nearest_neighbours
from linernotes.operators.similarity import average_distances
from linernotes.operators.vector_groups import compute_group_sums
from linernotes.operators.word_table import WordTable
from linernotes.scaling.blocks import apply_to_blocks
from linernotes.scaling.materialize import checkpoint
from linernotes.scaling.skew import find_oversized_keys


def checkpoint_training_sentences(
    sentences: DataFrame, columns: Sequence[str] = ()
) -> DataFrame:
    """Checkpoint ``columns``, the sentence ids and the normalized text, which training rereads."""
    return checkpoint(
        sentences.select(*columns, "review_id", "sentence_pos", "normalized")
    )


@dataclass(frozen=True)
class WordModels:
    """A collection of Word2Vec models, one per combination of ``keys``.

    ``vectors`` has the key columns, ``word``, ``n_uses`` and ``vector``. Vectors from different
    models are not comparable.
    """

    vectors: DataFrame
    keys: tuple[str, ...]
    dimensions: int

    @classmethod
    def fit(
        cls,
        sentences: DataFrame,
        keys: Sequence[str] = (),
        how: SkipGramConfig = SkipGramConfig(),
        schedule: TrainingSchedule = TrainingSchedule(),
        seed: Column | None = None,
    ) -> "WordModels":
        """Train on all ``sentences``, as returned by ``checkpoint_training_sentences``.

        Each model depends only on its own sentences and seed, not on row order or partitioning.
        ``seed`` is an optional expression over the keys that overrides ``how.seed`` per model.
        """
        corpus = sentences.select(
            *keys,
            F.xxhash64(F.lit(0), *keys).alias("model"),
            (F.lit(how.seed) if seed is None else seed).alias("model_seed"),
            "normalized",
        )
        token_counts = corpus.groupBy("model").agg(
            F.sum(F.size(words("normalized"))).alias("n_tokens")
        )
        large_models, n_tokens = find_oversized_keys(
            token_counts, F.col("n_tokens"), schedule.first_round
        )
        word_vectors = apply_to_blocks(
            (
                corpus
                if large_models.is_empty
                else large_models.join_onto(corpus, ["model"], "anti")
            ),
            keys,
            partial(train_model, how=how),
            "word string, n_uses bigint, vector array<double>",
            min_tasks=n_tokens / schedule.shard_tokens,
        )
        if not large_models.is_empty:
            large_corpus = large_models.join_onto(corpus, ["model"])
            word_vectors = word_vectors.union(
                train_in_rounds(large_corpus, keys, how, schedule)
            )
        return cls(checkpoint(word_vectors), tuple(keys), how.dimensions)

    def sizes(self) -> DataFrame:
        """Return each model's vocabulary size as ``n_words``."""
        return self.vectors.groupBy(*self.keys).agg(F.count("*").alias("n_words"))

    def transform(self, sentences: DataFrame) -> DataFrame:
        """Add ``vector``, the mean of each sentence's in-vocabulary word vectors.

        Each sentence uses the model that matches its key columns.
        """
        mean_vector = F.transform(
            "vector", lambda total: total / F.greatest("n_known", F.lit(1))
        )
        sums = self._table().with_sums(sentences, F.col("normalized"))
        return sums.withColumn("vector", mean_vector).drop("n_known")

    def average_distances(self, sentences: DataFrame, by: Sequence[str]) -> DataFrame:
        """Return ``n_sentences`` and ``avg_distance`` per group. A group must not span models."""
        unit_vectors = self._table().with_units(sentences, F.col("normalized"))
        return average_distances(
            compute_group_sums(unit_vectors, by, self.dimensions)
        ).drop("n_usable")

    def similar_words(self, k: int = 5, min_uses: int = 1) -> DataFrame:
        """Find exact ``k`` nearest ``neighbours`` among words used at least ``min_uses`` times."""
        frequent_words = self.vectors.filter(F.col("n_uses") >= min_uses)
        word_keys = [*self.keys, "word"]
        neighbours = find_nearest_neighbours(
            frequent_words, self.keys, "word", self.dimensions, k
        )
        sorted_neighbours = F.sort_array(
            F.collect_list(F.struct("place", "neighbour", "distance"))
        )
        return frequent_words.join(
            neighbours.groupBy(*word_keys).agg(sorted_neighbours.alias("near")),
            word_keys,
            "left",
        ).select(
            *frequent_words.columns,
            F.coalesce("near.neighbour", F.array()).alias("neighbours"),
            F.coalesce("near.distance", F.array()).alias("distances"),
        )

    def _table(self) -> WordTable:
        return WordTable(self.vectors, self.keys, self.dimensions)


def compute_class_distances(
    sentences: DataFrame, keys: Sequence[str], how: SkipGramConfig = SkipGramConfig()
) -> DataFrame:
    """Train one model per group and return its ``n_sentences``, ``n_words`` and ``avg_distance``."""
    sentences = checkpoint_training_sentences(sentences, keys)
    models = WordModels.fit(sentences, keys, how)
    group_stats = models.average_distances(sentences, keys).join(
        models.sizes(), list(keys)
    )
    return group_stats.select(*keys, "n_sentences", "n_words", "avg_distance")


def compare_seeds(
    sentences: DataFrame, seeds: Sequence[int], how: SkipGramConfig = SkipGramConfig()
) -> DataFrame:
    """Compare one product's distance gap between sentiment classes with its variation by seed.

    Trains a model for each class and seed, all in parallel. Returns one row per seed with both
    classes' sizes and average distances, and their ``gap`` (negative minus positive). ``mean_gap``
    and ``gap_stddev`` are computed over all seeds, and ``gap_to_noise`` is
    ``abs(mean_gap) / gap_stddev``.
    """
    seed_col = F.explode(F.lit(sorted(set(seeds))).cast("array<int>")).alias("seed")
    keys = ["seed", "sentiment"]
    seeded_sentences = checkpoint_training_sentences(sentences, ["sentiment"]).select(
        "*", seed_col
    )
    models = WordModels.fit(seeded_sentences, keys, how, seed=F.col("seed"))
    seeds_df = sentences.sparkSession.range(1, numPartitions=1).select(seed_col)
    distances = models.average_distances(seeded_sentences, keys)
    per_seed = (
        distances.unionByName(seeds_df, allowMissingColumns=True)
        .groupBy("seed")
        .agg(
            *(
                F.zeroifnull(value_for_sentiment(label, "n_sentences")).alias(
                    f"n_{label}"
                )
                for label in SENTIMENTS
            ),
            *(
                value_for_sentiment(label, "avg_distance").alias(f"{label}_distance")
                for label in SENTIMENTS
            ),
            (
                value_for_sentiment(NEGATIVE, "avg_distance")
                - value_for_sentiment(POSITIVE, "avg_distance")
            ).alias("gap"),
        )
    )
    # Class sizes are the same for every seed, so this yields a single small window partition.
    window = Window.partitionBy(*(f"n_{label}" for label in SENTIMENTS))
    mean_gap = F.avg("gap").over(window)
    gap_stddev = F.stddev_samp("gap").over(window)
    gap_to_noise = F.try_divide(F.abs(mean_gap), gap_stddev)
    return per_seed.withColumns(
        {"mean_gap": mean_gap, "gap_stddev": gap_stddev, "gap_to_noise": gap_to_noise}
    )
