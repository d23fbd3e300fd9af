"""Sum the word vectors of each text, using an embedding table of any size."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linernotes.functions.text import words
from linernotes.functions.vectors import vector_sum, zero_vector
from linernotes.kernels.arrow import tokenize_texts, to_lists, to_matrix, to_unit_lists
from linernotes.operators.vector_groups import with_unit_vector
from linernotes.scaling.materialize import checkpoint, estimate_total_bytes
from linernotes.scaling.skew import Lookup
from linernotes.settings import BROADCAST_BYTES

# Conservative estimate of an entry's size excluding its vector.
_ENTRY_OVERHEAD_BYTES = 256


class WordTable:
    """Maps each ``word`` to a ``vector``, for one model or one per combination of ``keys``.

    A small table is broadcast, so the sums are computed without a shuffle. A larger one is joined
    to the tokens of the distinct texts, using a broadcast join for the most frequent words so that
    only the rare ones are shuffled.
    """

    def __init__(
        self,
        vectors_df: DataFrame,
        keys: Sequence[str] = (),
        dimensions: int | None = None,
    ):
        """``vectors_df`` must be cheap to rescan. ``dimensions`` is required if it may be empty."""
        self._model = F.to_json(F.struct(*keys)) if keys else F.lit("")
        entries_df = vectors_df.select(self._model.alias("_model"), "word", "vector")
        length = F.array_size("vector")
        n_bytes, *lengths = entries_df.agg(
            estimate_total_bytes(entries_df), F.min(length), F.max(length)
        ).first()
        self.dimensions = dimensions or lengths[0]
        if not self.dimensions or set(lengths) - {None, self.dimensions}:
            raise ValueError(
                f"Word vectors need one length, but theirs range over {lengths}."
            )
        self._entries = Lookup(entries_df, n_bytes)

    @property
    def sums_in_place(self) -> bool:
        """Whether the table is broadcast, so that the texts need no shuffle."""
        return self._entries.fits_broadcast

    def with_sums(self, df: DataFrame, normalized_text: Column) -> DataFrame:
        """Add ``n_known`` and ``vector``: the count and vector sum of the in-vocabulary words."""
        if self.sums_in_place:
            return self._sum_in_place(df, normalized_text, "vector", to_lists)
        return self._sum_by_join(df, normalized_text)

    def with_units(self, df: DataFrame, normalized_text: Column) -> DataFrame:
        """Add ``n_known`` and ``unit``: the L2-normalized vector sum, or null if it is zero."""
        if self.sums_in_place:
            return self._sum_in_place(df, normalized_text, "unit", to_unit_lists)
        return with_unit_vector(self._sum_by_join(df, normalized_text), self.dimensions)

    @cached_property
    def _shared(self) -> Broadcast:
        """Broadcast of the (model, word) to column index mapping and the embedding matrix.

        The matrix has an extra last column of zeros for out-of-vocabulary words.
        """
        table = self._entries.rows.toArrow()
        entry_keys = zip(table["_model"].to_pylist(), table["word"].to_pylist())
        embeddings = np.zeros((self.dimensions, table.num_rows + 1))
        embeddings[:, :-1] = to_matrix(table["vector"], self.dimensions).T
        word_index = {key: index for index, key in enumerate(entry_keys)}
        return self._entries.rows.sparkSession.sparkContext.broadcast(
            (word_index, embeddings)
        )

    def _sum_in_place(
        self,
        df: DataFrame,
        normalized_text: Column,
        output_column: str,
        to_arrow: Callable[[np.ndarray], pa.Array],
    ) -> DataFrame:
        broadcast_table = self._shared

        @F.arrow_udf(f"n_known int, {output_column} array<double>")
        def sum_word_vectors(models: pa.Array, texts: pa.Array) -> pa.Array:
            word_index, embeddings = broadcast_table.value
            column_indices, text_indices = _lookup_tokens(models, texts, word_index)
            n_known = np.bincount(
                text_indices[column_indices >= 0], minlength=len(texts)
            ).astype(np.int32)
            sums = np.empty((len(texts), len(embeddings)))
            for dimension, row in enumerate(embeddings):
                sums[:, dimension] = np.bincount(
                    text_indices, row[column_indices], len(texts)
                )
            return pa.StructArray.from_arrays(
                [n_known, to_arrow(sums)], ["n_known", output_column]
            )

        summed_df = df.withColumn(
            "_sum", sum_word_vectors(self._model, normalized_text)
        )
        return summed_df.select(*df.columns, "_sum.*")

    def _sum_by_join(self, df: DataFrame, normalized_text: Column) -> DataFrame:
        digest = F.unhex(F.sha2(F.concat("_model", "_text"), 256))
        prepared_df = df.withColumns({"_model": self._model, "_text": normalized_text})
        keyed_df = checkpoint(prepared_df.withColumn("_digest", digest))
        texts_df = checkpoint(keyed_df.select("_digest", "_model", "_text").distinct())
        tokens_df = texts_df.select(
            "_digest", "_model", F.explode(words("_text")).alias("word")
        )
        matched_df = self._with_vectors(tokens_df)
        sums_df = matched_df.groupBy("_digest").agg(
            F.count("*").cast("int").alias("n_known"),
            vector_sum("vector", self.dimensions).alias("vector"),
        )
        return (
            Lookup.of(sums_df)
            .join_onto(keyed_df, ["_digest"], "left")
            .select(
                *df.columns,
                F.coalesce("n_known", F.lit(0)).alias("n_known"),
                F.coalesce("vector", zero_vector(self.dimensions)).alias("vector"),
            )
        )

    def _with_vectors(self, tokens_df: DataFrame) -> DataFrame:
        """Join each token to its ``vector``, dropping out-of-vocabulary tokens."""
        join_keys = ["_model", "word"]
        word_counts = checkpoint(
            tokens_df.groupBy(join_keys).agg(F.count("*").alias("n_rows"))
        )
        entry_bytes = 8 * self.dimensions + _ENTRY_OVERHEAD_BYTES
        n_frequent = BROADCAST_BYTES.get(tokens_df.sparkSession) // entry_bytes
        frequent_words = word_counts.orderBy(F.desc("n_rows"), *join_keys).limit(
            n_frequent
        )
        frequent_lookup = Lookup.of(
            frequent_words.join(self._entries.rows, join_keys, "left")
        )
        joined_df = frequent_lookup.join_onto(tokens_df, join_keys, "left")
        rare_lookup = replace(
            self._entries,
            key_counts=frequent_lookup.join_onto(word_counts, join_keys, "anti"),
        )
        rare_df = rare_lookup.join_onto(
            joined_df.filter(F.isnull("n_rows")).drop("vector"), join_keys
        )
        return joined_df.dropna(subset="vector").unionByName(rare_df)


def _lookup_tokens(
    models: pa.Array, texts: pa.Array, word_index: dict[tuple[str, str], int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's embedding column index (-1 if unknown) and the index of its text.

    Each distinct (model, word) pair is looked up only once.
    """
    vocabulary, token_ids, text_indices = tokenize_texts(texts)
    models = models.dictionary_encode()
    model_names = models.dictionary.to_pylist()
    model_ids = models.indices.to_numpy().astype(np.int64)
    pair_codes = pa.array(
        model_ids[text_indices] * len(vocabulary) + token_ids
    ).dictionary_encode()
    distinct_pairs = (
        divmod(code, len(vocabulary)) for code in pair_codes.dictionary.to_pylist()
    )
    column_indices = np.fromiter(
        (
            word_index.get((model_names[m], vocabulary[w]), -1)
            for m, w in distinct_pairs
        ),
        np.int64,
    )
    return column_indices[pair_codes.indices.to_numpy()], text_indices
