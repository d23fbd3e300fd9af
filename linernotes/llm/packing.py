"""Pack tokenized documents into training windows that each match the target source mixture.

Uses deficit round-robin. In every round, each source's queue is credited a quantum (its share of
the round's tokens) and emits as many whole tokens as its credit allows. The fractional remainder,
its deficit, carries over. The rounds form one stream that is split into windows, so only the last
window needs padding.

A queue's cumulative credit at any round has a closed form. Each task can therefore compute the
exact deficits for its own documents, and the result matches a sequential pass over the corpus.

The number of rare sources (those with a quantum below one token) is unbounded, so they are never
collected to the driver. They share the last turn of each round, which a second round-robin
distributes among them token by token.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.llm.common.batches import (
    split_batches_by_bytes,
    expand_counts,
    sizes_to_offsets,
    to_binary_array,
    to_bytes,
)
from linernotes.llm.common.columns import deterministic_uniform
from linernotes.llm.common.mixture import Mixture, source_key
from linernotes.llm.common.prefix_sums import with_offsets
from linernotes.llm.common.tokens import SharedTokenizer, token_id_dtype
from linernotes.scaling.materialize import checkpoint
from linernotes.scaling.skew import MAX_PARTITIONS, repartition_if_small

# Credits are fixed-point numbers, exact in 64 bits for up to 10**14 tokens.
FRACTION_BITS = 16

_PACK_BATCH_BYTES = 2 * 1024 * 1024

_RARE_TOKENS_PER_TASK = 1_000_000

_PIECE_SCHEMA = (
    "doc_id bigint, source string, start bigint, length bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, ids binary"
)


@dataclass(frozen=True)
class Rounds:
    """The full round-robin schedule, split into phases that each end when a queue is exhausted.

    For phase ``p``, ``earned[p]`` holds each queue's cumulative credit before ``first_round[p]``,
    and ``quanta[p]`` holds its credit per round during the phase.
    """

    totals: np.ndarray
    first_round: np.ndarray
    earned: np.ndarray
    quanta: np.ndarray

    @classmethod
    def plan(
        cls,
        totals: Sequence[int],
        weights: Sequence[float],
        round_tokens: int,
        min_quantum: float = 1,
    ) -> "Rounds":
        """Allocate rounds of ``round_tokens`` until queues with the given ``totals`` are empty."""
        totals = np.array(totals, np.int64)
        phases = []
        first_round = 0
        credit = np.zeros_like(totals)
        while (
            is_active := (remaining := (totals << FRACTION_BITS) - credit) > 0
        ).any():
            shares = np.where(is_active, weights, 0.0)
            shares = shares if shares.any() else np.where(is_active, totals, 0.0)
            tokens = np.maximum(
                round_tokens * shares / shares.sum(), (shares > 0) * min_quantum
            )
            quanta = np.rint(tokens * (1 << FRACTION_BITS)).astype(np.int64)
            phases.append((first_round, credit, quanta))
            n_rounds = (-(-remaining[quanta > 0] // quanta[quanta > 0])).min()
            first_round = first_round + n_rounds
            credit = credit + n_rounds * quanta
        phases.append((first_round, credit, np.zeros_like(totals)))
        return cls(totals, *map(np.array, zip(*phases)))

    def round_of(self, queues: np.ndarray, token_offsets: np.ndarray) -> np.ndarray:
        """Return the round in which each queue emits the token at the given offset."""
        required_credit = (token_offsets + 1) << FRACTION_BITS
        phases = (self.earned[:, queues] < required_credit).sum(axis=0) - 1
        shortfall = required_credit - self.earned[phases, queues]
        return self.first_round[phases] + (shortfall - 1) // self.quanta[phases, queues]

    def turns(self, queues: np.ndarray, rounds: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the token offsets of each queue's turn in the given round.

        These are the queue's emitted token counts before and after the turn, and the turn's start
        position in the combined stream.
        """
        phases = np.searchsorted(self.first_round, rounds, side="right") - 1
        elapsed = rounds - self.first_round[phases]

        def count_emitted(
            queue: np.ndarray | int, had_turn: np.ndarray | bool
        ) -> np.ndarray:
            credit = (
                self.earned[phases, queue]
                + (elapsed + had_turn) * self.quanta[phases, queue]
            )
            return np.minimum(credit >> FRACTION_BITS, self.totals[queue])

        position = sum(
            count_emitted(queue, queue < queues)
            for queue in np.flatnonzero(self.totals)
        )
        return count_emitted(queues, False), count_emitted(queues, True), position


def pack_documents(
    docs: DataFrame,
    tokenizer: SharedTokenizer,
    end_id: int,
    window: int = 1024,
    mixture: Mixture | None = None,
    round_windows: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Tokenize each ``(doc_id, source, text)``, append ``end_id`` and split it into window pieces.

    A piece has ``doc_id``, ``source``, its ``start`` and ``length`` in the document, the document's
    ``doc_tokens``, its window's ``sequence_id``, its ``offset`` in that window, and its ``ids`` as
    little-endian 32-bit integers. Every token belongs to exactly one piece.

    The default mixture is the corpus's own token proportions, the only mixture that all windows can
    satisfy. Every source, including null, then has its own quantum and deficit, however small.
    With an explicit mixture, unlisted sources share its last queue, an exhausted queue's share is
    redistributed to the rest, a queue with nonzero weight gets at least one token per round, and
    zero-weight queues come last. A larger ``round_windows`` produces longer pieces and matches the
    mixture over that many windows.

    Queues are shuffled by ``seed``. Null or empty text produces only ``end_id``, long text spans
    multiple windows, and duplicate rows are each packed. Rows with a null id and other columns are
    ignored. Empty input returns no rows.
    """
    tokenized_df = checkpoint(_tokenize_documents(docs, tokenizer, end_id))
    sort_keys = {
        "draw": F.xxhash64("doc_id", F.lit(seed)),
        "content": F.xxhash64("ids"),
    }
    sizes_df = checkpoint(tokenized_df.withColumns(sort_keys).drop("ids"))
    if mixture is None:
        rounds, positions_df = _plan_proportional_rounds(
            sizes_df, list(sort_keys), window * round_windows, seed
        )
    else:
        rounds, positions_df = _plan_rounds_by_mixture(
            sizes_df, list(sort_keys), window * round_windows, mixture
        )
    stored_dtype = token_id_dtype(tokenizer.n_ids)

    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "ids", _PACK_BATCH_BYTES):
            yield _split_into_pieces(batch, stored_dtype, rounds, window)

    return tokenized_df.join(positions_df, "row").mapInArrow(
        pack_batches, _PIECE_SCHEMA
    )


def build_sequences(pieces: DataFrame, pad_id: int, window: int = 1024) -> DataFrame:
    """Assemble pieces into training windows with ``sequence_id``, ``piece_lengths`` and ``ids``.

    A short window is padded unless its length is a power of two, which can be batched as is.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    sequences_df = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    ids = F.aggregate(F.col("pieces.ids"), F.lit(b""), lambda acc, x: F.concat(acc, x))
    length = F.aggregate("pieces.length", F.lit(0), lambda acc, x: acc + x.cast("int"))
    padded_length = F.when(F.bit_count(length) == 1, length).otherwise(window)
    return sequences_df.select(
        "sequence_id",
        F.col("pieces.length").alias("piece_lengths"),
        F.rpad(ids, 4 * padded_length, F.lit(pad_id.to_bytes(4, "little"))).alias(
            "ids"
        ),
    )


def _tokenize_documents(
    docs: DataFrame, tokenizer: SharedTokenizer, end_id: int
) -> DataFrame:
    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text"):
            ids, offsets = tokenizer.encoder().encode(batch["text"], end_id)
            batch_with_counts = batch.drop_columns("text").append_column(
                "doc_tokens", np.diff(offsets)
            )
            yield batch_with_counts.append_column("ids", to_binary_array(ids, offsets))

    texts_df = docs.select(F.col("doc_id").cast("bigint"), "source", "text")
    schema = "doc_id bigint, source string, doc_tokens bigint, ids binary"
    tokenized_df = repartition_if_small(
        texts_df.filter(F.col("doc_id").isNotNull())
    ).mapInArrow(tokenize_batches, schema)
    return tokenized_df.withColumn("row", F.monotonically_increasing_id())


def _plan_rounds_by_mixture(
    sizes_df: DataFrame, sort_keys: Sequence[str], round_tokens: int, mixture: Mixture
) -> tuple[Rounds, DataFrame]:
    """Return the rounds for ``mixture``, and each ``row``'s ``queue`` and ``offset`` within it."""
    queued_df = sizes_df.select("row", "doc_tokens", *sort_keys, mixture.queue())
    queue_sizes = dict(queued_df.groupBy("queue").sum("doc_tokens").collect())
    totals = [queue_sizes.get(queue, 0) for queue in range(len(mixture.weights))]
    positions_df = with_offsets(queued_df, "queue", sort_keys, "doc_tokens").select(
        "row", "queue", "offset"
    )
    return Rounds.plan(totals, mixture.weights, round_tokens), positions_df


def _plan_proportional_rounds(
    sizes_df: DataFrame, sort_keys: Sequence[str], round_tokens: int, seed: int
) -> tuple[Rounds, DataFrame]:
    """Like ``_plan_rounds_by_mixture``, but using the corpus's own token proportions.

    Rows from rare sources also get ``spots``, the positions of their tokens in the shared queue.
    """
    keyed_df = sizes_df.select(
        "row", "doc_tokens", *sort_keys, source_key().alias("source")
    )
    totals_df = checkpoint(
        keyed_df.groupBy("source").agg(F.sum("doc_tokens").alias("total"))
    )
    n_tokens = totals_df.agg(F.sum("total")).first()[0] or 0
    is_rare = F.col("total") < -(-n_tokens // round_tokens)
    common_totals = dict(
        totals_df.filter(~is_rare).orderBy(F.desc("total"), "source").collect()
    )
    mixture = Mixture(common_totals, rest=n_tokens - sum(common_totals.values()))
    rounds = Rounds.plan(
        mixture.weights, mixture.weights, round_tokens, 2**-FRACTION_BITS
    )

    offsets_df = with_offsets(keyed_df, "source", sort_keys, "doc_tokens")
    positions_df = offsets_df.select("row", mixture.queue(), "offset")
    if mixture.rest:
        rare_df = offsets_df.join(totals_df.filter(is_rare), "source")
        positions_df = positions_df.join(
            _assign_rare_token_positions(rare_df, mixture.rest, seed), "row", "left"
        )
    return rounds, positions_df


def _assign_rare_token_positions(
    rare_df: DataFrame, n_tokens: int, seed: int
) -> DataFrame:
    """Return each ``row``'s token positions (``spots``) in the queue shared by rare sources.

    A source accrues credit in proportion to its ``total``, and a token is due once it is covered.
    Each source starts with a pseudorandom deficit; otherwise, all sources of the same size would be
    due in the same round.
    """
    n_partitions = min(n_tokens // _RARE_TOKENS_PER_TASK + 1, MAX_PARTITIONS)
    token_numbers = F.explode(
        F.sequence(F.col("offset") + 1, F.col("offset") + F.col("doc_tokens"))
    )
    tokens_df = rare_df.repartition(n_partitions, "row").select(
        "row", "source", "total", token_numbers.alias("nth")
    )
    due_time = (F.col("nth") - deterministic_uniform("source", F.lit(seed))) / F.col(
        "total"
    )
    due_times_df = tokens_df.select(
        "row", "source", due_time.alias("due"), F.lit(1).alias("one")
    )
    ranked_df = with_offsets(due_times_df, "one", ["due", "source"], "one")
    return ranked_df.groupBy("row").agg(
        F.sort_array(F.collect_list("offset")).alias("spots")
    )


def _find_token_runs(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Find runs of tokens that are contiguous in a queue.

    Returns each run's document index, start in the document, offset in the queue and length.
    """
    offsets = batch["offset"].to_numpy()
    sizes = batch["doc_tokens"].to_numpy()
    if "spots" not in batch.schema.names:
        return np.arange(len(batch)), np.zeros_like(sizes), offsets, sizes
    is_rare = np.asarray(batch["spots"].is_valid())
    doc_idx, starts = expand_counts(np.where(is_rare, sizes, 1))
    run_offsets = offsets[doc_idx]
    run_offsets[is_rare[doc_idx]] = batch["spots"].flatten().to_numpy()
    return doc_idx, starts, run_offsets, np.where(is_rare, 1, sizes)[doc_idx]


def _split_into_pieces(
    batch: pa.RecordBatch, stored_dtype: np.dtype, rounds: Rounds, window: int
) -> pa.RecordBatch:
    """Split documents into pieces at round-robin turn boundaries and at window boundaries."""
    doc_idx, starts, run_offsets, sizes = _find_token_runs(batch)
    queues = batch["queue"].to_numpy()[doc_idx]
    first_round = rounds.round_of(queues, run_offsets)
    run_idx, nth_turn = expand_counts(
        rounds.round_of(queues, run_offsets + sizes - 1) - first_round + 1
    )
    emitted_before, emitted_after, position = rounds.turns(
        queues[run_idx], first_round[run_idx] + nth_turn
    )

    # Stream position where the run would start if all of it were emitted in this turn.
    origin = position - emitted_before + run_offsets[run_idx]
    begin = np.maximum(position, origin)
    end = np.minimum(position + emitted_after - emitted_before, origin + sizes[run_idx])

    turn_idx, nth_window = expand_counts((end - 1) // window - begin // window + 1)
    sequence_id = begin[turn_idx] // window + nth_window
    begin = np.maximum(begin[turn_idx], sequence_id * window)
    length = np.minimum(end[turn_idx], (sequence_id + 1) * window) - begin
    piece_doc_idx = doc_idx[run_idx[turn_idx]]
    ids = to_bytes(batch["ids"])[0].view(stored_dtype).astype("<u4")
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(piece_doc_idx),
            "source": batch["source"].take(piece_doc_idx),
            "start": begin - origin[turn_idx] + starts[run_idx[turn_idx]],
            "length": length,
            "doc_tokens": batch["doc_tokens"].take(piece_doc_idx),
            "sequence_id": sequence_id,
            "offset": begin - sequence_id * window,
            "ids": to_binary_array(ids, sizes_to_offsets(length)),
        }
    )
