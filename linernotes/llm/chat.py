"""Convert conversations into token ids and loss masks for fine-tuning.

Each turn has five segments: a marker, the role, a marker, the text and a closing marker. Role and
text are tokenized separately, and the markers are inserted as reserved ids that no text can
produce. Marker strings within a text are also escaped, so the decoded form is unambiguous too.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linernotes.llm.common.batches import (
    BATCH_BYTES,
    sizes_to_offsets,
    iter_slices_by_size,
    to_bytes,
)
from linernotes.llm.common.columns import text_or_empty
from linernotes.llm.common.prefix_sums import with_offsets
from linernotes.llm.common.tokens import SharedTokenizer
from linernotes.scaling.skew import Lookup

_TURN_SORT_COLUMNS = ["unnumbered", "turn", "role", "text"]
_TURN_OVERHEAD_BYTES = 16

_RECORD_SCHEMA = "conv_id bigint, part bigint, n_turns int, input_ids array<int>, loss_mask array<boolean>"
_DIGEST_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, n_tokens bigint"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Turn markers and loss mask settings. The markers take the three ids after the vocabulary.

    The mask covers the texts of ``learned_roles``, and their ``turn_end`` if ``learn_turn_end``.
    """

    role_start: str = "[INST]"
    role_end: str = "[/INST]"
    turn_end: str = "</s>"
    learned_roles: tuple[str, ...] = ("assistant",)
    learn_turn_end: bool = False

    def __post_init__(self) -> None:
        if any(len(marker) < 2 or "\\" in marker for marker in self.markers):
            raise ValueError("A marker needs two characters or more, and no backslash.")

    @property
    def markers(self) -> tuple[str, str, str]:
        """The marker strings, in token id order."""
        return self.role_start, self.role_end, self.turn_end


def escape(text: Column, control_strings: Iterable[str]) -> Column:
    """Double each backslash and insert one after the first character of each control string."""
    patterns = (
        rf"\Q{token[0]}\E(?=\Q{token[1:]}\E)" for token in control_strings if token[1:]
    )
    return F.regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")


def unescape(text: str) -> str:
    """Reverse ``escape`` to recover the original text."""
    return re.sub(r"(?s)\\(.)", r"\1", text) if "\\" in text else text


def format_conversations(
    turns: DataFrame,
    tokenizer: SharedTokenizer,
    template: ChatTemplate = ChatTemplate(),
    part_bytes: int = 1 << 20,
) -> DataFrame:
    """Assemble rows ``(conv_id, turn, role, text)`` into one record per conversation.

    A record has ``conv_id``, ``part``, ``n_turns``, ``input_ids``, ``loss_mask`` and ``is_whole``.
    Conversations larger than ``part_bytes`` are split at turn boundaries into records built by
    separate tasks. Concatenating them in ``part`` order gives the full conversation.

    Null roles and texts are treated as empty, and texts are never split or truncated. Rows with a
    null turn number sort last, ties are broken by role and then text, and duplicate rows are kept
    as separate turns. Rows with a null ``conv_id`` and extra columns are ignored. Empty input
    produces no records.
    """
    rows = turns.filter(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("bigint"),
        F.isnull("turn").alias("unnumbered"),
        "turn",
        text_or_empty("role"),
        text_or_empty("text"),
    )
    turn_bytes = F.octet_length("role") + F.octet_length("text") + _TURN_OVERHEAD_BYTES
    rows = rows.withColumn("n_bytes", turn_bytes)
    conv_sizes = rows.groupBy("conv_id").agg(F.sum("n_bytes").alias("total"))
    oversized_ids = Lookup.of(
        conv_sizes.filter(F.col("total") > part_bytes).select("conv_id")
    )

    def build_records(df: DataFrame, part: Column, is_whole: bool) -> DataFrame:
        records = _assemble_records(
            df.withColumn("part", part.cast("bigint")), tokenizer, template
        )
        return records.withColumn("is_whole", F.lit(is_whole))

    if oversized_ids.is_empty:
        return build_records(rows, F.lit(0), True)
    short_df, long_df = (
        oversized_ids.join_onto(rows, ["conv_id"], how)
        for how in ("left_anti", "left_semi")
    )
    offsets_df = with_offsets(long_df, "conv_id", _TURN_SORT_COLUMNS, "n_bytes")
    parts = build_records(offsets_df, F.floor(F.col("offset") / part_bytes), False)
    return build_records(short_df, F.lit(0), True).union(parts)


class DecodedRecord(NamedTuple):
    """A record's (role, text) turns, loss-contributing text, formatted text and token count."""

    turns: list[tuple[str, str]]
    loss_text: str
    formatted: str
    n_tokens: int


class RecordDecoder:
    """Decodes records from their token ids. Requires a lossless, byte-level tokenizer."""

    def __init__(
        self, tokenizer: SharedTokenizer, template: ChatTemplate = ChatTemplate()
    ):
        self._first_marker = tokenizer.n_ids
        markers = pa.array(template.markers, pa.binary())
        self._bytes = pa.concat_arrays([tokenizer.token_bytes(), markers])

    def read(self, ids: np.ndarray, loss_mask: np.ndarray) -> DecodedRecord:
        """Decode one record."""
        data, offsets = to_bytes(self._bytes.take(ids))
        formatted = data.tobytes()

        def decode_span(start: int, stop: int) -> str:
            return unescape(formatted[offsets[start] : offsets[stop]].decode())

        marker_positions = (
            np.flatnonzero(ids >= self._first_marker).reshape(-1, 3).tolist()
        )
        turns = [
            (decode_span(start + 1, mid), decode_span(mid + 1, end))
            for start, mid, end in marker_positions
        ]
        mask_bounds = np.flatnonzero(np.diff(loss_mask, prepend=False, append=False))
        loss_text = "".join(
            decode_span(start, stop)
            for start, stop in mask_bounds.reshape(-1, 2).tolist()
        )
        return DecodedRecord(turns, loss_text, formatted.decode(), len(ids))


def compute_conversation_digests(
    records: DataFrame,
    tokenizer: SharedTokenizer,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Decode records and compute per-conversation digests for validation against the input.

    ``turns_sha256`` covers each role and text followed by a line feed. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text selected by the loss mask. Hashing is order-dependent,
    so the parts of a long conversation are streamed sequentially through a single task.
    """

    def decode_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[int, DecodedRecord]]:
        decoder = RecordDecoder(tokenizer, template)
        for batch in batches:
            for conv_id, ids, mask in zip(
                batch["conv_id"], batch["input_ids"], batch["loss_mask"]
            ):
                yield conv_id.as_py(), decoder.read(
                    ids.values.to_numpy(), np.asarray(mask.values)
                )

    def digest_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(decode_batches(batches), key=lambda record: record[0])
        rows = (
            _digest_conversation(conv_id, (part for _, part in parts))
            for conv_id, parts in conversations
        )
        while chunk := list(islice(rows, 10_000)):
            yield pa.RecordBatch.from_pylist(chunk)

    parts = records.filter(~F.col("is_whole")).repartition("conv_id")
    ordered_df = records.filter("is_whole").union(
        parts.sortWithinPartitions("conv_id", "part")
    )
    return ordered_df.mapInArrow(digest_partition, _DIGEST_SCHEMA)


def _digest_conversation(conv_id: int, parts: Iterable[DecodedRecord]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = np.zeros(4, np.int64)
    for part in parts:
        turns_hash.update(
            "".join(f"{role}\n{text}\n" for role, text in part.turns).encode()
        )
        loss_hash.update(part.loss_text.encode())
        counts += (
            len(part.turns),
            len(part.loss_text),
            len(part.formatted),
            part.n_tokens,
        )
    n_turns, loss_chars, formatted_chars, n_tokens = counts.tolist()
    return {
        "conv_id": conv_id,
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
        "n_tokens": n_tokens,
    }


def _assemble_records(
    rows: DataFrame, tokenizer: SharedTokenizer, template: ChatTemplate
) -> DataFrame:
    control_strings = (*template.markers, *tokenizer.added)
    grouped_df = rows.groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_list(F.struct(*_TURN_SORT_COLUMNS))).alias("turns"),
        F.sum("n_bytes").alias("n_bytes"),
    )
    contents = F.flatten(
        F.transform("turns", lambda turn: F.array(turn["role"], turn["text"]))
    )
    parts = grouped_df.select(
        "conv_id",
        "part",
        "n_bytes",
        F.transform(contents, lambda content: escape(content, control_strings)).alias(
            "contents"
        ),
        F.transform(
            "turns.role", lambda role: role.isin(*template.learned_roles)
        ).alias("learned"),
    )

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for span in iter_slices_by_size(batch["n_bytes"].to_numpy(), BATCH_BYTES):
                yield _concat_segments(batch[span], tokenizer, template)

    return parts.mapInArrow(encode_partition, _RECORD_SCHEMA)


def _concat_segments(
    parts: pa.RecordBatch, tokenizer: SharedTokenizer, template: ChatTemplate
) -> pa.RecordBatch:
    """Tokenize the contents and build ids and loss masks from prefix sums of segment lengths."""
    content_ids, content_offsets = tokenizer.encoder().encode(
        parts["contents"].flatten()
    )
    is_loss_turn = np.asarray(parts["learned"].flatten())
    lengths = np.ones((len(is_loss_turn), 5), np.int64)
    lengths[:, 1::2] = np.diff(content_offsets).reshape(-1, 2)
    offsets = sizes_to_offsets(lengths.ravel())
    starts = offsets[:-1].reshape(lengths.shape)

    ids = np.full(offsets[-1], -1, np.int32)
    ids[starts[:, ::2]] = tokenizer.n_ids + np.arange(3)
    ids[ids < 0] = content_ids

    mask_deltas = np.zeros(len(ids) + 1, np.int8)
    mask_deltas[starts[is_loss_turn, 3]] += 1
    mask_deltas[starts[is_loss_turn, 4] + template.learn_turn_end] -= 1
    mask = mask_deltas[:-1].cumsum(dtype=np.int8).astype(bool)

    n_turns = parts["learned"].value_lengths().to_numpy()
    record_offsets = offsets[5 * sizes_to_offsets(n_turns)].astype(np.int32)
    return pa.record_batch(
        {
            "conv_id": parts["conv_id"],
            "part": parts["part"],
            "n_turns": n_turns,
            "input_ids": pa.ListArray.from_arrays(record_offsets, ids),
            "loss_mask": pa.ListArray.from_arrays(record_offsets, mask),
        }
    )
