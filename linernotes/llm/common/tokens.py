"""Executor-side tokenization with the ``tokenizers`` library, caching token ids per word."""

import os
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, decoders

from linernotes.llm.common.batches import (
    sizes_to_offsets,
    iter_slices_by_size,
    to_binary_array,
    to_bytes,
)

# Each cached word takes about 30 bytes.
_MAX_REMEMBERED_WORDS = 2_000_000

# Limit the batch size, since encodings take about 100x the memory of the input text.
_BYTES_PER_CALL = 64 * 1024

# Word-level encoding is enabled only if it matches whole-text encoding on this sample.
_VALIDATION_TEXT = (
    "It's a  test, e.g. of 3.5 déjà vu... \n\nIn the\tend,\r\n 'tis 世界 \u00a0 o.k.!  "
)


def get_tokenizer_path(name: str) -> str:
    """Return the path of a file under the directory set by the ``TOKENIZER_DIR`` env variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_id_dtype(vocab_size: int) -> np.dtype:
    """Return the smallest little-endian dtype (uint16 or uint32) that fits every token id."""
    return np.dtype("<u2" if vocab_size <= 1 << 16 else "<u4")


class WordEncoder:
    """A caching encoder that matches whole-text tokenization, without adding special tokens.

    Texts are split at boundaries that no token can span, and only uncached words are passed to the
    tokenizer. On prose this is several times faster than encoding each text in full.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._type = token_id_dtype(self.tokenizer.get_vocab_size())
        self._words = self._ids = pa.array([], pa.binary())
        samples = pa.array([_VALIDATION_TEXT, *get_added_tokens(self.tokenizer)])
        text_ids, word_ids = (
            self._ask(texts) for texts in (samples, _pretokenize(samples)[0])
        )
        self._cuts_words = np.array_equal(to_bytes(text_ids)[0], to_bytes(word_ids)[0])

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets.

        If given, ``end_id`` is appended to each text. Null texts are treated as empty.
        """
        if self._cuts_words:
            words, word_offsets = _pretokenize(texts)
            data, offsets = to_bytes(self._recall(words))
            offsets = offsets[word_offsets]
        else:
            data, offsets = to_bytes(self._ask(texts.fill_null("")))
        ids = data.view(self._type)
        offsets = offsets // self._type.itemsize
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _recall(self, words: pa.Array) -> pa.Array:
        dict_encoded = words.dictionary_encode()
        distinct_words = dict_encoded.dictionary
        matches = pc.index_in(self._words, value_set=distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
            np.asarray(matches.is_valid())
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = distinct_words.take(misses)
        cached_words = pa.concat_arrays([self._words, new_words])
        cached_ids = pa.concat_arrays([self._ids, self._ask(new_words)])
        ids = cached_ids.take(cache_indices)
        is_cache_full = len(cached_words) > _MAX_REMEMBERED_WORDS
        self._words, self._ids = (
            (distinct_words, ids) if is_cache_full else (cached_words, cached_ids)
        )
        return ids.take(dict_encoded.indices)

    def _ask(self, texts: pa.Array) -> pa.Array:
        """Tokenize without the cache and return each text's token ids packed into bytes."""
        chunks = [pa.array([], pa.binary())]
        for span in iter_slices_by_size(
            pc.binary_length(texts).to_numpy(), _BYTES_PER_CALL
        ):
            strings = (
                texts[span].cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
            )
            encodings = self.tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            ids = [encoding.ids for encoding in encodings]
            flat_ids = np.fromiter(chain.from_iterable(ids), self._type)
            chunks.append(
                to_binary_array(flat_ids, sizes_to_offsets(list(map(len, ids))))
            )
        return pa.concat_arrays(chunks)


def get_added_tokens(tokenizer: Tokenizer) -> list[str]:
    """Return the tokenizer's added tokens, which map to dedicated ids wherever they occur."""
    return [token.content for token in tokenizer.get_added_tokens_decoder().values()]


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, and return the words and each text's offset into them.

    A new word starts at a space or line feed that follows a visible one- or two-byte character,
    or at a period or comma that follows an ASCII letter.
    """
    data, offsets = to_bytes(texts)
    two_back = data[:-2]
    previous = data[1:-1]
    current = data[2:]
    after_visible = _in_range(previous, 0x21, 0x7E) | _in_range(two_back, 0xC3, 0xDF)
    after_letter = _in_range(previous | 0x20, ord("a"), ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:-1] = after_visible & ((current == ord(" ")) | (current == ord("\n")))
    is_boundary[2:-1] |= after_letter & ((current == ord(".")) | (current == ord(",")))
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


def _in_range(values: np.ndarray, lower: int, upper: int) -> np.ndarray:
    return (values >= lower) & (values <= upper)


@dataclass(frozen=True)
class SharedTokenizer:
    """A tokenizer that is broadcast to the executors, so only the driver needs its file."""

    n_ids: int
    added: tuple[str, ...]
    _shipped: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SharedTokenizer":
        """Load a ``tokenizers`` JSON file on the driver and broadcast it."""
        tokenizer = Tokenizer.from_file(path)
        broadcast = spark.sparkContext.broadcast({"definition": tokenizer.to_str()})
        return cls(
            tokenizer.get_vocab_size(), tuple(get_added_tokens(tokenizer)), broadcast
        )

    def encoder(self) -> WordEncoder:
        """Return this process's encoder, stored on the broadcast so later tasks reuse its cache."""
        cache = self._shipped.value
        if "encoder" not in cache:
            # Spark allocates one core per task, so the library must not start a thread per core.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            cache["encoder"] = WordEncoder(cache["definition"])
        return cache["encoder"]

    def token_bytes(self) -> pa.Array:
        """Return the raw bytes for each token id of a byte-level vocabulary."""
        cache = self._shipped.value
        if "token_bytes" not in cache:
            cache["token_bytes"] = _decode_vocab_bytes(self.encoder().tokenizer)
        return cache["token_bytes"]


def _decode_vocab_bytes(tokenizer: Tokenizer) -> pa.Array:
    """Decode each token of a byte-level vocabulary to its raw bytes.

    Visible Latin-1 bytes represent themselves; the rest map to code points starting at U+0100.
    """
    if (
        not isinstance(tokenizer.decoder, decoders.ByteLevel)
        or tokenizer.normalizer is not None
    ):
        raise ValueError(
            "Only a byte-level tokenizer without a normalizer gives the text back."
        )
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    codepoint_to_byte = {
        0x100 + index: byte for index, byte in enumerate(remapped_bytes)
    }
    added_tokens = tokenizer.get_added_tokens_decoder()
    tokens = enumerate(map(tokenizer.id_to_token, range(tokenizer.get_vocab_size())))
    return pa.array(
        (
            token.encode()
            if token_id in added_tokens
            else token.translate(codepoint_to_byte).encode("latin-1")
        )
        for token_id, token in tokens
    )
