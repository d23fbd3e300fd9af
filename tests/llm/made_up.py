"""Helpers for building small edge-case test corpora. All text is synthetic."""

import math
import random
from functools import cache

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from linernotes.llm.common.tokens import get_tokenizer_path
from linernotes.llm.tables import SCHEMAS
from tests.support import create_df

SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "sha", "vé", "ör", "pin", "da", "ex", "qui"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS\n",
    "\n\n leading and trailing \n\n",
    "İT ΟΔΟΣ Straße 世界 🎵 é ́ no break  \x85 nul\x00l \x1c 'tis it's",
    "a  <|endoftext|> b<|startoftext|>. back\\slash\\",
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "id other least count row range queue draw offset position slot cell hash high low slice doc "
    "lines label content metadata keep score fingerprint component_id n_bytes digest original "
    "part shard block n n_lines text_hash _range _salt"
).split()


def generate_text(rng, n_words):
    """Generate sentences of synthetic words, a few of which occur frequently."""
    words = []
    for position in range(n_words):
        word = "".join(rng.choices(SYLLABLES, k=rng.choice([1, 2, 3, 3])))
        word = word.capitalize() if position % 9 == 0 else word
        words.append(word + ("." if position % 9 == 8 else ""))
    return " ".join(words)


def make_document_rows(texts, sources=("web",)):
    """Build document rows with sparse, partly negative ids, plus one row with a null id."""
    rows = [
        (
            7 * n - 20,
            text,
            ["en", "fr", None][n % 3],
            sources[n % len(sources)],
            text and len(text),
        )
        for n, text in enumerate(texts)
    ]
    rows = [(*row[:4], row[4] or None) for row in rows] + [
        (None, "No id.", "en", sources[0], 6)
    ]
    random.Random(0).shuffle(rows)
    return rows


def named(rows):
    """Return the rows with a non-null id."""
    return [row for row in rows if row[0] is not None]


def table(spark, name, rows):
    """Create a corpus DataFrame with extra columns that collide with operators' internal names."""
    conflicting_columns = [
        F.lit("clash").alias(column) for column in CONFLICTING_COLUMN_NAMES
    ]
    return create_df(spark, rows, SCHEMAS[name]).select("*", *conflicting_columns)


def make_invalid_vectors(valid_vector):
    """Return invalid variants of a vector: null, empty, truncated, zero, or with a bad element."""
    tail = list(valid_vector[1:])
    corrupted = [
        [bad_value, *tail] for bad_value in (None, math.nan, math.inf, -math.inf)
    ]
    return [None, [], tail, [0.0] * len(valid_vector), *corrupted]


@cache
def library_tokenizer(name):
    """Load a reference tokenizer directly from the ``tokenizers`` library."""
    return Tokenizer.from_file(get_tokenizer_path(name))


def reference_token_ids(name, text):
    """Return the token ids that the reference tokenizer produces for the full text."""
    return library_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def pack_token_ids(token_ids):
    """Serialize token ids as little-endian unsigned 32-bit integers."""
    return np.array(token_ids, "<u4").tobytes()
