"""Sentence splitting and tokenization using built-in Spark expressions.

A sentence ends at whitespace that follows ".", "!" or "?" and any closing quotes or brackets.
Text is tokenized by removing punctuation, lowercasing and splitting on spaces.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Minimum number of sentences for a review to be included in the analysis.
MIN_SENTENCES = 2

_WHITESPACE_CHARS = r"\x09-\x0d\x1c-\x1f\x85\p{Z}"
_IRREGULAR_WHITESPACE_PATTERN = (
    rf"[{_WHITESPACE_CHARS}](?:[{_WHITESPACE_CHARS}]++|(?<! ))"
)
_TERMINATOR_PATTERN = r"""[.!?]["')\]]*+"""
_BOUNDARY_PATTERN = rf"{_TERMINATOR_PATTERN}[{_WHITESPACE_CHARS}]++(?!\z)"
_WORD_CHARACTERS = r"\p{L}\p{N}_"

# Safe as a delimiter: it counts as whitespace, so it cannot survive whitespace normalization.
_SPLIT_MARKER = "\x1f"


def normalize_whitespace(text: Column | str) -> Column:
    """Trim the text and collapse each run of whitespace into a single space."""
    return F.trim(F.regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " "))


def split_into_sentences(
    text: Column | str, abbreviations: Sequence[str] = ()
) -> Column:
    """Split text into an ordered array of sentences: null for null text, empty for blank text.

    Does not split after a word that matches one of ``abbreviations``, ignoring ASCII case.
    """
    lookbehind = ""
    if abbreviations:
        lookbehind = f"(?<!(?:^| )(?i:{'|'.join(map(re.escape, abbreviations))}))"
    delimited = F.regexp_replace(
        normalize_whitespace(text),
        f"({_TERMINATOR_PATTERN}){lookbehind} ",
        f"$1{_SPLIT_MARKER}",
    )
    return F.array_remove(F.split(delimited, _SPLIT_MARKER), "")


def sentence_count(text: Column | str) -> Column:
    """Return the size of ``split_into_sentences(text)`` without building the array."""
    has_text = F.rlike(text, F.lit(f"[^{_WHITESPACE_CHARS}]"))
    return F.regexp_count(text, F.lit(_BOUNDARY_PATTERN)) + has_text.cast("int")


def has_min_sentences(text: Column | str, min_sentences: int = MIN_SENTENCES) -> Column:
    """Return whether the text has at least ``min_sentences`` sentences; false for null text."""
    if min_sentences == 2:
        # One boundary implies two sentences, so the search can stop at the first match.
        meets_minimum = F.rlike(text, F.lit(_BOUNDARY_PATTERN))
    else:
        meets_minimum = sentence_count(text) >= min_sentences
    return F.coalesce(meets_minimum, F.lit(False))


def normalize(sentence: Column | str) -> Column:
    """Lowercase the sentence, keeping only letters, numbers, underscores and spaces."""
    return F.lower(F.regexp_replace(sentence, f"[^ {_WORD_CHARACTERS}]", ""))


def has_tokens(text: Column | str) -> Column:
    """Return whether ``tokens(text)`` would be non-empty, without tokenizing."""
    return F.rlike(text, F.lit(f"[{_WORD_CHARACTERS}]"))


def words(normalized_text: Column | str) -> Column:
    """Split normalized text on spaces, dropping empty strings."""
    return F.array_remove(F.split(normalized_text, " "), "")


def tokens(sentence: Column | str) -> Column:
    """Tokenize a sentence into normalized words, preserving order and duplicates."""
    return words(normalize(sentence))
