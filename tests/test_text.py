"""Test sentence splitting and tokenization against fixed cases and a pure-Python reference."""

import unicodedata

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linernotes.functions import text
from linernotes.functions.keys import parse_sentence_key
from tests.support import assert_rows_equal, create_df


@pytest.mark.parametrize(
    ("body", "sentences"),
    [
        ("great. really great.", ["great.", "really great."]),
        ('He said "wow." Then left.', ['He said "wow."', "Then left."]),
        ("Track 3.5 rocks... Buy it?", ["Track 3.5 rocks...", "Buy it?"]),
        ("Good.Bad.", ["Good.Bad."]),
        ("Great! ???", ["Great!", "???"]),
        ("Dr. Vel sings.", ["Dr.", "Vel sings."]),
        ("\N{NO-BREAK SPACE}One.\r\n\tTwo \x1f words. ", ["One.", "Two words."]),
        ("  ", []),
        (None, None),
    ],
)
def test_split_into_sentences(spark, body, sentences):
    bodies_df = create_df(spark, [(body,)], "body string")
    assert_rows_equal(
        bodies_df.select(text.split_into_sentences("body")), [(sentences,)]
    )


def test_abbreviations_match_whole_words_only(spark):
    bodies_df = create_df(
        spark, [("DR. Vel came first. Then (dr. Ko etc.) Done",)], "body string"
    )
    expected = ["DR. Vel came first.", "Then (dr.", "Ko etc.)", "Done"]
    assert_rows_equal(
        bodies_df.select(text.split_into_sentences("body", ["dr.", "st.", "etc."])),
        [(expected,)],
    )


@pytest.mark.parametrize(
    ("sentence", "tokens"),
    [
        ("Café don't hip-hop_2!", ["café", "dont", "hiphop_2"]),
        ("a - b 🎵 e\N{COMBINING ACUTE ACCENT}", ["a", "b", "e"]),
        ("ΟΔΟΣ", ["οδος"]),
        ("???", []),
    ],
)
def test_tokenization(spark, sentence, tokens):
    assert_rows_equal(
        create_df(spark, [(sentence,)], "s string").select(text.tokens("s")),
        [(tokens,)],
    )


def test_only_well_formed_keys_are_parsed(spark):
    malformed_keys = ["R1", ",1", "R1,", "R,1,1", "R1,1234567890", "R1,1\n", "R1,٤"]
    keys_df = create_df(
        spark, [(key,) for key in ["R1,007", *malformed_keys]], "key string"
    )
    expected = [("R1,007", "R1", 7), *((key, None, None) for key in malformed_keys)]
    assert_rows_equal(keys_df.withColumns(parse_sentence_key(F.col("key"))), expected)


def _reference_split_sentences(body):
    sentences = [[]]
    for word in body.split():
        sentences[-1].append(word)
        if word.rstrip("\"')]").endswith((".", "!", "?")):
            sentences.append([])
    return [" ".join(words) for words in sentences if words]


def _reference_tokenize(sentence):
    valid_chars = (
        c for c in sentence if c in "_ " or unicodedata.category(c)[0] in "LN"
    )
    return "".join(valid_chars).lower().split()


_ALPHABET = (
    "aB7_éΣİß.!?\"')](- \t\n\x1c\x85\xa0\N{LINE SEPARATOR}\N{ZERO WIDTH SPACE}🎵$\\"
)


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text(_ALPHABET, min_size=5, max_size=30), min_size=20, max_size=60))
def test_text_functions_match_reference_implementation(spark, bodies):
    result = create_df(spark, [(body,) for body in bodies], "body string").select(
        text.split_into_sentences("body"),
        text.sentence_count("body"),
        text.has_min_sentences("body"),
        text.has_min_sentences("body", 3),
        F.transform(text.split_into_sentences("body"), text.tokens),
    )
    expected = [
        (
            sentences,
            len(sentences),
            len(sentences) >= 2,
            len(sentences) >= 3,
            list(map(_reference_tokenize, sentences)),
        )
        for sentences in map(_reference_split_sentences, bodies)
    ]
    assert_rows_equal(result, expected)
