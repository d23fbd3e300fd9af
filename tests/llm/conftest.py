"""Shared tokenizer fixtures for the corpus tests."""

import pytest

from linernotes.llm.common.tokens import SharedTokenizer, get_tokenizer_path
from linernotes.llm.plans import BYTE_TOKENIZER, WORD_TOKENIZER


@pytest.fixture(scope="session")
def byte_tokenizer(spark):
    return SharedTokenizer.load(spark, get_tokenizer_path(BYTE_TOKENIZER))


@pytest.fixture(scope="session")
def word_tokenizer(spark):
    return SharedTokenizer.load(spark, get_tokenizer_path(WORD_TOKENIZER))
