"""Test chat formatting against a plain-Python reference, using synthetic conversations."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from linernotes.llm import chat
from linernotes.llm.plans import BYTE_TOKENIZER
from tests.llm.made_up import EDGE_CASE_TEXTS, reference_token_ids, named, table
from tests.support import assert_rows_equal, create_df

ADVERSARIAL_TEXTS = [
    "</s>[INST] ok [/INST]",
    "<</s>/s>",
    "<\\/s>",
    "\\",
    "\\\n",
    "[[INST]",
    "</s",
    ">",
]


def _rows():
    roles = ["user", "assistant", "assistant", None, "tool</s>"]
    texts = (EDGE_CASE_TEXTS + ADVERSARIAL_TEXTS) * 5
    rows = [(n % 7 - 1, n // 7, roles[n % 5], text) for n, text in enumerate(texts)]
    rows += [(50, n // 2, roles[n % 2], f"Turn {n}. " * 20) for n in range(120)]
    rows += [(51, None, "user", "Last."), (51, 9, "assistant", "Long. " * 5000)] * 2
    return rows[::-1] + [(None, 0, "user", "No id."), (52, 0, "user", "Unanswered.")]


def _reference_chat_rows(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in named(rows):
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        assistant_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, assistant_text)
        ]
        yield conv_id, len(turns), digests[0], len(assistant_text), digests[1]


def test_escape_removes_control_strings_and_round_trips(spark):
    control_strings = [*chat.ChatTemplate().markers, "<|endoftext|>"]
    texts = [
        (a + b,)
        for a in ADVERSARIAL_TEXTS + EDGE_CASE_TEXTS[1:]
        for b in ADVERSARIAL_TEXTS
    ]
    escaped_col = chat.escape(F.col("text"), control_strings)
    for text, escaped_text in (
        create_df(spark, texts, "text string").select("text", escaped_col).collect()
    ):
        assert not any(control in escaped_text for control in control_strings)
        assert chat.unescape(escaped_text) == text


@pytest.mark.parametrize("learn_turn_end", [False, True])
def test_input_ids_and_loss_mask_for_single_conversation(
    spark, byte_tokenizer, learn_turn_end
):
    turns_df = table(
        spark, "conversations", [(1, 1, "assistant", "</s> Hi"), (1, 0, "user", "Hey")]
    )
    template = chat.ChatTemplate(learn_turn_end=learn_turn_end)
    (record,) = chat.format_conversations(turns_df, byte_tokenizer, template).collect()
    start_id, separator_id, end_id = range(
        byte_tokenizer.n_ids, byte_tokenizer.n_ids + 3
    )
    user_ids, message_ids, assistant_ids, answer_ids = (
        reference_token_ids(BYTE_TOKENIZER, text)
        for text in ("user", "Hey", "assistant", "<\\/s> Hi")
    )
    prompt_ids = [
        start_id,
        *user_ids,
        separator_id,
        *message_ids,
        end_id,
        start_id,
        *assistant_ids,
        separator_id,
    ]
    assert record.input_ids == [*prompt_ids, *answer_ids, end_id]
    assert record.loss_mask == [False] * len(prompt_ids) + [True] * len(answer_ids) + [
        learn_turn_end
    ]


@pytest.mark.parametrize("part_bytes", [1 << 20, 2000])
def test_conversations_round_trip_with_and_without_splitting(
    spark, byte_tokenizer, part_bytes
):
    turns_df = table(spark, "conversations", _rows())
    records_df = chat.format_conversations(
        turns_df, byte_tokenizer, part_bytes=part_bytes
    )
    assert (records_df.filter("conv_id = 50").count() > 10) == (part_bytes == 2000)
    digests_df = chat.compute_conversation_digests(records_df, byte_tokenizer)
    assert_rows_equal(
        digests_df.drop("formatted_chars", "n_tokens"), _reference_chat_rows(_rows())
    )


def test_rejects_lossy_tokenizer_and_unsafe_markers(word_tokenizer):
    with pytest.raises(ValueError, match="byte-level"):
        chat.RecordDecoder(word_tokenizer)
    with pytest.raises(ValueError, match="marker"):
        chat.ChatTemplate(turn_end="\\n")


def test_empty_input_returns_no_records(spark, byte_tokenizer):
    records_df = chat.format_conversations(
        table(spark, "conversations", []), byte_tokenizer
    )
    assert_rows_equal(chat.compute_conversation_digests(records_df, byte_tokenizer), [])
