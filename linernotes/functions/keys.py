"""Sentence keys (``<review id>,<1-based position>``) and hashing for deterministic sampling."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SENTENCE_KEY_PATTERN = r"^[^,]+,[0-9]{1,9}\z"


def sentence_key(review_id: Column, position: Column) -> Column:
    """Build a sentence key; null if the review id is null."""
    return F.concat(review_id, F.lit(","), position.cast("string"))


def key_prefix(key: Column) -> Column:
    """Return the text before the first comma, whether or not a valid position follows."""
    return F.substring_index(key, ",", 1)


def parse_sentence_key(key: Column) -> dict[str, Column]:
    """Parse a key into ``review_id`` and ``sentence_pos``; both are null if it is malformed."""
    is_well_formed = key.rlike(_SENTENCE_KEY_PATTERN)
    return {
        "review_id": F.when(is_well_formed, key_prefix(key)),
        "sentence_pos": F.when(
            is_well_formed, F.substring_index(key, ",", -1).try_cast("int")
        ),
    }


def uniform_hash(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic, uniformly distributed value between 0 and 1."""
    return F.xxhash64(*columns) / 2.0**64 + 0.5
