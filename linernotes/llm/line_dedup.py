"""Line-level deduplication of boilerplate shared by many documents, such as menus and licenses.

Only line hashes are shuffled, and the result is one run-length encoded bitmap of kept lines per
document. Everything runs in the JVM.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linernotes.llm.common.columns import text_or_empty, deterministic_uniform, hash128
from linernotes.scaling.materialize import checkpoint
from linernotes.scaling.skew import Lookup, repartition_if_small
from linernotes.settings import MIN_SHARD_ROWS

_ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

_LINE_KEY_COLUMNS = ["high", "low"]
_DOC_KEY_COLUMNS = ["doc_id", "text_hash"]

# Only keys above this fraction of all lines are salted, which bounds the skewed-key lookup table.
_MIN_SLICE_FRACTION = 0.00001
_SAMPLES_PER_SLICE = 16


def build_keep_bitmaps(
    docs: DataFrame,
    min_documents: int = 10,
    min_chars: int = 1,
    keep_first: bool = False,
) -> DataFrame:
    """Return ``(doc_id, text_hash, n_lines, keep_runs)``, the lines to keep per ``(doc_id, text)``.

    A line's key is the line with ASCII whitespace trimmed and A-Z lowercased. Lines are dropped if
    their key has at least ``min_chars`` characters and occurs in at least ``min_documents``
    documents. With ``keep_first``, the first occurrence by document and position is kept.
    ``keep_runs`` lists the runs of kept lines as zero-based ``(first, length)`` pairs.

    A null or empty text counts as one empty line, and texts are never truncated. Rows that share an
    id count as one document, but each distinct text gets its own bitmap. Rows with a null id and
    extra columns are ignored. Empty input yields no rows.
    """
    texts = repartition_if_small(
        docs.select("doc_id", "text").filter(F.col("doc_id").isNotNull())
    )
    hashed_docs = checkpoint(
        texts.select("doc_id", _text_hash(), _line_hashes(min_chars))
    )
    lines = (
        hashed_docs.select(
            *_DOC_KEY_COLUMNS, F.posexplode("hashes").alias("position", "hash")
        )
        .filter(F.col("hash").isNotNull())
        .select("hash.*", *_DOC_KEY_COLUMNS, "position")
    )
    is_exempt = F.col("is_first") if keep_first else F.lit(False)
    dropped_lines = _with_occurrence_stats(lines).filter(
        (F.col("n_documents") >= min_documents) & ~is_exempt
    )

    # Each dropped line ends a run; a sentinel position after the last line ends the final run.
    run_ends = dropped_lines.select(*_DOC_KEY_COLUMNS, "position").union(
        hashed_docs.select(*_DOC_KEY_COLUMNS, F.size("hashes"))
    )
    ends_by_doc = run_ends.groupBy(*_DOC_KEY_COLUMNS).agg(
        F.sort_array(F.collect_set("position")).alias("ends")
    )

    def build_run(end: Column, index: Column) -> Column:
        start = F.coalesce(F.get("ends", index - 1) + 1, F.lit(0))
        return F.struct(start.alias("first"), (end - start).alias("length"))

    runs = F.filter(F.transform("ends", build_run), lambda run: run["length"] > 0)
    return ends_by_doc.select(
        *_DOC_KEY_COLUMNS,
        F.element_at("ends", -1).alias("n_lines"),
        runs.alias("keep_runs")
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Remove dropped lines and return ``(doc, n_lines, n_dropped)``, with each row as a struct."""
    keyed_docs = docs.select(
        "doc_id",
        _text_hash(),
        F.struct("*").alias("doc"),
        _split_lines().alias("lines"),
    )
    runs = F.transform(
        "keep_runs", lambda run: F.slice("lines", run["first"] + 1, run["length"])
    )
    n_kept = F.aggregate("keep_runs", F.lit(0), lambda acc, run: acc + run["length"])
    # Clear the struct's text so that it goes through the join only once, as the lines array.
    keyed_docs = keyed_docs.withColumn("doc", F.col("doc").withField("text", F.lit("")))
    return keyed_docs.join(bitmaps, _DOC_KEY_COLUMNS).select(
        F.col("doc")
        .withField("text", F.array_join(F.flatten(runs), "\n"))
        .alias("doc"),
        F.col("n_lines").cast("bigint"),
        (F.col("n_lines") - n_kept).cast("bigint").alias("n_dropped"),
    )


def _split_lines() -> Column:
    return F.split(text_or_empty("text"), "\n")


def _text_hash() -> Column:
    return F.xxhash64("text").alias("text_hash")


def _line_hashes(min_chars: int) -> Column:
    """Return the hash of each line's key, or null for keys shorter than ``min_chars``."""

    def lowercase_ascii(line: Column) -> Column:
        # On ASCII-only lines, ``lower`` gives the same result as ``translate`` and is much faster.
        is_ascii = F.length(line) == F.octet_length(line)
        translated = F.translate(line, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
        return F.when(is_ascii, F.lower(line)).otherwise(translated)

    stripped = F.transform(
        _split_lines(), lambda line: F.trim(line, F.lit(_ASCII_WHITESPACE))
    )
    keys = F.transform(stripped, lowercase_ascii)
    hashes = F.transform(
        keys, lambda key: F.when(F.length(key) >= min_chars, hash128(key))
    )
    return hashes.alias("hashes")


def _with_occurrence_stats(lines: DataFrame) -> DataFrame:
    """Add each key's document count (``n_documents``) and a first-occurrence flag (``is_first``).

    A single range shuffle sorts the lines by key, document and position. Comparing each line with
    the previous one then identifies the first occurrence of a key, both overall and per document.
    """
    salted_lines = _find_skewed_keys(lines).join_onto(lines, _LINE_KEY_COLUMNS, "left")
    salted_lines = salted_lines.withColumn(
        "slice", F.zeroifnull(F.pmod(F.xxhash64("doc_id"), "n_slices"))
    )
    window = Window.partitionBy(*_LINE_KEY_COLUMNS, "slice").orderBy(
        *_DOC_KEY_COLUMNS, "position"
    )
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    doc_id = F.col("doc_id")
    previous_doc_id = F.col("previous_doc")
    n_documents = F.count_if(~previous_doc_id.eqNullSafe(doc_id)).over(unbounded_window)
    return (
        salted_lines.repartitionByRange(*_LINE_KEY_COLUMNS, "slice")
        .withColumn("previous_doc", F.lag(doc_id).over(window))
        .withColumn("n_documents", F.coalesce("documents_in_all_slices", n_documents))
        .withColumn(
            "is_first",
            previous_doc_id.isNull() & (doc_id == F.coalesce("first_doc", doc_id)),
        )
    )


def _find_skewed_keys(lines: DataFrame) -> Lookup:
    """Return the keys that are too frequent for one task, with exact totals over all lines.

    Skew is detected by sampling, which affects only the partitioning, never which lines are kept.
    """
    rows_per_slice = max(
        MIN_SHARD_ROWS.get(lines.sparkSession), lines.count() * _MIN_SLICE_FRACTION
    )
    sample_rate = min(_SAMPLES_PER_SLICE / rows_per_slice, 1.0)
    sampled_lines = lines.filter(
        deterministic_uniform("doc_id", "position") < sample_rate
    )
    slice_counts = sampled_lines.groupBy(_LINE_KEY_COLUMNS).agg(
        F.ceil(F.count("*") / sample_rate / rows_per_slice).alias("n_slices")
    )
    skewed_lines = Lookup.of(slice_counts.filter(F.col("n_slices") > 1)).join_onto(
        lines, _LINE_KEY_COLUMNS
    )
    totals = skewed_lines.groupBy(*_LINE_KEY_COLUMNS, "n_slices").agg(
        F.count_distinct("doc_id").alias("documents_in_all_slices"),
        F.min("doc_id").alias("first_doc"),
    )
    return Lookup.of(totals)
