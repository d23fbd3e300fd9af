"""Five-stage pipeline that turns raw documents into packed training windows.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` holds the corpus tables. All but the
last return documents. Each stage's output is written as Parquet and read back by the next, so
losing an executor recomputes at most part of one stage, and an interrupted run can be resumed.

Every stage processes texts without truncation, drops non-document columns, and returns an empty
DataFrame for empty input.
"""

import argparse
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes.folders import full_uri, new_scratch_path
from linernotes.llm import line_dedup, mixing, packing, plans, quality, simhash
from linernotes.llm.tables import read_table
from linernotes.session import build_session
from linernotes.sources.commits import commit, list_commits

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents accepted by a quality classifier co-trained on the ``labels`` table.

    Null and blank texts are dropped. Rows are classified independently, so duplicate rows are
    either all kept or all dropped.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    views = quality.build_document_views(docs, read_table(spark, sf_dir, "labels"))
    return quality.co_train(views).accepted(docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents, and recompute ``n_chars``.

    Every row with an id is kept. A text that is null or has all its lines removed becomes empty.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    cleaned = line_dedup.apply_bitmaps(
        docs, line_dedup.build_keep_bitmaps(docs, min_documents=10)
    )
    return cleaned.select("doc.*").withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of near-duplicates.

    Null and blank texts form one group. Duplicate rows are kept once, and rows with a null id are
    dropped.
    """
    groups = simhash.find_near_duplicates(docs, shingle_words=4, max_distance=4)
    return simhash.one_per_group(docs.select(DOCUMENT_COLUMNS), groups)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources using tempered weights, downsampling the largest.

    Sources at or below the mean size are kept in full, and null counts as a separate source.
    Duplicate rows are kept or dropped together, and rows with a null id are dropped. Texts are not
    modified.
    """
    return mixing.apply_schedule(
        docs.select(DOCUMENT_COLUMNS), plans.tempered_schedule(docs)
    )


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into pieces and pack them into windows that each match the source mix.

    Mixing and packing shuffle with the same seed, so the order within each source is preserved.
    Null texts are packed as empty, duplicate rows are each packed, and rows with a null id are
    dropped.
    """
    return plans.packed_pieces(docs)


STAGES = [
    ("quality", filter_quality),
    ("line_dedup", drop_shared_lines),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed pieces.

    Each stage commits its output to ``folder``, by default a new one in ``spark.checkpoint.dir``.
    If the folder already has commits, the run resumes after the last one and ignores uncommitted
    output. Resuming assumes the corpus is unchanged, and raises ``FileExistsError`` if the folder
    belongs to a different corpus.
    """
    folder = folder or new_scratch_path(spark, "corpus")
    corpus_id = hashlib.sha256(full_uri(spark, sf_dir).encode()).hexdigest()[:16]
    stage_commits = {entry.kind: entry for entry in list_commits(spark, folder)}
    if any(entry.label != corpus_id for entry in stage_commits.values()):
        raise FileExistsError(f"{folder} holds the stages of another corpus.")
    docs = read_table(spark, sf_dir, "documents")
    for stage_index, (name, stage) in enumerate(STAGES):
        if name not in stage_commits:
            write_fn = stage(spark, docs, sf_dir).write.parquet
            stage_commits[name] = commit(
                spark, folder, stage_index, name, write_fn, corpus_id
            )
        docs = spark.read.parquet(stage_commits[name].path)
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run or resume the pipeline under ``spark-submit``, and write the training windows."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training windows."
    )
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the windows")
    parser.add_argument(
        "--work-folder", help="where stages commit; name it again to resume"
    )
    args = parser.parse_args(argv)
    pieces = run(build_session("corpus-pipeline"), args.corpus, args.work_folder)
    packing.build_sequences(pieces, pad_id=0).write.parquet(args.output)


if __name__ == "__main__":
    main()
