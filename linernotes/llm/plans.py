"""Plans that run the corpus operators with production settings on tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes.folders import new_scratch_path
from linernotes.llm import (
    chat,
    line_dedup,
    mixing,
    packing,
    quality,
    simhash,
    token_files,
    warc,
)
from linernotes.llm.common.tokens import SharedTokenizer, get_tokenizer_path
from linernotes.llm.graph_search import GraphIndex
from linernotes.llm.tables import read_table
from linernotes.llm.vector_dedup import find_near_duplicate_vectors

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbors, by inner product, of every 20th embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    return GraphIndex.build(vectors).search(
        vectors.filter(F.col("vec_id") % 20 == 0), k=20
    )


def archived_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write pages to WARC archives, read them back, and return each payload's size and digest."""
    folder = folder or new_scratch_path(spark, "warc")
    warc.write_warc(
        read_table(spark, data_dir, "pages"), folder, min_revisit_bytes=1000
    )
    payload_summary = F.struct(
        F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
    )
    records_df = warc.resolve_revisits(
        warc.read_warc(spark, folder).drop("url"), payload_summary
    )
    return records_df.select("page_id", "value.*", "record_type", "refers_to")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id among its near-duplicates."""
    groups_df = simhash.find_near_duplicates(
        read_table(spark, data_dir, "documents"), 4, max_distance=4
    )
    return groups_df.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in 10 or more documents; return line counts and a digest of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated_df = line_dedup.apply_bitmaps(
        docs, line_dedup.build_keep_bitmaps(docs, min_documents=10)
    )
    digest = F.sha2("doc.text", 256).alias("kept_sha256")
    return deduplicated_df.select("doc.doc_id", "n_lines", "n_dropped", digest)


def source_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in an interleaving that downweights the largest sources."""
    return tempered_schedule(read_table(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document pieces packed into 1,024-token windows that match the corpus mixture."""
    return packed_pieces(read_table(spark, data_dir, "documents")).drop("ids")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links at cosine similarity >= 0.9, its group and its keep flag."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.9
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's per-view and combined quality probabilities, and its keep flag."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    views = quality.build_document_views(docs, labels)
    return quality.co_train(views).score(views.drop("label"))


def stored_tokens(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write documents to seekable token files, read them back, and summarize each document."""
    folder = folder or new_scratch_path(spark, "tokens")
    tokenizer = SharedTokenizer.load(spark, get_tokenizer_path(WORD_TOKENIZER))
    token_files.write_tokens(
        read_table(spark, data_dir, "documents"), folder, tokenizer, end_id=1
    )
    tokens_df = token_files.read_tokens(spark, folder)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def tempered_schedule(docs: DataFrame) -> DataFrame:
    """Interleave sources, applying square-root weighting to those above the mean size."""
    return mixing.build_tempered_schedule(docs, exponent=0.5)


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack the documents and add a checksum of each piece's token ids."""
    tokenizer = SharedTokenizer.load(
        docs.sparkSession, get_tokenizer_path(BYTE_TOKENIZER)
    )
    pieces = packing.pack_documents(docs, tokenizer, end_id=0, window=1024)
    doc_columns = (
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
    )
    return pieces.select(*doc_columns, "sequence_id", "offset", "source", "ids")


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations and compute digests of their turns and training targets from the ids."""
    tokenizer = SharedTokenizer.load(
        turns.sparkSession, get_tokenizer_path(BYTE_TOKENIZER)
    )
    return chat.compute_conversation_digests(
        chat.format_conversations(turns, tokenizer), tokenizer
    )
