"""Schemas and readers for the Parquet tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from linernotes.schema import REVIEW_COLUMNS, REVIEW_SCHEMA

LINE_SCHEMA = "file_name string, line_no bigint, line_text string"

SCHEMAS = {
    "reviews": f"{REVIEW_SCHEMA}, review_date date",
    "review_lines": LINE_SCHEMA,
    "curated_lines": LINE_SCHEMA,
    "review_feed": (
        f"change_id bigint, change_type string, {REVIEW_SCHEMA}, "
        "changed_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "sentence_vectors": (
        "sentence_key string, product_id string, star_rating int, vector array<float>"
    ),
    "product_requests": "request_id bigint, product_id string, requested_at timestamp_ntz",
    "encoder_words": "word string, vector array<float>",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

# Expected vector length for each table.
SENTENCE_VECTOR_DIMENSIONS = 512
EMBEDDING_DIMENSIONS = 64
ENCODER_WORD_DIMENSIONS = 32


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its declared schema from ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the five review columns of the ``reviews`` table."""
    return read_table(spark, data_dir, "reviews").select(*REVIEW_COLUMNS)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read a table as a stream of its existing files, followed by any new ones."""
    # As a glob pattern, the path is accepted for both a directory and a single file.
    path_glob = table_path(data_dir, "{" + name + "}")
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path_glob)
