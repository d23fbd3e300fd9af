"""Parquet directories bucketed by a key, so that joins on that key avoid shuffling them.

Spark only gets bucketing metadata from its catalog, so each call temporarily registers the
directory as an external table. Dropping that table leaves the data files intact.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from linernotes.folders import qualified_path

# The key column is stored under this name and renamed back on read. Spark 4.1 preserves bucketing
# through a union of such projections, but fails to join a union of unprojected bucketed scans.
_BUCKET_KEY = "bucket_key"

# This data is written once and retained, so favour compression ratio over write speed.
_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 9,
    "parquet.page.size": 8 * 1024 * 1024,
}


def write_buckets(
    rows: DataFrame,
    path: str,
    key: str,
    n_buckets: int,
    partition_by: str | None = None,
) -> None:
    """Write bucketed Parquet to a new directory.

    Input that is already partitioned to match the bucketing produces one file per bucket. With
    ``partition_by``, each value of that column gets its own subdirectory of bucket files.
    """
    location = qualified_path(rows.sparkSession, path)
    writer = rows.withColumnRenamed(key, _BUCKET_KEY).write.bucketBy(
        n_buckets, _BUCKET_KEY
    )
    with _temp_table_name(rows.sparkSession) as name:
        writer.saveAsTable(
            name,
            "parquet",
            partitionBy=partition_by,
            path=location,
            **_COMPRESSION_OPTIONS,
        )


def read_buckets(
    spark: SparkSession, path: str, schema: str, key: str, n_buckets: int
) -> DataFrame:
    """Read ``write_buckets`` output, or one partition of it. The key and bucket count must match."""
    location = qualified_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    fields = StructType.fromDDL(schema)
    stored_fields = [
        StructField(_BUCKET_KEY, field.dataType) if field.name == key else field
        for field in fields
    ]
    with _temp_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({StructType(stored_fields).toDDL()}) USING parquet "
            "OPTIONS (recursiveFileLookup true) "
            f"CLUSTERED BY ({_BUCKET_KEY}) INTO {n_buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(name).withColumnRenamed(_BUCKET_KEY, key)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"linernotes_buckets_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
