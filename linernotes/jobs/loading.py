"""Load raw files into a validated, typed table and publish its curated subset."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes.functions.splitters import STANDARD_SPLITTER, Splitter
from linernotes.operators.activity import ActivityThresholds
from linernotes.operators.audits import STATUS_LOADED, with_line_status
from linernotes.operators.curation import curate_by_medians
from linernotes.schema import REVIEW_SCHEMA
from linernotes.sources.lines import read_lines_with_headers
from linernotes.sources.raw_tsv import parse_raw_lines
from linernotes.sources.stored import StoredTable
from linernotes.sources.tables import LINE_SCHEMA

logger = logging.getLogger(__name__)

_LOADED_SCHEMA = f"{REVIEW_SCHEMA}, file_name string, line_no bigint"
_QUARANTINE_SCHEMA = f"{LINE_SCHEMA}, review_id string, status string"


def load_with_quarantine(
    spark: SparkSession, input_path: str, folder: str, quoted: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Load one valid row per review id, and quarantine every other line with its rejection reason.

    Overwrites the ``loaded`` and ``quarantine`` tables under ``folder``, and returns them.
    """
    lines = read_lines_with_headers(spark, input_path, numbered=True)
    lines_with_status = with_line_status(parse_raw_lines(lines, quoted))
    loaded_table = StoredTable(spark, f"{folder}/loaded", _LOADED_SCHEMA)
    quarantine_table = StoredTable(spark, f"{folder}/quarantine", _QUARANTINE_SCHEMA)
    loaded_table.replace(lines_with_status.filter(F.col("status") == STATUS_LOADED))
    quarantine_table.replace(lines_with_status.filter(F.col("status") != STATUS_LOADED))
    return loaded_table.read(), quarantine_table.read()


def publish_curated(
    reviews: DataFrame, path: str, splitter: Splitter = STANDARD_SPLITTER
) -> tuple[DataFrame, ActivityThresholds]:
    """Curate reviews using median review counts as thresholds, and overwrite the table at ``path``.

    Returns the published table and the thresholds that were used.
    """
    curated, thresholds = curate_by_medians(reviews, splitter)
    table = StoredTable(reviews.sparkSession, path, REVIEW_SCHEMA)
    table.replace(curated)
    logger.info("Published %s with %s", path, thresholds)
    return table.read(), thresholds
