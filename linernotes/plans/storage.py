"""Plans that load, audit, export and update stored reviews and vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes.folders import new_scratch_path
from linernotes.functions.splitters import (
    STANDARD_SPLITTER,
    AbbreviationSplitter,
    Splitter,
)
from linernotes.jobs.loading import load_with_quarantine, publish_curated
from linernotes.jobs.refresh import ClassDistances, CuratedTable
from linernotes.jobs.review_store import ReviewStore
from linernotes.jobs.vector_store import VectorStore
from linernotes.operators import curation
from linernotes.operators.activity import Activity, ActivityThresholds
from linernotes.operators.audits import (
    STATUS_LOADED,
    audit_curated_lines,
    audit_quoting,
)
from linernotes.operators.encoders import SentenceEncoder
from linernotes.plans.inputs import ABBREVIATIONS, load_pretrained_encoder
from linernotes.schema import CLASS_KEYS
from linernotes.sources.curated_tsv import parse_curated_lines
from linernotes.sources.escaped_tsv import read_escaped_reviews, write_escaped_reviews
from linernotes.sources.lines import read_lines_with_headers, read_lines
from linernotes.sources.tables import read_reviews, read_table, table_path


def load_reviews_with_quarantine(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load the raw files and return each line's status: loaded, or its quarantine reason."""
    raw_path = table_path(data_dir, "review_lines")
    folder = folder or new_scratch_path(spark, "load")
    loaded, quarantined = load_with_quarantine(spark, raw_path, folder)
    id_columns = ("file_name", "line_no", "review_id")
    return quarantined.select(*id_columns, "status").union(
        loaded.select(*id_columns, F.lit(STATUS_LOADED))
    )


def audit_curated_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines per curated file that violate each assumption of the similarity stages."""
    lines = read_lines(spark, table_path(data_dir, "curated_lines"))
    return audit_curated_lines(parse_curated_lines(lines))


def audit_raw_quoting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw lines that would lose quotes or be misparsed if read with quoting enabled."""
    raw_path = table_path(data_dir, "review_lines")
    return audit_quoting(read_lines_with_headers(spark, raw_path, numbered=True))


def export_reviews_tsv(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export the reviews losslessly as escaped TSV and read them back."""
    folder = folder or new_scratch_path(spark, "export")
    write_escaped_reviews(read_reviews(spark, data_dir), folder)
    return read_escaped_reviews(spark, folder)


def curate_by_medians(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    splitter: Splitter = STANDARD_SPLITTER,
) -> DataFrame:
    """Curate and publish the reviews, using the table's median review counts as thresholds."""
    folder = folder or new_scratch_path(spark, "curated")
    published, _ = publish_curated(read_reviews(spark, data_dir), folder, splitter)
    return published


def merge_review_feed(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Merge the change feed's inserts, updates and deletes into a stored copy of the reviews."""
    store = _open_store(spark, data_dir, folder or new_scratch_path(spark, "merge"))
    store.merge_once(read_table(spark, data_dir, "review_feed"))
    return store.read()


def refresh_curated_reviews(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    splitter: Splitter = STANDARD_SPLITTER,
) -> DataFrame:
    """Refresh the stored curated table from the change feed and return added and removed rows."""
    folder = folder or new_scratch_path(spark, "refresh")
    store = _open_store(spark, data_dir, folder)
    version = store.merge_once(read_table(spark, data_dir, "review_feed"))
    path = f"{folder}/curated-{splitter.fingerprint}"
    curated_table = CuratedTable(store, path, ActivityThresholds(), splitter)
    curated_table.refresh(start=version - 1)
    return curated_table.changes(version)


def refresh_class_distances(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    splitter: Splitter = STANDARD_SPLITTER,
) -> DataFrame:
    """Return each class's size and average distance before and after an incremental refresh."""
    folder = folder or new_scratch_path(spark, "refresh")
    store = _open_store(spark, data_dir, folder)
    encoder = load_pretrained_encoder(spark, data_dir)
    version = store.merge_once(read_table(spark, data_dir, "review_feed"))
    path = f"{folder}/class-distances-{splitter.fingerprint}"
    distances = ClassDistances(store, path, encoder, splitter)
    distances.refresh(start=version - 1)
    before = distances.read(version - 1).toDF(*CLASS_KEYS, "n_before", "avg_before")
    after = distances.read(version).toDF(*CLASS_KEYS, "n_after", "avg_after")
    joined = before.join(after, list(CLASS_KEYS), "full").fillna(
        0, ["n_before", "n_after"]
    )
    return joined.select(*CLASS_KEYS, "n_before", "n_after", "avg_before", "avg_after")


def store_sentence_vectors(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    splitter: Splitter = STANDARD_SPLITTER,
    encoder: SentenceEncoder | None = None,
    activity: Activity | None = None,
) -> DataFrame:
    """Encode the curated reviews and store one vector per sentence key."""
    curated, _ = curation.curate_by_medians(
        read_reviews(spark, data_dir), splitter, activity
    )
    store = VectorStore(spark, folder or new_scratch_path(spark, "sentence-vectors"))
    store.add(curated, encoder or load_pretrained_encoder(spark, data_dir), splitter)
    return store.read()


def migrate_sentence_store(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    splitter: Splitter = AbbreviationSplitter(ABBREVIATIONS),
) -> DataFrame:
    """Migrate the stored sentence vectors to a new splitter and map old positions to new keys."""
    store = VectorStore(spark, folder or new_scratch_path(spark, "sentence-vectors"))
    reviews = read_reviews(spark, data_dir)
    encoder = load_pretrained_encoder(spark, data_dir)
    activity = Activity.of(reviews)
    if not store.is_migrated:
        store_sentence_vectors(
            spark, data_dir, store.path, store.splitter, encoder, activity
        )
    curated, _ = curation.curate_by_medians(reviews, splitter, activity)
    just_migrated = store.migrate(curated, encoder, splitter)
    return store.with_text(None if just_migrated else curated)


def _open_store(spark: SparkSession, data_dir: str, folder: str) -> ReviewStore:
    store = ReviewStore(spark, f"{folder}/reviews")
    store.initialize(read_reviews(spark, data_dir))
    return store
