"""Test helpers for comparing results with expected rows and DuckDB reference queries."""

import itertools
import math
from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linernotes import folders
from linernotes.plans import inputs_sql
from linernotes.settings import BLOCK_VECTORS, BROADCAST_BYTES, MIN_SHARD_ROWS

# Lower the size thresholds so that tiny inputs exercise the large-scale code paths.
LARGE_SCALE_CONFIG = {
    BROADCAST_BYTES.key: "0",
    MIN_SHARD_ROWS.key: "3",
    BLOCK_VECTORS.key: "24",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}


@contextmanager
def configured(spark, settings):
    """Temporarily override Spark session configuration."""
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class SimulatedCrash(Exception):
    """Raised to simulate the job being killed."""


@contextmanager
def stop_at_commit(folder="", nth=1):
    """Simulate a crash at the nth commit to ``folder``, after the write but before the marker."""
    create_file = folders.create_file
    attempts = itertools.count(1)

    def create_or_crash(spark, path):
        if folder in path and next(attempts) == nth:
            raise SimulatedCrash
        create_file(spark, path)

    with patch.object(folders, "create_file", create_or_crash):
        yield


def create_df(spark, rows, schema):
    """Create a DataFrame from tuples via Arrow, so that reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_sql(data_dir, query):
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def to_tuples(table):
    """Convert an Arrow table to a list of row tuples."""
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows_equal(df, expected):
    """Assert that the DataFrame has exactly these rows, ignoring order and float rounding."""
    actual = sorted(to_tuples(df.toArrow()), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert _is_close(got, wanted), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def assert_matches_sql(df, data_dir, query):
    """Assert that the DataFrame has the same columns, types and rows as a DuckDB query."""
    expected = run_sql(data_dir, query)
    assert df.columns == expected.column_names
    assert to_arrow_schema(df.schema.toNullable()).types == expected.schema.types
    assert_rows_equal(df, to_tuples(expected))


def _is_vector(value):
    return isinstance(value, list) and bool(value) and isinstance(value[0], float)


def _sort_key(row):
    """Sort by exact values before rounded floats, so floating-point noise cannot reorder rows."""
    exact, rounded = [], []
    for value in row:
        if isinstance(value, float) or _is_vector(value):
            rounded.append((np.round(value, 5) + 0.0).tobytes())
        else:
            exact.append(value)
    return repr(exact), rounded


def _is_close(got, wanted):
    if got == wanted:
        return True
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    both_floats = isinstance(got, float) and isinstance(wanted, float)
    return both_floats and math.isclose(got, wanted, rel_tol=1e-12, abs_tol=2e-9)


def load_unit_vectors(data_dir):
    """Load the valid vectors, L2-normalized, grouped by (product, sentiment) and sorted by key."""
    query = f"""
        SELECT DISTINCT product_id, {inputs_sql.SENTIMENT}, sentence_key, unit
        FROM {inputs_sql.with_unit_vector("sentence_vectors", 512)}
        WHERE unit IS NOT NULL ORDER BY sentence_key"""
    groups = {}
    for product_id, sentiment, key, unit_vector in to_tuples(run_sql(data_dir, query)):
        groups.setdefault((product_id, sentiment), {})[key] = np.array(unit_vector)
    return groups


def physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def measured(spark):
    """Yield a Counter that is filled on exit with the block's records read and bytes shuffled."""
    sc = spark.sparkContext._jsc.sc()
    metrics = Counter()
    first_stage_id = sc.dagScheduler().nextStageId()
    yield metrics
    sc.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, sc.dagScheduler().nextStageId()):
        # In long sessions Spark evicts stages from the status store, skipped stages first.
        if spark.sparkContext.statusTracker().getStageInfo(stage_id) is None:
            continue
        stage = sc.statusStore().lastStageAttempt(stage_id)
        metrics.update(
            records_read=stage.inputRecords(), bytes_shuffled=stage.shuffleWriteBytes()
        )
