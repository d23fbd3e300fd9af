"""Tests for StoredTable and the shared checkpoint directory."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from linernotes import folders
from linernotes.sources.stored import StoredTable
from tests.support import SimulatedCrash, assert_rows_equal, create_df, stop_at_commit

SCHEMA = "name string, amount int"


def test_update_appends_and_replace_overwrites(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), SCHEMA)
    assert_rows_equal(table.read(), [])
    table.update(create_df(spark, [("a", 1)], SCHEMA))
    table.update(create_df(spark, [("a", 1)], SCHEMA))
    table.replace(create_df(spark, [("b", 2)], SCHEMA))
    assert_rows_equal(table.read(before=2), [("a", 1)] * 2)
    assert_rows_equal(table.read(), [("b", 2)])


def test_upsert_replaces_all_rows_with_matching_key(spark, tmp_path, either_scale):
    table = StoredTable(spark, str(tmp_path), SCHEMA, key=["name"])
    table.replace(
        create_df(spark, [("a", 1), ("a", 2), ("b", 3), ("b", 3), (None, 4)], SCHEMA)
    )
    table.update(create_df(spark, [("a", 5), ("c", 6)], SCHEMA))
    table.update(create_df(spark, [("c", 7), (None, 8)], SCHEMA))
    assert_rows_equal(table.read(), [("a", 5), ("b", 3), ("b", 3), ("c", 7), (None, 8)])


def test_update_skips_already_committed_version(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), SCHEMA)
    for amount in (1, 2):
        table.update(create_df(spark, [("a", amount)], SCHEMA), version=5)
    assert_rows_equal(table.read(), [("a", 1)])


def test_failed_write_is_not_visible_to_readers(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), SCHEMA)
    table.replace(create_df(spark, [("a", 1)], SCHEMA))
    with stop_at_commit(), pytest.raises(SimulatedCrash):
        table.replace(create_df(spark, [("lost", 2)], SCHEMA))
    assert_rows_equal(table.read(), [("a", 1)])
    table.update(create_df(spark, [("b", 3)], SCHEMA))
    assert_rows_equal(table.read(), [("a", 1), ("b", 3)])


def test_compaction_of_upserts_preserves_data(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), SCHEMA, key=["name"])
    for version in range(20):
        table.update(create_df(spark, [(str(version % 3), version)], SCHEMA))
    assert_rows_equal(table.read(), [("0", 18), ("1", 19), ("2", 17)])
    assert_rows_equal(table.read_delta(16), [("1", 16)])
    superseded = table.superseded_paths()
    assert len(superseded) == 17
    assert not any(
        path in file for path in superseded for file in table.read().inputFiles()
    )
    assert all(Path(path).exists() for path in superseded)


def test_scratch_paths_are_unique_and_under_shared_dir(spark):
    first, second = (folders.new_scratch_path(spark, "test") for _ in range(2))
    assert first != second
    assert first.startswith(folders.ensure_shared_dir(spark))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_dir(master):
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match=folders.CHECKPOINT_DIR):
        folders.ensure_shared_dir(session)
