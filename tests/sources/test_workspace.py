"""Tests for scratch space and session settings."""

from types import SimpleNamespace

import pytest

from motefield.session import HOT_GROUP_ROWS, get_hot_group_rows, temporary_settings
from motefield.workspace import CHECKPOINT_DIR_KEY, materialize_counted, get_shared_root


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    table, count = materialize_counted(spark.range(5), "numbers")
    assert count == table.count() == 5
    assert all(
        spark.conf.get(CHECKPOINT_DIR_KEY) in file for file in table.inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_root(cluster_session)


def test_temporary_settings_are_reverted_on_error(spark):
    original_value = get_hot_group_rows(spark)
    with pytest.raises(KeyError), temporary_settings(spark, {HOT_GROUP_ROWS: "7"}):
        raise KeyError(get_hot_group_rows(spark))
    assert get_hot_group_rows(spark) == original_value
