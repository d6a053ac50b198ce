"""Tests for checkpoint and scratch directories, temporary Spark settings and concurrent actions."""

from unittest.mock import Mock

import pytest

from walletlens.session import (
    get_checkpoint_dir,
    default_settings,
    new_scratch_dir,
    run_concurrently,
)


def mock_cluster_session(checkpoint_dir):
    """Return a mock cluster session whose SparkContext has no checkpoint directory set yet."""
    session = Mock(
        **{
            "sparkContext.master": "yarn",
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.conf.get.return_value = checkpoint_dir
    return session


def test_cluster_uses_configured_checkpoint_dir_without_local_fallback():
    configured_session = mock_cluster_session("hdfs:///scratch")
    get_checkpoint_dir(configured_session)
    configured_session.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs:///scratch"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_cluster_session(None))


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    first_dir = new_scratch_dir(spark)
    second_dir = new_scratch_dir(spark)
    assert first_dir != second_dir and first_dir.startswith(get_checkpoint_dir(spark))


def test_default_settings_do_not_override_session_config_and_are_reverted_on_exit(
    spark,
):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    original_values = spark.conf.get(configured_key), spark.conf.get(unset_key)
    with default_settings(spark, {configured_key: "999", unset_key: "999"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            original_values[0],
            "999",
        )
    assert (
        spark.conf.get(configured_key),
        spark.conf.get(unset_key),
    ) == original_values


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(1).count, lambda: 1 / 0)
