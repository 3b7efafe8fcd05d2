"""Tests for shared directory resolution and concurrent Spark actions."""

from unittest.mock import Mock

import pytest

from tallyglass import session


def make_mock_session(master: str, conf: dict) -> Mock:
    spark = Mock()
    spark.conf.get = conf.get
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_generate_output_path_returns_unique_paths_under_configured_checkpoint_dir():
    spark = make_mock_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    first = session.generate_output_path(spark, "job")
    second = session.generate_output_path(spark, "job")
    assert first.startswith("hdfs:///shared/job-")
    assert first != second
    spark.sparkContext.setCheckpointDir.assert_not_called()


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_dir(make_mock_session("yarn", {}))


def test_get_shared_dir_sets_default_checkpoint_dir_in_local_mode():
    spark = make_mock_session("local[2]", {})
    session.get_shared_dir(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once()


def test_run_concurrently_preserves_result_order_and_propagates_local_properties(spark):
    def action(num_rows: int) -> tuple:
        return spark.range(num_rows).count(), spark.sparkContext.getLocalProperty(
            "team"
        )

    spark.sparkContext.setLocalProperty("team", "a")
    try:
        assert session.run_concurrently(spark, action, [3, 1]) == [(3, "a"), (1, "a")]
    finally:
        spark.sparkContext.setLocalProperty("team", None)


def test_run_concurrently_propagates_action_exception(spark):
    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(spark, lambda divisor: 1 / divisor, [1, 0])
