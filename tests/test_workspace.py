"""Tests for checkpoint folder resolution and error handling in concurrent actions."""

import threading
from unittest.mock import Mock

import pytest

from lotledger import workspace
from tests.helpers import Stop, to_local_path


def make_mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_materialize_writes_to_checkpoint_folder(spark):
    (file,) = workspace.materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert to_local_path(file).is_relative_to(
        to_local_path(workspace.get_checkpoint_folder(spark))
    )


def test_cluster_requires_configured_checkpoint_folder():
    assert (
        workspace.get_checkpoint_folder(make_mock_session("yarn", "hdfs:/shared/"))
        == "hdfs:/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_folder(make_mock_session("yarn", None))


def test_local_mode_falls_back_to_local_checkpoint_folder():
    assert to_local_path(
        workspace.get_checkpoint_folder(make_mock_session("local[2]", None))
    ).is_dir()


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    failure_event, results = threading.Event(), []

    def fail():
        failure_event.set()
        raise Stop

    def count_after_failure():
        failure_event.wait()
        results.append(spark.range(3).count())

    with pytest.raises(Stop):
        workspace.run_concurrently(spark, fail, count_after_failure)
    assert results == [3]
