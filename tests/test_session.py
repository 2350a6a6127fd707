"""Tests for scratch and checkpoint directories and for concurrent job submission."""

from pathlib import Path
from unittest import mock

import pytest

from ladderbook.session import run_concurrently, new_scratch_path, get_checkpoint_dir


def make_mock_session(master: str, checkpoint_dir: str | None = None) -> mock.Mock:
    session = mock.Mock()
    session.conf.get = {"spark.checkpoint.dir": checkpoint_dir}.get
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


def test_scratch_paths_are_unique_and_under_configured_checkpoint_dir():
    session = make_mock_session("yarn", "hdfs:///shared")
    paths = {new_scratch_path(session, "job") for _ in range(2)}
    assert len(paths) == 2 and all(path.startswith("hdfs:///shared/") for path in paths)
    session.sparkContext.setCheckpointDir.assert_called_with("hdfs:///shared")


def test_cluster_session_requires_configured_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_mock_session("yarn"))


def test_local_session_falls_back_to_temp_dir():
    session = make_mock_session("local[2]")
    checkpoint_dir = get_checkpoint_dir(session)
    assert Path(checkpoint_dir).is_dir()
    session.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)


def test_concurrent_jobs_inherit_job_group_and_all_finish_before_error_is_raised(spark):
    job_groups = []

    def run_job(item: int) -> None:
        job_groups.append(spark.sparkContext.getLocalProperty("spark.jobGroup.id"))
        if item == 0:
            raise ValueError("the first item")

    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        with pytest.raises(ValueError, match="the first item"):
            run_concurrently(spark, run_job, range(3))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert job_groups == ["nightly"] * 3
