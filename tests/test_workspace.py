"""Tests for the storage location and cleanup of intermediate results."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from paysieve import workspace
from paysieve.errors import NoSharedFolderError
from paysieve.session import map_concurrently


def mock_session_without_shared_folder(master: str) -> Mock:
    session = Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_without_shared_folder_raises(master):
    with pytest.raises(NoSharedFolderError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(mock_session_without_shared_folder(master))


def test_local_session_falls_back_to_temp_folder(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = mock_session_without_shared_folder("local[2]")
    folder = workspace.get_shared_folder(session)
    assert Path(folder).parent == tmp_path
    session.sparkContext.setCheckpointDir.assert_called_once_with(folder)


def test_staging_uses_shared_folder_and_removes_only_its_own_files(spark):
    staged_df = workspace.stage(spark.range(3))
    with pytest.raises(ZeroDivisionError), workspace.Staging(spark) as staging:
        assert staging.table(spark.range(5)).count() == 5
        assert staging.path.startswith(spark.conf.get("spark.checkpoint.dir"))
        raise ZeroDivisionError
    assert not Path(staging.path).exists()
    assert staged_df.count() == 3


def test_release_staged_removes_only_staged_tables(spark):
    (file_uri,) = workspace.stage(spark.range(3, numPartitions=1)).inputFiles()
    output_dir = Path(workspace.resolve_output_folder(spark, None, "output"))
    output_dir.mkdir()
    assert Path(urlparse(file_uri).path).exists()

    workspace.release_staged()

    assert not Path(urlparse(file_uri).path).exists() and output_dir.exists()


def test_checkpoint_uses_directory_from_session_config(spark, tmp_path):
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    workspace.checkpoint(spark.range(3))
    active_dir = spark.sparkContext.getCheckpointDir()
    workspace.checkpoint(spark.range(3))

    assert not list(tmp_path.rglob("part-*"))
    assert (
        spark.conf.get("spark.checkpoint.dir")
        in active_dir
        == spark.sparkContext.getCheckpointDir()
    )


def test_map_concurrently_preserves_order_and_caller_job_group(spark):
    sc = spark.sparkContext
    job_group_key = "spark.jobGroup.id"
    sc.setLocalProperty(job_group_key, "nightly")
    try:
        results = map_concurrently(
            spark, lambda x: (x, sc.getLocalProperty(job_group_key)), "abc"
        )
    finally:
        sc.setLocalProperty(job_group_key, None)
    assert results == [("a", "nightly"), ("b", "nightly"), ("c", "nightly")]
