"""Tests for checkpoint directory and scratch path resolution."""

from unittest.mock import Mock

import pytest

from tickframe.runtime import scratch_path, get_checkpoint_dir


def session(master, configured_dir=None):
    """Return a mock SparkSession whose context has no checkpoint directory set yet."""
    spark = Mock()
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    spark.conf.get.return_value = configured_dir
    return spark


def test_scratch_path_uses_configured_checkpoint_dir():
    spark = session("yarn", "hdfs:///shared/")
    first_path = scratch_path(spark, "features")
    second_path = scratch_path(spark, "features")
    assert first_path != second_path and first_path.startswith(
        "hdfs:///shared/features-"
    )
    spark.sparkContext.setCheckpointDir.assert_called_with("hdfs:///shared/")


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_session_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session(master))


def test_local_session_falls_back_to_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert get_checkpoint_dir(session("local[4]")).startswith(str(tmp_path))
