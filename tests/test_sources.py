"""Where jobs keep their files."""

from __future__ import annotations

from shoplake.sources import run_dir, shared_dir


def test_run_folders_live_under_the_shared_checkpoint_folder(spark):
    root = shared_dir(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    first, second = run_dir(spark, "job"), run_dir(spark, "job")
    assert first.startswith(root + "/") and second.startswith(root + "/")
    assert first != second


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def getCheckpointDir(self):
        return None


class _ClusterSession:
    """Stands in for a cluster session whose settings name no shared folder."""

    def __init__(self, values):
        self.conf = _Conf(values)
        self.sparkContext = _Context()


def test_cluster_session_without_shared_folder_is_refused():
    import pytest

    with pytest.raises(RuntimeError):
        shared_dir(_ClusterSession({"spark.master": "yarn"}))
    assert shared_dir(_ClusterSession({"spark.master": "yarn", "spark.checkpoint.dir": "hdfs:///shared/ckpt/"})) == (
        "hdfs:///shared/ckpt"
    )
