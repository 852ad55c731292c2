"""The work-folder rule: the cluster's checkpoint folder, or a private folder in local mode only."""

import pytest

from tickerflow.session import work_dir


class _Conf(dict):
    def get(self, key, default=None):
        return super().get(key, default)

    def set(self, key, value):
        self[key] = value


class _Context:
    def __init__(self, master, conf):
        self.master = master
        self._conf = conf
        self.checkpoint = None

    def getConf(self):
        return self._conf

    def getCheckpointDir(self):
        return self.checkpoint

    def setCheckpointDir(self, path):
        self.checkpoint = path


class _Session:
    def __init__(self, master, settings=None):
        self.conf = _Conf(settings or {})
        self.sparkContext = _Context(master, _Conf(settings or {}))


def test_uses_configured_folder():
    s = _Session("yarn", {"spark.checkpoint.dir": "hdfs://shared/ckpt/"})
    assert work_dir(s) == "hdfs://shared/ckpt"
    assert s.sparkContext.checkpoint == "hdfs://shared/ckpt/rdd-checkpoints"


def test_local_session_gets_one_private_folder():
    s = _Session("local[2]")
    first = work_dir(s)
    assert first and work_dir(s) == first


def test_cluster_session_without_folder_fails():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        work_dir(_Session("yarn"))
