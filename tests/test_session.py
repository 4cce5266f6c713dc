"""Where jobs put their files: the shared checkpoint folder, or a local one
only for a local session without the setting."""

from __future__ import annotations

import pytest

from conflictlake.session import shared_root, work_dir


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" else default


class _Context:
    def __init__(self, master, folder=None):
        self.master, self.folder = master, folder

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = folder


class _Session:
    def __init__(self, setting, master, folder=None):
        self.conf, self.sparkContext = _Conf(setting), _Context(master, folder)


def test_the_setting_wins_and_reaches_the_context():
    s = _Session("hdfs://shared/ckpt/", "yarn")
    assert shared_root(s) == "hdfs://shared/ckpt"
    assert s.sparkContext.folder == "hdfs://shared/ckpt/"
    assert work_dir(s, "job").startswith("hdfs://shared/ckpt/conflictlake/job-")
    assert work_dir(s, "job") != work_dir(s, "job")


def test_a_cluster_without_the_setting_fails():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(_Session(None, "yarn"))


def test_a_local_session_without_the_setting_gets_its_own_folder():
    s = _Session(None, "local[2]")
    root = shared_root(s)
    assert root.startswith("/") and s.sparkContext.folder == root
