"""The shared work folder: taken from the session, or private to a local application."""

from __future__ import annotations

import os

import pytest

from cardiolake import session


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, values):
        self.master = master
        self.applicationId = f"app-{master}"
        self._conf = _Conf(values)
        self.checkpoint_dir = "set"

    def getConf(self):
        return self._conf

    def getCheckpointDir(self):
        return self.checkpoint_dir


class _Session:
    def __init__(self, master, values):
        self.conf = _Conf(values)
        self.sparkContext = _Context(master, values)


def test_setting_is_used_when_present():
    s = _Session("local[2]", {"spark.checkpoint.dir": "/shared/work"})
    assert session.work_root(s) == "/shared/work"
    assert session.fresh_dir(s, "job").startswith("/shared/work/job-")


def test_local_session_without_setting_gets_one_private_folder():
    s = _Session("local[2]", {})
    first = session.work_root(s)
    assert first == session.work_root(s) and "cardiolake-" in first


def test_cluster_session_without_setting_is_refused():
    with pytest.raises(RuntimeError):
        session.work_root(_Session("yarn", {}))


def test_package_is_shipped_when_the_work_folder_is_remote(spark, monkeypatch):

    sent = []
    before = spark.conf.get("spark.cardiolake.shipped", "false")
    monkeypatch.setattr(session, "work_root", lambda _: "hdfs://store/work")
    monkeypatch.setattr(type(spark.sparkContext), "addPyFile", lambda _, path: sent.append(path))
    try:
        spark.conf.set("spark.cardiolake.shipped", "false")
        session.ship_package(spark)
    finally:
        spark.conf.set("spark.cardiolake.shipped", before)
    assert len(sent) == 1 and os.path.getsize(sent[0]) > 1000
