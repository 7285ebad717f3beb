import pytest

from copresence import session
from copresence.operators import joins


def test_cluster_without_checkpoint_folder(spark, monkeypatch):
    monkeypatch.setattr(session, "is_local", lambda s: False)
    monkeypatch.setattr(joins, "is_local", lambda s: False)
    monkeypatch.setattr(session, "checkpoint_root", lambda s: None)
    monkeypatch.setattr(joins, "checkpoint_root", lambda s: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.work_folder(spark, "x")
    df = spark.range(3)
    kept = joins.materialise(df)
    assert kept.is_cached and kept.count() == 3
    kept.unpersist()


def test_work_folders_are_new_and_under_the_checkpoint_folder(spark):
    a, b = session.work_folder(spark, "x"), session.work_folder(spark, "x")
    root = session.checkpoint_root(spark)
    assert a != b and a.startswith(root.rstrip("/")) and b.startswith(root.rstrip("/"))


def test_broadcast_bound_setting(spark):
    spark.conf.set(session.BROADCAST_MAX_ROWS_CONF, "5")
    try:
        assert session.broadcast_max_rows(spark) == 5
    finally:
        spark.conf.unset(session.BROADCAST_MAX_ROWS_CONF)
    assert session.broadcast_max_rows(spark) == session.DEFAULT_BROADCAST_MAX_ROWS
