"""Appends to a versioned table write what they add and leave older versions as they were."""

import os

from terrabrick.sources import snapshots as snap


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def batch(spark, *values):
    return spark.createDataFrame(list(values), "k long, v string").coalesce(1)


def test_appends_store_only_new_rows(spark, scratch):
    first, second, third = [(1, "a"), (2, "b")], [(2, "x"), (3, "c")], [(9, "z")]
    assert snap.append_snapshot(batch(spark, *first), scratch, "t", key=["k"]) == 1
    assert snap.append_snapshot(batch(spark, *second), scratch, "t", key=["k"]) == 2
    assert snap.append_snapshot(batch(spark, *second), scratch, "t", key=["k"]) == 3
    assert snap.append_snapshot(batch(spark, *third), scratch, "t") == 4
    assert rows(spark.read.parquet(f"{scratch}/t/version=2-added")) == [(3, "c")]
    assert rows(snap.read_snapshot(spark, scratch, "t", 1)) == first
    assert rows(snap.read_snapshot(spark, scratch, "t", 2)) == rows(snap.read_snapshot(spark, scratch, "t", 3))
    assert rows(snap.read_snapshot(spark, scratch, "t")) == [(1, "a"), (2, "b"), (3, "c"), (9, "z")]
    snap.append_snapshot(batch(spark, (1, "later")), scratch, "t", key=["k"], order="v")
    assert rows(snap.read_snapshot(spark, scratch, "t"))[0] == (1, "later")
    assert rows(snap.read_snapshot(spark, scratch, "t", 4))[0] == (1, "a")


def test_an_unfinished_write_is_skipped(spark, scratch):
    snap.write_snapshot(batch(spark, (1, "a")), scratch, "t")
    os.makedirs(f"{scratch}/t/version=2-added")
    assert snap.append_snapshot(batch(spark, (2, "b")), scratch, "t") == 3
    assert snap.list_versions(spark, scratch, "t") == [1, 3]
    assert rows(snap.read_snapshot(spark, scratch, "t")) == [(1, "a"), (2, "b")]


def test_a_long_history_is_written_whole_again(spark, scratch, monkeypatch):
    monkeypatch.setattr(snap, "MAX_PARTS", 2)
    for i in range(4):
        snap.append_snapshot(batch(spark, (i, "r")), scratch, "t")
    assert sorted(os.listdir(f"{scratch}/t")) == ["version=1", "version=2-added", "version=3", "version=4-added"]
    assert [r[0] for r in rows(snap.read_snapshot(spark, scratch, "t"))] == [0, 1, 2, 3]
