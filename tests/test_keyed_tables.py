"""Keyed tables: merges rewrite only their buckets, versions stay, and two writers lose nothing."""

import random

import pytest
from pyspark.sql import functions as F

from terrabrick.sources.keyed import KeyedTable
from terrabrick.sources.tables import _fields

SCHEMA = _fields("k BIGINT, part STRING, v DOUBLE, at BIGINT")


def latest(rows):
    return rows.groupBy("k", "part").agg(F.max_by(F.struct("v", "at"), F.struct("at", "v")).alias("r")).select(
        "k", "part", "r.*")


def table(spark, path, **options):
    return KeyedTable(spark, path, SCHEMA, ("k", "part"), latest, **{"buckets": 8, **options})


def rows(spark, found):
    return spark.createDataFrame(found, SCHEMA)


def test_merges_in_any_order_give_the_same_table(spark, scratch):
    r = random.Random(1)
    found = [(r.randrange(30), r.choice(["a", None]), float(r.randrange(9)), r.randrange(20)) for _ in range(300)]
    stored = table(spark, f"{scratch}/many")
    assert stored.read().count() == 0 and stored.upsert(rows(spark, [])) == 0
    for i in range(0, 300, 100):
        stored.upsert(rows(spark, found[i:i + 100]))
    want = sorted(map(tuple, latest(rows(spark, found)).collect()), key=str)
    assert sorted(map(tuple, stored.read().collect()), key=str) == want
    stored.upsert(rows(spark, found[:100]))
    assert sorted(map(tuple, stored.read().collect()), key=str) == want
    assert stored.versions() == [1, 2, 3, 4]
    assert stored.read(1).count() == latest(rows(spark, found[:100])).count()
    with pytest.raises(FileNotFoundError):
        stored.read(9)
    for k, part, v, at in want[:3] + want[-3:]:
        assert [tuple(x) for x in stored.read(where={"k": k, "part": part}).collect()] == [(k, part, v, at)]


def test_a_merge_keeps_the_folders_of_other_buckets(spark, scratch):
    stored = table(spark, scratch, bucket_by=("floor(k / 100)",))
    stored.upsert(rows(spark, [(k, "a", 1.0, 1) for k in range(0, 1000, 10)]))
    stored.upsert(rows(spark, [(k, "a", 2.0, 2) for k in range(300, 350)]))
    before, after = (stored._manifest(v)["folders"] for v in (1, 2))
    assert sum(after[b] != before[b] for b in before) == 1
    assert stored.read().where("v = 2").count() == 50 and stored.read().count() == 100 + 45


@pytest.mark.parametrize("other", [range(20, 40), range(0, 40), range(5, 6)])
def test_a_late_writer_keeps_what_was_committed_meanwhile(spark, scratch, other):
    class Slow(KeyedTable):
        """Another writer commits just before this one does, twice."""

        def _commit(self, version, manifest):
            if version < 4:
                table(spark, scratch).upsert(rows(spark, [(k, "other", float(version), version) for k in other]))
            return super()._commit(version, manifest)

    table(spark, scratch).upsert(rows(spark, [(k, "a", 0.0, 0) for k in range(20)]))
    slow = Slow(spark, scratch, SCHEMA, ("k", "part"), latest, 8)
    assert slow.upsert(rows(spark, [(k, "a", 9.0, 9) for k in range(10)])) == 4
    found = {(r.k, r.part): r.v for r in table(spark, scratch).read().collect()}
    assert found == {**{(k, "a"): 9.0 if k < 10 else 0.0 for k in range(20)}, **{(k, "other"): 3.0 for k in other}}
