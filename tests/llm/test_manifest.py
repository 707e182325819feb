"""The Merkle manifest against trees that are built level by level in plain lists."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from terrabrick.llm.manifest import addresses, build, prove_rows, row_hash


def h(*texts: str) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def tree(leaves):
    """The root, and for each leaf the hashes before and after it on every level."""
    sides, at, row = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(row) > 1:
        for i, k in enumerate(at):
            run = row[k - k % 16:k - k % 16 + 16]
            sides[i].append(("".join(run[:k % 16]), "".join(run[k % 16 + 1:])))
            at[i] = k // 16
        row = [h(*row[i:i + 16]) for i in range(0, len(row), 16)]
    return row[0], sides


def plain(rows):
    groups = {}
    for source, i, leaf, claim in rows:
        groups.setdefault(source, []).append((i is not None, i or 0, leaf, claim))
    sources = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [tree([r[2] for r in sorted(groups[s])]) for s in sources]
    root, tops = tree([t[0] for t in trees])
    made = []
    for source, (subroot, sides), top in zip(sources, trees, tops):
        for (known, i, leaf, claim), side in zip(sorted(groups[source]), sides):
            folded = claim
            for a, b in side + top:
                folded = h(a, folded, b)
            made.append((source, i if known else None, leaf, subroot, root,
                         h(*[x for pair in side + top for x in pair]), folded, folded == root))
    return made


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 1, "": 17, "é": 300, "z": 16},
                                   {"large": 5000, "even": 4096, **{f"s{i}": 1 for i in range(20)}}])
def test_equals_plain_trees(spark, sizes):
    r = random.Random(3)
    rows = []
    for source, n in sizes.items():
        for i in range(n):
            leaf = h(str(source), str(i))
            rows.append((source, i if i % 90 else None, leaf, leaf if r.random() < 0.8 else h("other")))
    rows += rows[:2]
    r.shuffle(rows)
    found = prove_rows(spark.createDataFrame([(*x, 1) for x in rows],
                                             "source string, id long, leaf string, claim string, place int"))
    key = lambda x: tuple(map(str, x))
    assert sorted(map(tuple, found.collect()), key=key) == sorted(plain(rows), key=key)


def test_no_rows(spark):
    assert prove_rows(spark.createDataFrame([], "source string, id long, leaf string, claim string")).count() == 0


def test_subtrees_lie_in_van_emde_boas_order():
    # Two levels over three: the root and its children, then each grandchild with its leaves.
    leaves, low, high, root = addresses(256 + 3, 4)
    assert root.tolist() == [0] and high.tolist() == [1, 2]
    assert low[:2].tolist() == [3, 3 + 17] and leaves[:17].tolist() == [*range(4, 20), 21]
    assert sorted([*leaves, *low, *high, *root]) == list(range(259 + 17 + 2 + 1))
    assert build([h("x")], 0) == h("x")


def test_row_hash(spark):
    df = spark.createDataFrame([(5, "é:", None), (None, "", "-")], "a long, b string, c string")
    assert [r[0] for r in df.select(row_hash([F.col(c) for c in "abc"])).collect()] == [
        h("1:5", "3:é:", "-"), h("-", "0:", "1:-")]
