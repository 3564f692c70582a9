"""Hash trees with proofs against a plain recursive tree. All rows are made up for the test."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from glowmart.llm import manifest

SCHEMA = "name string, part string, leaf string, root int, key string"


def _hash(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(nodes):
    """The root of ``nodes`` and the siblings of each, level by level."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    runs = [nodes[i : i + 16] for i in range(0, len(nodes), 16)]
    root, above = _tree([_hash(run) for run in runs])
    return root, [[run[:i] + run[i + 1 :], *above[r]] for r, run in enumerate(runs) for i in range(len(run))]


def _leaves(rng, sizes):
    rows = []
    for part, size in sizes.items():
        names = [None, *(f"{i:06d}" for i in range(size - 1))]
        rows += [(name, part, _hash([str(part), str(name)]), 0, "clash") for name in names]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("sizes", [
    {"only": 1}, {"a": 16}, {"a": 17}, {None: 3, "": 1, "b": 256, "é": 257, "Z": 300},
    {"large": 4_400, "small": 2}, {f"s{i}": 1 for i in range(280)},
])
def test_proofs_equal_a_plain_tree(spark, sizes):
    rows = _leaves(random.Random(2), sizes)
    got = manifest.with_proofs(spark.createDataFrame(rows, SCHEMA).repartition(5), "part", "name", "leaf")
    got = got.withColumn("folded", manifest.folded_root("leaf", "proof")).collect()
    parts = sorted(sizes, key=lambda p: (p is not None, (p or "").encode()))
    trees = {p: sorted((r for r in rows if r[1] == p), key=lambda r: (r[0] is not None, r[0] or "")) for p in parts}
    trees = {p: (members, *_tree([m[2] for m in members])) for p, members in trees.items()}
    root, above = _tree([trees[p][1] for p in parts])
    want = {}
    for p, rest in zip(parts, above):
        members, subroot, proofs = trees[p]
        want |= {m[2]: (subroot, [*proof, *rest]) for m, proof in zip(members, proofs)}
    assert len(got) == len(rows)
    for row in got:
        assert (row.root, row.folded, row.key) == (root, root, "clash")
        assert (row.subroot, [list(step.siblings) for step in row.proof]) == want[row.leaf]


def test_repeated_rows_and_no_rows(spark):
    rows = [("x", "p", "aa", 0, None)] * 20
    got = manifest.with_proofs(spark.createDataFrame(rows, SCHEMA), "part", "name", "leaf").collect()
    assert len(got) == 20 and {r.root for r in got} == {_tree(["aa"] * 20)[0]}
    assert manifest.with_proofs(spark.createDataFrame([], SCHEMA), "part", "name", "leaf").collect() == []


def test_record_digests_tell_values_apart(spark):
    rows = spark.createDataFrame([("ab", "c"), ("a", "bc"), (None, "-"), ("-", None), ("", None), ("é", "x")], "a string, b string")
    assert rows.select(manifest.record_digest("a", "b").alias("d")).distinct().count() == 6
    assert rows.where("a = 'é'").select(manifest.record_digest("a", F.lit(5))).first()[0] == _hash(["2:é1:5"])
