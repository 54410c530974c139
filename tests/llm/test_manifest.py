"""Merkle proofs against a plain tree, on small rows made up for the tests."""

import hashlib

import pytest
from pyspark.sql import functions as F

from loanlens.llm import manifest


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def plain_tree(leaves):
    """The root, and for each leaf what stands before and after it on the way up."""
    paths, at, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for path, i in zip(paths, at):
            pair = level[i - i % 2:i - i % 2 + 2]
            path.append(("".join(pair[:i % 2]), "".join(pair[i % 2 + 1:])))
        level = [digest(*level[i:i + 2]) for i in range(0, len(level), 2)]
        at = [i // 2 for i in at]
    return level[0], paths


@pytest.mark.parametrize("levels", [1, 2, 10])
def test_proofs_match_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    monkeypatch.setattr(manifest, "BLOCK", 1 << levels)
    sizes = {None: 1, "": 2, "de": 5, "en": 37, "fr": 16, "z": 3, "é": 9}
    groups = {name: [(i * 7919 % 1009 * 100 + k, name, digest(str(i % 4))) for i in range(n)]
              for k, (name, n) in enumerate(sizes.items())}
    rows = spark.createDataFrame([r for g in groups.values() for r in g], "id long, lang string, leaf string")
    rows = rows.withColumn("proof", F.lit(0)).withColumn("load", F.lit("kept")).withColumn("position", F.lit(None))
    got = {r["id"]: r for r in manifest.add_proofs(rows, "leaf", "lang", "id").collect()}
    trees = [(sorted(g), *plain_tree([r[2] for r in sorted(g)])) for g in groups.values()]
    root, upper = plain_tree([subroot for _, subroot, _ in trees])
    for (members, subroot, paths), rest in zip(trees, upper):
        for (key, _, leaf), path in zip(members, paths):
            proof = got[key]["proof"]
            assert (proof["subroot"], proof["root"], [tuple(s) for s in proof["path"]]) == (subroot, root, path + rest)
            assert got[key]["leaf"] == leaf and got[key]["load"] == "kept"


def test_altered_rows_fail_and_equal_rows_pass(spark):
    rows = [(1, "a", "x"), (1, "a", "x"), (None, None, None), (3, "a", "😀" * 30_000), (4, "b", "")]
    table = spark.createDataFrame(rows, "id long, lang string, text string")
    leaf = manifest.row_digest([F.col("id"), F.col("text")])
    found = F.when(F.col("id") == 4, manifest.row_digest([F.col("id"), F.lit(None)])).otherwise(leaf)
    checked = manifest.checked_rows(table.withColumn("leaf", leaf).withColumn("found", found), "id", "lang").collect()
    assert {r["id"]: r["verified"] for r in checked} == {1: True, None: True, 3: True, 4: False} and len(checked) == 5
    assert {r["leaf"] for r in checked} == {digest("1:1", "1:x"), digest("--"), digest("1:3", "120000:" + "😀" * 30_000),
                                            digest("1:4", "0:")}


def test_empty_table(spark):
    none = spark.createDataFrame([], "id long, lang string, leaf string, found string")
    assert manifest.checked_rows(none, "id", "lang").collect() == []
