"""Merkle manifests against a plain version that keeps whole trees."""

import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from riskframe.llm import manifest

SCHEMA = "doc_id long, lang string, text string, Size int"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """The root, and each leaf's siblings from the bottom up."""
    sides, above = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, at in enumerate(above):
            first = at - at % 8
            sides[leaf].append(("".join(nodes[first:at]), "".join(nodes[at + 1:first + 8])))
        nodes = [digest(*nodes[k:k + 8]) for k in range(0, len(nodes), 8)]
        above = [at // 8 for at in above]
    return nodes[0], sides


def expected(rows):
    rows = sorted(rows, key=lambda r: (r[1] is not None, r[1] or "", r[0] is not None, r[0] or 0, r[2]))
    groups = [list(own) for _, own in groupby(rows, key=lambda r: r[1])]
    trees = [plain_tree([r[2] for r in own]) for own in groups]
    root, upper = plain_tree([top for top, _ in trees])
    found = []
    for own, (subroot, sides), higher in zip(groups, trees, upper):
        for row, way in zip(own, sides):
            way = way + higher
            folded = row[3] or row[2]
            for before, after in way:
                folded = digest(before, folded, after)
            found.append((row[0], row[2], subroot, root, digest(*[t for side in way for t in side]), folded, folded == root))
    return found


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 8, None: 1}, {"a": 513, "b": 9, "é": 2, None: 65, "": 64},
                                   {"big": 4_700, **{f"g{k}": 1 + k % 3 for k in range(600)}}])
def test_proofs_equal_a_plain_tree(spark, sizes):
    rows, k = [], 0
    for name, count in sizes.items():
        for _ in range(count):
            k += 1
            leaf = digest(str(k))
            rows.append((k * 7919 % 100_003 if k % 50 else None, name, leaf, digest("changed", leaf) if k % 4 == 0 else None))
    df = spark.createDataFrame(rows, "doc_id long, lang string, leaf string, received string")
    found = [tuple(row) for row in manifest.verify_rows(df).collect()]
    order = lambda row: (row[0] is not None, row[0] or 0, row[1])
    assert sorted(found, key=order) == sorted(expected(rows), key=order)


def test_digest_tells_null_from_empty_and_moved_values(spark):
    rows = spark.createDataFrame([(1, "a", "", 3), (1, "a", None, 3), (1, None, "a", 3), (1, "aé", "", 3)], SCHEMA)
    found = [row[0] for row in rows.select(manifest.row_digest(["doc_id", "lang", "text", "Size"])).collect()]
    assert found == [digest("1:1", "1:a", "0:", "1:3"), digest("1:1", "1:a", "-", "1:3"), digest("1:1", "-", "1:a", "1:3"),
                     digest("1:1", "3:aé", "0:", "1:3")]


def test_repeated_rows_and_long_texts(spark):
    rows = spark.createDataFrame([(5, "a", "same", 1)] * 20 + [(6, "a", "x" * 3_000_000, 1)], SCHEMA)
    leaves = rows.select("doc_id", "lang", manifest.row_digest(rows.columns).alias("leaf"), F.lit(None).cast("string").alias("received"))
    found = manifest.verify_rows(leaves).collect()
    assert len(found) == 21 and all(row["verified"] for row in found)
    assert len({row["proof_sha256"] for row in found if row["id"] == 5}) > 1


def test_empty_table(spark):
    rows = spark.createDataFrame([], "doc_id long, lang string, leaf string, received string")
    assert manifest.verify_rows(rows).count() == 0
