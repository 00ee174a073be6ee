"""The dataset manifest against a plain tree built in memory."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tidemark.llm import merkle

COLUMNS = ["doc_id", "source", "text"]


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    values = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]]
    return sha(*values)


def tree_of(nodes):
    """The last digest over a list of nodes, and each node's path to it."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, at in zip(paths, places, strict=True):
            run = nodes[at - at % 16 : at - at % 16 + 16]
            path.append(("".join(run[: at % 16]), "".join(run[at % 16 + 1 :])))
        nodes = [sha(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
        places = [at // 16 for at in places]
    return nodes[0], paths


def plain(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    found = []
    for name in names:
        leaves = sorted((row[0] is not None, row[0] or 0, leaf_of(row)) for row in groups[name])
        found.append((leaves, *tree_of([leaf for *_, leaf in leaves])))
    root, over = tree_of([subroot for _, subroot, _ in found])
    return {
        (leaf, subroot, root, tuple(path + above))
        for (leaves, subroot, paths), above in zip(found, over, strict=True)
        for (*_, leaf), path in zip(leaves, paths, strict=True)
    }


def entries(found):
    return [(r["leaf"], r["subroot"], r["root"], tuple(map(tuple, r["path"]))) for r in found.collect()]


@pytest.mark.parametrize("sizes", [[1], [16, 1], [17, 256], [257, 2, 1], [5000, 3]])
def test_manifest_equals_a_plain_tree(spark, sizes):
    """Groups around the sizes at which a level or a block is full."""
    rows = [(n * 10_000 + i * 7, f"src{n}", f"Text {i}") for n, size in enumerate(sizes) for i in range(size)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(5)
    found = entries(merkle.manifest(docs, COLUMNS))
    assert len(found) == len(rows)
    assert set(found) == plain(rows)


def test_many_groups_and_odd_rows(spark):
    """More groups than fit under one parent, null keys, groups and texts, and a repeated row."""
    rows = [(i, f"host-{i % 300}", "ä" * (i % 5), "x") for i in range(700)]
    rows += [(None, None, None, "x"), (3, None, "", "x"), (9, "host-9", "twice", "x"), (9, "host-9", "twice", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, tree string")
    found = entries(merkle.manifest(docs, COLUMNS))
    assert len(found) == len(rows)
    assert set(found) == plain(rows)
    assert merkle.manifest(docs.limit(0), COLUMNS).count() == 0


def test_a_changed_row_leads_to_another_root(spark):
    docs = spark.range(40).select(F.col("id").alias("doc_id"), F.lit("a").alias("source"), F.lit("Same").alias("text"))
    now = F.when(F.col("doc_id") == 5, "same").otherwise(F.col("text"))
    docs = docs.withColumn("now", merkle.digest(F.col("doc_id"), F.col("source"), now))
    found = merkle.manifest(docs, COLUMNS, carried=["now"])
    wrong = found.where(merkle.folded(F.col("now"), F.col("path")) != F.col("root"))
    assert [r["doc_id"] for r in wrong.collect()] == [5]
