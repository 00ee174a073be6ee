"""A manifest that vouches for every row of a dataset by one digest.

Each row becomes a leaf digest. The leaves of a group, in key order, are hashed
sixteen at a time until one digest is left for the group; the groups' digests
are hashed likewise, up to one root. A row's path holds the digests beside it on
the way to the root. Whoever knows the root can check a single row with its path
alone, without the other rows.

The digests of an aligned block of 256 nodes are kept as one string of 64
characters a digest. Runs of 1,024 characters hash to the parents, and the pieces
to the left and right of a digest in its run are the next step of its path. Blocks
leave one digest each, which are blocked again, so a group of any size is spread
over all tasks and no task holds more than 256 nodes of it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import stored

WIDTH = 64  # characters of a digest
FAN = 16  # nodes under one parent
BLOCK = FAN * FAN  # nodes in one string
PATH = "array<struct<left:string,right:string>>"


def digest(*values: Column) -> Column:
    """SHA-256 over the values in order, each with its byte length; a null counts as ``-``."""
    parts = []
    for value in values:
        text = value.cast("string")
        sized = F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
        parts.append(F.coalesce(sized, F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf digest leads to along a path."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def numbered(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add to the rows of each ``tree`` their place ``at``, from 0, and the tree's ``size``.

    Rows are sorted over all tasks by tree and order; only counts of each task's
    rows are added up, so a tree that holds most rows needs no task of its own.
    """
    order = ["tree", *order]
    spread = nodes.repartitionByRange(*order).sortWithinPartitions(*order)
    # The upper bits name the task, the lower 33 count its rows.
    rows = stored(spread.withColumn("nth", F.monotonically_increasing_id()), "manifest-rows")
    rows = rows.withColumn("task", F.shiftright("nth", 33))
    tree = Window.partitionBy("tree")
    counts = rows.groupBy("tree", "task").agg(F.min("nth").alias("first"), F.count("*").alias("rows"))
    offsets = counts.select(
        "tree",
        "task",
        (F.sum("rows").over(tree.orderBy("task")) - F.col("rows") - F.col("first")).alias("offset"),
        F.sum("rows").over(tree).alias("size"),
    )
    return rows.join(offsets, ["tree", "task"]).withColumn("at", F.col("nth") + F.col("offset"))


def parents(level: Column) -> Column:
    """The digests above a string of digests, as a string."""
    step = FAN * WIDTH
    starts = F.sequence(F.lit(1), F.length(level), F.lit(step))
    return F.array_join(F.transform(starts, lambda at: F.sha2(F.substring(level, at, F.lit(step)), 256)), "")


def beside(level: Column, at: Column) -> Column:
    """The digests left and right of the one at ``at`` in its run."""
    nth = at % FAN
    return F.struct(
        F.substring(level, (at - nth) * WIDTH + 1, nth * WIDTH).alias("left"),
        F.substring(level, (at + 1) * WIDTH + 1, (FAN - 1 - nth) * WIDTH).alias("right"),
    )


def climb(nodes: DataFrame) -> list[DataFrame]:
    """Blocks of nodes, then blocks of their digests, until each tree fits into one block.

    ``nodes`` has ``tree``, ``at``, ``size``, ``digest`` and any ``item``.
    """
    found = []
    while True:
        blocks = (
            nodes.groupBy("tree", "size", F.floor(F.col("at") / BLOCK).alias("block"))
            .agg(F.sort_array(F.collect_list(F.struct("at", "digest", "item"))).alias("nodes"))
            .select("tree", "size", "block", F.col("nodes.item").alias("items"), F.array_join("nodes.digest", "").alias("level"))
            .withColumn("above", parents(F.col("level")))
        )
        top = F.when(F.col("size") == 1, F.col("level")).when(F.col("size") <= FAN, F.col("above"))
        found.append(stored(blocks.withColumn("digest", F.coalesce(top, parents(F.col("above")))), "manifest-blocks"))
        larger = found[-1].where(F.col("size") > BLOCK)
        if larger.isEmpty():
            return found
        nodes = larger.select(
            "tree",
            F.col("block").alias("at"),
            F.ceil(F.col("size") / BLOCK).alias("size"),
            "digest",
            F.col("block").alias("item"),
        )


def tops(levels: Sequence[DataFrame]) -> DataFrame:
    """The last digest of each tree."""
    found = [blocks.where(F.col("size") <= BLOCK).select("tree", "digest") for blocks in levels]
    top = found[0]
    for more in found[1:]:
        top = top.unionByName(more)
    return top


def descend(levels: Sequence[DataFrame], ends: DataFrame) -> DataFrame:
    """Every first node's ``item``, ``digest`` and ``path``, with the ``end`` of its tree.

    ``ends`` has one row for each ``tree``: its ``end``, and the ``path`` from its
    last digest on.
    """
    found = None
    for blocks in reversed(levels):
        over = blocks.where(F.col("size") <= BLOCK).select("tree", "block").join(ends, "tree")
        if found is not None:
            over = over.unionByName(found.select("tree", F.col("item").alias("block"), "end", "path"))

        def opened(item: Column, at: Column) -> Column:
            own = F.array(beside(F.col("level"), at), beside(F.col("above"), F.floor(at / FAN).cast("int")))
            steps = F.when(F.col("size") == 1, 0).when(F.col("size") <= FAN, 1).otherwise(2)
            return F.struct(
                item.alias("item"),
                F.substring(F.col("level"), at * WIDTH + 1, F.lit(WIDTH)).alias("digest"),
                F.concat(F.slice(own, 1, steps), F.col("path")).alias("path"),
            )

        found = blocks.join(over, ["tree", "block"]).select("tree", "end", F.inline(F.transform("items", opened)))
    return found


def manifest(
    docs: DataFrame,
    columns: Sequence[str],
    group: str = "source",
    key: str = "doc_id",
    carried: Sequence[str] = (),
) -> DataFrame:
    """The digests and the path of every row.

    Returns ``key``, the ``carried`` columns, ``leaf`` (over ``columns``),
    ``subroot`` (of the row's group), ``root`` and ``path``. Groups stand in the
    order of their UTF-8 bytes, a null group first. Rows of a group stand in key
    order, a null key first; rows with the same key in the order of their leaf.
    Other columns are ignored. An empty table gives an empty result.
    """
    name = F.col(group).cast("string")
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("="), name), F.lit("")).alias("tree"),
        F.col(key).alias("key"),
        digest(*[F.col(c) for c in columns]).alias("digest"),
        F.struct(key, *carried).alias("item"),
    )
    groups = climb(numbered(leaves, ["key", "digest"]))
    subroots = tops(groups).select(F.lit("").alias("tree"), "digest", F.col("tree").alias("item"))
    dataset = climb(numbered(subroots, ["item"]))
    root = tops(dataset).select("tree", F.col("digest").alias("end"), F.array().cast(PATH).alias("path"))
    ends = descend(dataset, root).select(
        F.col("item").alias("tree"), F.struct(F.col("digest").alias("subroot"), F.col("end").alias("root")).alias("end"), "path"
    )
    found = descend(groups, stored(ends, "manifest-groups"))
    return found.select("item.*", F.col("digest").alias("leaf"), "end.subroot", "end.root", "path")
