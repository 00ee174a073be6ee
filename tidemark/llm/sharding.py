"""Cut a corpus into shards of nearly equal bytes.

Documents with the same text form an atomic group and stay in one shard. The
groups are laid out in the order of a text hash and gathered into at most
``units`` ordered units. A unit larger than a fair share gets a shard to itself;
the others are cut into contiguous shards. The smallest shard capacity that lets
them fit into the shards left is found by binary search; each candidate is checked
by filling shards greedily. Within that capacity every cut is placed where the
shard comes closest to an equal share of what is left.

Only ``units`` sums reach the Spark driver, whatever the corpus holds.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import read, stored

UNITS = 1 << 16
LANES = 1 << 12


def cut_points(sizes: list[int], shards: int) -> list[int]:
    """The first unit of each shard after the first, minimising the largest shard.

    No shard stays empty unless there are fewer units than shards.

    >>> cut_points([3, 1, 1, 1, 3], 3)
    [1, 4]
    >>> cut_points([2, 2, 2, 2, 2], 4)
    [1, 2, 3]
    """
    if not sizes:
        return []
    ends = [0, *accumulate(sizes)]
    shards = min(shards, len(sizes))

    def starts(capacity: int) -> list[int]:
        """Where shards begin that are filled greedily from the last unit back."""
        found = [len(sizes)]
        while found[-1]:
            found.append(bisect_left(ends, ends[found[-1]] - capacity))
        return found

    low, high = max(max(sizes), -(-ends[-1] // shards)), ends[-1]
    while low < high:
        middle = (low + high) // 2
        if len(starts(middle)) <= shards + 1:
            high = middle
        else:
            low = middle + 1
    latest, cuts, at = starts(low), [], 0
    for left in range(shards - 1, 0, -1):
        # The units from the cut on must fit into the shards left, and give each of them one.
        first = max(at + 1, latest[left] if left < len(latest) else 0)
        last = min(bisect_right(ends, ends[at] + low) - 1, len(sizes) - left)
        share = ends[at] + (ends[-1] - ends[at]) / (left + 1)
        at = min(range(first, last + 1), key=lambda i: abs(ends[i] - share))
        cuts.append(at)
    return cuts


def large_units(sizes: list[int], shards: int) -> list[int]:
    """The units that exceed an equal share of what the larger ones leave, largest first.

    >>> large_units([1, 8, 1, 3, 1], 4)
    [1, 3]
    """
    found, rest = [], sum(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        if sizes[i] * (shards - len(found)) <= rest:
            break
        found.append(i)
        rest -= sizes[i]
    return found


def shard_by_bytes(docs: DataFrame, shards: int = 16, units: int = UNITS) -> DataFrame:
    """Assign every row of ``docs`` (``doc_id``, ``text``) a shard and a slot.

    Returns ``doc_id``, ``size`` (UTF-8 bytes plus one; a null text has none),
    ``text_crc32``, ``shard`` (from 0) and ``slot`` (gapless from 0 in each
    shard). A null text counts as an empty one. Repeated rows each get a slot.
    An empty table gives an empty result; other columns are ignored. A group
    larger than an equal share gets a shard to itself and its unit's rest; such
    shards come first, and the other documents fill the remaining ones evenly.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    slim = stored(
        docs.select(
            "doc_id",
            (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.pmod(F.xxhash64(text), F.lit(units)).cast("int").alias("unit"),
        ),
        "shard-sizes",
    )
    sums = slim.groupBy("unit").agg(F.sum("size").alias("size")).orderBy("unit").collect()
    large = [sums[i]["unit"] for i in large_units([r["size"] for r in sums], shards)]
    others = [r for r in sums if r["unit"] not in large]
    cuts = [others[i]["unit"] for i in cut_points([r["size"] for r in others], shards - len(large))]
    shard = sum((F.when(F.col("unit") >= c, 1).otherwise(0) for c in cuts), F.lit(len(large)))
    for nth, unit in enumerate(large):
        shard = F.when(F.col("unit") == unit, nth).otherwise(shard)
    shard = shard.cast("int")

    # Slots: rows of a shard are numbered lane by lane, so no task sorts a whole shard.
    placed = slim.withColumn("shard", shard).withColumn(
        "lane", F.pmod(F.xxhash64("doc_id"), F.lit(LANES)).cast("int")
    )
    by_shard = Window.partitionBy("shard").orderBy("lane")
    before = (
        placed.groupBy("shard", "lane")
        .agg(F.count("*").alias("rows"))
        .select("shard", "lane", (F.sum("rows").over(by_shard) - F.col("rows")).alias("before"))
    )
    within = Window.partitionBy("shard", "lane").orderBy("doc_id", "text_crc32")
    return (
        placed.withColumn("nth", F.row_number().over(within) - 1)
        .join(F.broadcast(before), ["shard", "lane"])  # at most shards * LANES rows
        .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("nth")).alias("slot"))
    )


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sixteen shards of nearly equal bytes."""
    return shard_by_bytes(read(spark, folder, "documents")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
