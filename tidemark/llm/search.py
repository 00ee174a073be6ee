"""Exact top-k inner-product search with MaxScore pruning.

A query is a sum of terms, one for each component. In a shard of vectors every
term has an upper bound, its weight times the component's largest or smallest
value there. Terms are split by these bounds: the essential ones are summed for
all vectors of the shard; the rest are probed in steps, and only for vectors
whose sum so far plus the bounds of the missing terms still reaches the k-th
best score. The best of all shards are merged. No true result can be lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import read, stored

#: Vectors in a shard and queries in a block; one task holds one of each.
SHARD, BLOCK = 8_192, 1_024
RESULT = "query_id long, vec_id long, score long"


def integer_vectors(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """``vec_id`` and the components as floor(scale * x).

    Null vectors and vectors with a null or non-finite component take no part.
    """
    x = F.col("embedding")
    whole = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.where(x.isNotNull() & whole).select(
        "vec_id", F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("long")).alias("vector")
    )


def _packed(rows: DataFrame, size: int, name: str) -> DataFrame:
    """Rows dealt into groups of about ``size``, each one row of parallel lists."""
    parts = max(1, -(-rows.count() // size))
    return (
        rows.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias(name))
        .agg(F.collect_list(F.struct("vec_id", "vector")).alias(f"{name}_rows"))
    )


def _matrix(rows: pa.Scalar, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of one packed row; shorter vectors are padded with zeros."""
    ids = rows.values.field("vec_id").to_numpy()
    vectors = rows.values.field("vector")
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(ids), max(width, lengths.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return ids, out


def max_score(query: np.ndarray, ids: np.ndarray, shard: np.ndarray, bounds: np.ndarray, k: int, own: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best of a shard for one query: places and scores, ties to the smaller id.

    ``bounds`` holds the smallest and the largest value of each component.
    """
    reach = np.maximum(query * bounds[0], query * bounds[1])  # a term's upper bound
    spread = reach - np.minimum(query * bounds[0], query * bounds[1])
    order = np.argsort(-spread, kind="stable")
    missing = np.append(np.cumsum(reach[order][::-1])[::-1], 0)  # bounds of the terms from here on
    alive = np.flatnonzero(ids != own)
    if len(alive) > 4 * k:
        trial = shard[alive[: 4 * k]] @ query
        floor = np.partition(trial, len(trial) - k)[len(trial) - k]  # k vectors reach it, so the k-th best does
    else:
        floor = np.iinfo(np.int64).min
    done, step = 0, max(1, len(order) // 2)  # the essential half, then the rest in quarters
    total = np.zeros(len(alive), np.int64)
    while done < len(order) and len(alive):
        terms = order[done : done + step]
        total += shard[np.ix_(alive, terms)] @ query[terms]
        done, step = done + len(terms), max(1, len(order) // 8)
        keep = total + missing[done] >= floor
        alive, total = alive[keep], total[keep]
    best = np.lexsort((ids[alive], -total))[:k]
    return alive[best], total[best]


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vectors of largest inner product for each query, its own id left out.

    Both tables hold ``vec_id`` and ``vector`` (longs). Query blocks meet every
    shard by an equi-join on the shard's number. Scores must fit in a long.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; a query
    without any other vector gets no row, an empty table an empty result.
    """
    vectors, queries = stored(vectors, "search-vectors"), stored(queries, "search-queries")
    shards, blocks = _packed(vectors, SHARD, "shard"), _packed(queries, BLOCK, "block")
    numbers = max(1, -(-vectors.count() // SHARD))
    met = blocks.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(numbers - 1))))
    # A block is there once for each shard by now, which size estimates miss: a broadcast would fill the driver.
    pairs = met.hint("merge").join(shards, "shard")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                _, wanted = _matrix(batch["block_rows"][row], 0)
                own = batch["block_rows"][row].values.field("vec_id").to_numpy()
                ids, shard = _matrix(batch["shard_rows"][row], wanted.shape[1])
                wanted = np.pad(wanted, ((0, 0), (0, shard.shape[1] - wanted.shape[1])))
                bounds, found = np.array([shard.min(axis=0), shard.max(axis=0)]), []
                for query_id, query in zip(own, wanted, strict=True):
                    at, scores = max_score(query, ids, shard, bounds, k, query_id)
                    found.append((np.full(len(at), query_id), ids[at], scores))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(c)) for c in zip(*found, strict=True)],
                    names=["query_id", "vec_id", "score"],
                )

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        pairs.repartition("shard", "block")
        .mapInArrow(run, RESULT)
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    vectors = integer_vectors(read(spark, folder, "embeddings"))
    return top_k(vectors.where(F.col("vec_id") % 100 == 0), vectors)
