"""Find documents that hold copies of benchmark items, edited ones included.

Word n-grams of the items serve as seeds where they are rare: where chance,
going by how often their words occur in the corpus, would hardly produce them.
A leaked item stays findable however often it leaked, since word frequencies
hardly move. Documents that hold seeds are aligned with the item by
Smith-Waterman around the seeds, so that replaced, dropped and added words only
lower the score.

The benchmark travels to the documents in blocks of bounded size; a larger
benchmark takes more passes over the documents.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.common import read, restricted, stored

WORD = re.compile(r"\w+")
MATCH, MISMATCH, GAP = 2, -1, -1
#: Items in one block, and the longest item in words; longer items are cut into pieces.
BLOCK, PIECE = 5_000, 200


@dataclass
class Block:
    """Part of a benchmark, ready to be looked up in documents.

    ``seeds`` maps an n-gram to the pieces and places where it occurs.
    """

    words: dict[str, int]
    pieces: list[tuple[int, np.ndarray]]
    seeds: dict[tuple[int, ...], list[tuple[int, int]]]
    n: int


def smith_waterman(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """The best local alignment's score and its last word in ``text``.

    One row for each item word; gaps along the row come from a running maximum.
    """
    steps = np.arange(len(text) + 1)
    row, best, end = np.zeros(len(text) + 1, np.int64), 0, 0
    for word in item:
        moved = row + GAP
        moved[1:] = np.maximum(moved[1:], row[:-1] + np.where(text == word, MATCH, MISMATCH))
        row = np.maximum(np.maximum.accumulate(np.maximum(moved, 0) - GAP * steps) + GAP * steps, 0)
        if (top := int(row.argmax())) and row[top] > best:
            best, end = int(row[top]), top - 1
    return best, end


def find_leaks(text: str, block: Block) -> dict[int, tuple[float, int]]:
    """For each item with a seed in the text, its best score and the last aligned word.

    The score is the alignment's share of the highest possible one.
    """
    words = np.fromiter((block.words.get(w, -1) for w in WORD.findall(text.lower())), np.int64)
    n = block.n
    if len(words) < n:
        return {}
    known = np.flatnonzero(np.convolve(words >= 0, np.ones(n, int), "valid") == n)
    near: dict[int, set[int]] = defaultdict(set)  # piece -> where in the text it would start
    for at in known.tolist():
        for piece, place in block.seeds.get(tuple(words[at : at + n].tolist()), ()):
            near[piece].add(at - place)
    found: dict[int, tuple[float, int]] = {}
    for piece, starts in near.items():
        item_id, item = block.pieces[piece]
        slack, reached = len(item) // 4 + 2, -1
        for start in sorted(starts):
            if start <= reached:
                continue
            reached = start + slack
            low = max(0, start - slack)
            score, end = smith_waterman(item, words[low : reached + len(item) + slack])
            share = score / (MATCH * len(item))
            if share > found.get(item_id, (0.0, 0))[0]:
                found[item_id] = share, low + end
    return found


def word_counts(docs: DataFrame, words: set[str]) -> tuple[dict[str, int], int]:
    """How often each of ``words`` occurs in all texts, and the number of all words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in batch["text"].to_pylist():
                found = WORD.findall((text or "").lower())
                counts.update(filter(words.__contains__, found))
                counts[""] += len(found)
        yield pa.RecordBatch.from_pydict({"word": list(counts), "n": list(counts.values())})

    rows = docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = {r["word"]: r["n"] for r in rows.collect()}  # at most one row for each benchmark word
    return counts, max(1, counts.pop("", 0))


def build_block(items: list[tuple[int, str]], counts: dict[str, int], total: int, n: int, expected: float) -> Block:
    """Index items by their rare n-grams.

    An n-gram is rare if words drawn by their frequency would form it less than
    ``expected`` times per million places. An item without any keeps its rarest one.
    """
    block = Block({}, [], defaultdict(list), n)
    for item_id, text in items:
        words = WORD.findall((text or "").lower())
        for start in range(0, max(1, len(words)), PIECE):
            part = words[start : start + PIECE]
            if len(part) < n:
                continue
            ids = [block.words.setdefault(w, len(block.words)) for w in part]
            odds = np.log([(counts.get(w, 0) + 1) / total for w in part])
            chance = np.convolve(odds, np.ones(n), "valid")
            limit = max(np.log(expected / 1e6), chance.min())
            for place in np.flatnonzero(chance <= limit).tolist():
                block.seeds[tuple(ids[place : place + n])].append((len(block.pieces), place))
            block.pieces.append((item_id, np.array(ids)))
    block.seeds = dict(block.seeds)
    return block


def match(docs: DataFrame, benchmark: DataFrame, n: int = 3, expected: float = 0.5, least: float = 0.5) -> DataFrame:
    """Documents that hold a benchmark item, as a copy or an edited one.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``. Returns ``doc_id``, ``item_id``, ``score`` (share of the best
    possible alignment, at least ``least``) and ``last_word``. Null and empty
    texts match nothing; items of fewer than ``n`` words cannot be found. A
    repeated item counts once.
    """
    items = stored(benchmark.select("item_id", "text").distinct(), "benchmark-items")
    blocks = max(1, -(-items.count() // BLOCK))
    found = None
    for number in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == number).orderBy("item_id", "text").collect()
        words = {w for r in rows for w in WORD.findall((r["text"] or "").lower())}
        counts, total = word_counts(docs, words)
        block = build_block([tuple(r) for r in rows], counts, total, n, expected)
        part = _match_block(docs, block, least)
        found = part if found is None else found.union(part)
    return found


def _match_block(docs: DataFrame, block: Block, least: float) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(block)  # at most BLOCK items
    schema = T.StructType(
        [
            docs.schema["doc_id"],
            T.StructField("item_id", T.LongType()),
            T.StructField("score", T.DoubleType()),
            T.StructField("last_word", T.LongType()),
        ]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (doc_id, item_id, score, end)
                for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True)
                for item_id, (score, end) in find_leaks(text or "", shared.value).items()
                if score >= least
            ]
            if rows:
                kinds = [batch.schema.field("doc_id").type, pa.int64(), pa.float64(), pa.int64()]
                columns = [pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def match_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents that hold a benchmark item, with the item and the alignment's score."""
    return match(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, columns unchanged."""
    leaks = stored(match(docs, benchmark).select("doc_id").distinct(), "leaking-documents")
    return restricted(docs, leaks, keep=False)
