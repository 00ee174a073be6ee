"""Remove long byte strings that an earlier document holds too.

The strings of each shard are kept in a logarithmic family of suffix arrays.
Every batch gets an array of its suffixes, ordered by the names of their first
``length`` bytes; arrays of like size are merged, so that a shard has only a few
however many batches arrive. Scanning a batch against them gives, for each of
its suffixes, the first document that holds the same string.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.anchors import Segments, byte_letters, covered, cut_repeats, names_of, runs
from tidemark.llm.common import read, without_repeated_rows


class SuffixLevels:
    """Suffix arrays whose sizes at least double from the newest to the oldest."""

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, names: np.ndarray, docs: np.ndarray) -> None:
        """Add a batch's suffixes: the names of their strings, and their documents."""
        level = self._sorted(names, docs)
        while self.levels and len(self.levels[-1][0]) < 2 * len(level[0]):
            older = self.levels.pop()
            # The stable sort merges two sorted runs in one pass.
            level = self._sorted(*(np.concatenate(pair) for pair in zip(older, level, strict=True)), kind="stable")
        self.levels.append(level)

    @staticmethod
    def _sorted(names: np.ndarray, docs: np.ndarray, kind: str | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Each string once, with its first document."""
        order = np.argsort(names, kind=kind)
        names, docs = names[order], docs[order]
        new = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]])) if len(names) else np.zeros(0, int)
        return names[new], np.minimum.reduceat(docs, new) if len(new) else docs

    def first_document(self, names: np.ndarray) -> np.ndarray:
        """The first document that holds each string, over all levels.

        The strings are sorted first, so that each level is scanned in order.
        """
        order = np.argsort(names)
        wanted, found = names[order], np.full(len(names), np.iinfo(np.int64).max)
        for known, docs in self.levels:
            if len(known):
                at = np.searchsorted(known, wanted).clip(max=len(known) - 1)
                found = np.where(known[at] == wanted, np.minimum(found, docs[at]), found)
        first = np.empty_like(found)
        first[order] = found
        return first


def _suffixes(part: Segments) -> tuple[np.ndarray, np.ndarray]:
    """Segment number and place in the segment of each suffix that starts a string."""
    count = part.count[: len(part.size)].astype(np.int64)
    segment = np.repeat(np.arange(len(count)), count)
    return segment, np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)


def remove_repeats(docs: DataFrame, length: int = 50, gram: int = 16) -> DataFrame:
    """Cut out every byte covered by a string of ``length`` bytes that an earlier document holds too.

    ``docs`` has ``doc_id`` (long, unique; the smaller id is the earlier document)
    and ``text``; a null text counts as empty, and texts shorter than ``length``
    stay whole. Strings are judged on the input. A row that is there twice returns
    once; a text without an id stays whole. Returns ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept``, the remaining bytes.
    """

    def scan(parts: list[Segments]) -> tuple[np.ndarray, ...]:
        levels, named = SuffixLevels(), []
        for part in parts:
            segment, within = _suffixes(part)
            at = (np.cumsum(part.size.astype(np.int64)) - part.size)[segment] + within
            named.append(names_of(byte_letters(part.text))(at, at + length))
            levels.add(named[-1], part.doc[segment])
        doc, start, end = [], [], []
        for part, names in zip(parts, named, strict=True):
            segment, within = _suffixes(part)
            low, high = runs(levels.first_document(names) < part.doc[segment], segment)
            place, settled = part.start[segment] + within, slice(len(part.size), None)
            doc += [part.doc[segment[low]], part.doc[settled]]
            start += [place[low], part.start[settled]]
            end += [place[high] + length, part.start[settled] + part.count[settled] + length - 1]
        return tuple(map(np.concatenate, (doc, start, end)))

    def cut(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[int, int, int, bytes]:
        gone = covered(start, end, len(data))
        edges = int(np.count_nonzero(np.diff(gone, prepend=False) & gone))
        return len(data), int(gone.sum()), edges, data[~gone].tobytes()

    columns = ("n_bytes", "n_removed", "n_spans")
    return cut_repeats(without_repeated_rows(docs), length, gram, False, False, scan, cut, columns)


def dedup_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of all documents without strings of 50 bytes seen in an earlier one."""
    return remove_repeats(read(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
