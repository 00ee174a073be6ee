"""Remove long word sequences that already stand earlier in the corpus.

Each shard indexes its segments as one word sequence in an FM-index: the
Burrows-Wheeler transform in a wavelet matrix of packed bits. The windows of the
same documents stream against it by backward search, all in step, each until its
match is unique or ``length`` words long. The interval of a full match holds all
its occurrences; all but the earliest are removed.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.anchors import (
    Segments,
    covered,
    cut_repeats,
    joined,
    names_of,
    runs,
    word_bounds,
    word_letters,
)
from tidemark.llm.common import read, without_repeated_rows

#: All bits below each place of a word.
_LOW = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class BitVector:
    """Packed bits that count the ones before any place."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(packed) // 8 + 1, np.uint64)
        self.words.view(np.uint8)[: len(packed)] = packed
        counts = np.bitwise_count(self.words).astype(np.int64)
        self.before = (np.cumsum(counts) - counts).astype(np.int32)

    def ones(self, place: np.ndarray) -> np.ndarray:
        block = place >> 6
        return self.before[block] + np.bitwise_count(self.words[block] & _LOW[place & 63])


class FMIndex:
    """Backward search over a sequence of symbols from 1; 0 separates its parts.

    Suffixes are sorted by their first ``depth`` symbols, so patterns may be as long as that.
    """

    def __init__(self, text: np.ndarray, depth: int):
        self.order, size = self._suffix_array(text, depth), int(text.max(initial=0)) + 1
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=size))])
        column = text[self.order - 1]
        self.levels, start = [], np.zeros(size, np.int64)
        symbols = np.arange(size)
        for bit in range(max(1, (size - 1).bit_length()) - 1, -1, -1):
            ones = (column >> bit & 1).astype(bool)
            level, zeros = BitVector(ones), int(len(ones) - ones.sum())
            self.levels.append((bit, level, zeros))
            column = np.concatenate([column[~ones], column[ones]])
            start = self._down(symbols, start, bit, level, zeros)
        self.start = start

    @staticmethod
    def _suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
        rank, done = text.astype(np.int64), 1
        while True:
            later = np.zeros_like(rank)
            later[:-done] = rank[done:] + 1
            pair = rank * (int(later.max(initial=0)) + 1) + later
            done *= 2
            order = np.argsort(pair)
            if done >= depth:
                return order
            ordered = pair[order]
            rank[order] = np.cumsum(np.diff(ordered, prepend=ordered[:1]) != 0)

    @staticmethod
    def _down(symbol: np.ndarray, place: np.ndarray, bit: int, level: BitVector, zeros: int) -> np.ndarray:
        ones = level.ones(place)
        return np.where(symbol >> bit & 1, zeros + ones, place - ones)

    def extend(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Interval ends after putting a symbol before each pattern."""
        down = place
        for bit, level, zeros in self.levels:
            down = self._down(symbol, down, bit, level, zeros)
        return self.first[symbol] + down - self.start[symbol]

    def intervals(self, text: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Patterns of ``length`` symbols before ``ends`` that occur twice: their numbers and intervals."""
        alive, low, high = np.arange(len(ends)), np.zeros(len(ends), np.int64), np.full(len(ends), len(text))
        for step in range(1, length + 1):
            symbol = text[ends[alive] - step]
            low, high = self.extend(symbol, low), self.extend(symbol, high)
            more = high - low > 1
            alive, low, high = alive[more], low[more], high[more]
        return alive, low, high


def _scan(parts: list[Segments], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, start and end of repeated word runs in one shard."""
    with_text = [slice(0, len(p.size)) for p in parts]
    doc, start, count = (
        np.concatenate([getattr(p, c)[s] for p, s in zip(parts, with_text, strict=True)]) for c in ("doc", "start", "count")
    )
    size = np.concatenate([p.size for p in parts]).astype(np.int64)
    data = np.concatenate([p.text for p in parts])
    if not len(size):
        return (size,) * 3
    offset = np.cumsum(size) - size
    # The earliest occurrence of a sequence comes first in the indexed text.
    order = np.lexsort((start, doc))
    doc, start, count, size, offset = doc[order], start[order], count[order].astype(np.int64), size[order], offset[order]
    data = np.insert(joined(data, offset, offset + size), np.cumsum(size), 32)
    left, right = word_bounds(data)
    letters, words = word_letters(data, left, right), count + length - 1
    symbols = np.insert(np.unique(letters, return_inverse=True)[1] + 1, np.cumsum(words), 0)
    segment = np.repeat(np.arange(len(count)), count)
    within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    at = (np.cumsum(words + 1) - words - 1)[segment] + within
    index = FMIndex(symbols, length)
    found, low, high = index.intervals(symbols, at + length, length)
    repeated = np.zeros(len(at), bool)
    if len(found):
        intervals, which = np.unique(low, return_inverse=True)
        stop = np.zeros(len(intervals), np.int64)
        stop[which] = high
        earliest = np.minimum.reduceat(np.append(index.order, 0), np.stack([intervals, stop], axis=1).ravel())[::2]
        repeated[found] = earliest[which] < at[found]
    first, last = runs(repeated, segment)
    place = start[segment] + within
    return doc[segment[first]], place[first], place[last] + length


def remove_repeats(docs: DataFrame, length: int = 20, gram: int = 5) -> DataFrame:
    """Cut out every word covered by a window of ``length`` words that already started earlier.

    Earlier means in a document with a smaller ``doc_id`` (long, unique), or
    before in the same one. Words are runs of anything but ASCII white space,
    unchanged. A null text has none; texts of fewer words stay whole. Windows
    are judged on the input. A row that is there twice counts and returns once;
    a text without an id stays whole. Returns ``doc_id``, ``n_words``, ``n_removed`` and
    ``kept``, the remaining words joined by one space.
    """

    def scan(parts: list[Segments]) -> tuple[np.ndarray, ...]:
        found = [_scan(parts, length)]
        for part in parts:
            settled = slice(len(part.size), None)
            found.append((part.doc[settled], part.start[settled], part.start[settled] + part.count[settled] + length - 1))
        return tuple(map(np.concatenate, zip(*found, strict=True)))

    def cut(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[int, int, bytes]:
        left, right = word_bounds(data)
        gone = covered(start, end, len(left))
        kept = joined(np.append(data, 32).astype(np.uint8), left[~gone], right[~gone] + 1)
        kept[np.cumsum((right - left + 1)[~gone]) - 1] = 32
        return len(left), int(gone.sum()), kept[:-1].tobytes()

    columns = ("n_words", "n_removed")
    return cut_repeats(without_repeated_rows(docs), length, gram, True, True, scan, cut, columns)


def dedup_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of all documents without windows of 20 words seen before."""
    return remove_repeats(read(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )
