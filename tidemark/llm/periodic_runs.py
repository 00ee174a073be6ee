"""Find stretches of text that repeat themselves over and over.

A run is a stretch of words in which every word equals the one ``period`` words
before, as long as neighbouring words allow. Texts stuck in a loop, copied menus and
padding are such runs; collapsing them keeps the first round of each.

Every completed block of 2^k words has a catcher. From the block's end on, it compares
the 2^k words before each appended word with its block, for distances from 2^k up to
2^(k+1), so a word meets one catcher for each k. A match starts a square: the same words
twice, that many words apart. A run of three rounds is longer than two blocks and its
period together, so some block inside it catches it. Squares of neighbouring blocks at
one distance merge into a run, whose ends are then found word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: Text characters searched together; a longer text is searched alone.
PIECE = 1 << 20
RUN = "array<struct<start:int,length:int,period:int>>"


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _stretch(words: np.ndarray, first: int, end: int, period: int, reach: int) -> tuple[int, int]:
    """Start and end of the stretch with ``period`` around the words from ``first`` to ``end``.

    It goes on for less than ``reach`` words on either side.
    """
    low, high = max(0, first - reach), min(len(words) - period, end + reach)
    differ = np.flatnonzero(words[low:high] != words[low + period : high + period]) + low
    nth = np.searchsorted(differ, first)
    start = int(differ[nth - 1]) + 1 if nth else low
    return start, (int(differ[nth]) if nth < len(differ) else high) + period


def find_runs(words: np.ndarray, least: int = 24, rounds: int = 3, longest: int | None = None) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run in an array of word numbers.

    A run has at least ``least`` words and ``rounds`` (three or more) times its
    period, and no neighbouring word continues it. ``longest`` bounds a run's length.

    >>> find_runs(np.array([7, 1, 2, 1, 2, 1, 2, 2]), least=6)
    [(1, 6, 2)]
    """
    found = []
    names = _mixed(words.astype(np.uint64) + np.uint64(1))
    covered = np.zeros(len(words), np.int64)  # the furthest end of runs that start up to here
    size, longest = 1, len(words) if longest is None else longest
    while rounds * size <= longest:
        square = np.flatnonzero(np.repeat(names[::size], size)[: max(0, len(names) - size)] == names[size:])
        block, period = square // size, square % size + size
        # Squares inside a run of a smaller period are further rounds of that run.
        new = covered[block * size] < square + 2 * size
        block, period = block[new], period[new]
        order = np.lexsort((block, period))
        block, period = block[order], period[order]
        if len(block):
            cut = np.flatnonzero((np.diff(block) != 1) | (np.diff(period) != 0)) + 1
            first, last = np.append(0, cut), np.append(cut, len(block)) - 1
            most = (block[last] - block[first] + 3) * size + period[first]
            long = most >= np.maximum(least, rounds * period[first])
            for i, j in zip(first[long].tolist(), last[long].tolist(), strict=True):
                distance = int(period[i])
                start, end = _stretch(words, int(block[i]) * size, int(block[j] + 1) * size, distance, size)
                if end - start >= max(least, rounds * distance):
                    found.append((start, end - start, distance))
                    covered[start] = max(covered[start], end)
            np.maximum.accumulate(covered, out=covered)
        if len(names) <= size:
            break
        names = _mixed(names[:-size] * _FACTOR + _mixed(names[size:] ^ _FACTOR))
        size *= 2
    return sorted(found, key=lambda run: (run[0], run[2]))


def runs_of(texts: list[str | None], least: int, rounds: int) -> Iterator[tuple[list[dict], str]]:
    """The runs of each text, and the text with every run cut to its first round."""
    split = [(text or "").encode().split() for text in texts]  # at ASCII white space
    table: dict[bytes, int] = {}
    ids = [[table.setdefault(word, len(table)) for word in words] for words in split]
    # Texts are searched in one row, each closed by a number of its own.
    row = np.concatenate([np.array([*part, len(table) + nth], np.int64) for nth, part in enumerate(ids)])
    starts = np.cumsum([0, *(len(part) + 1 for part in ids)])
    found: list[list[dict]] = [[] for _ in texts]
    for start, length, period in find_runs(row, least, rounds, max(map(len, ids))):
        nth = int(np.searchsorted(starts, start, "right")) - 1
        found[nth].append({"start": start - int(starts[nth]), "length": length, "period": period})
    for words, runs in zip(split, found, strict=True):
        kept = [True] * len(words) if runs else None
        for run in runs:
            first, end = run["start"] + run["period"], run["start"] + run["length"]
            kept[first:end] = [False] * (end - first)
        yield runs, b" ".join(compress(words, kept) if runs else words).decode()


def collapse_runs(docs: DataFrame, least: int = 24, rounds: int = 3) -> DataFrame:
    """Add to every row its ``runs`` and the ``collapsed`` text.

    Words are divided by ASCII white space and numbered from 0. ``runs`` are sorted by
    start, then period. ``collapsed`` has the words outside runs and each run's first
    round, joined by single spaces. Null and empty texts have no runs and an empty
    ``collapsed``. The ``text`` column is left out; existing columns of the two names are
    replaced. Each row is judged by itself, so repeated rows all stay.
    """
    others = [F.col(c) for c in docs.columns if c not in ("text", "runs", "collapsed")]
    docs = docs.select(*others, "text")
    added = [T.StructField("runs", T._parse_datatype_string(RUN)), T.StructField("collapsed", T.StringType())]
    schema = T.StructType([*docs.schema.fields[:-1], *added])
    kind = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32()), ("period", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.cumsum([len(text or "") for text in batch["text"].to_pylist()])
            cuts = np.flatnonzero(np.diff(sizes // PIECE)) + 1
            for low, high in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows], strict=True):
                part = batch.slice(low, high - low)
                if not part.num_rows:
                    continue
                runs, texts = zip(*runs_of(part["text"].to_pylist(), least, rounds), strict=True)
                columns = [*part.columns[:-1], pa.array(runs, kind), pa.array(texts, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.mapInArrow(run, schema)
