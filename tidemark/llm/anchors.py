"""Bring equal windows of text together without sending every window.

A window is a run of a fixed number of letters, which may be bytes or words.
Its anchor is the gram inside it with the smallest hash, so equal windows have
equal anchors wherever they stand. Neighbouring windows mostly share their
anchor; such a run travels as one segment, to the shard that its anchor names.
Every window is in exactly one segment, and all its copies are in one shard.

Texts are dealt to parts by document. Each part first sends short tags of its
anchors and learns which of them stand in other parts too; only segments with
such an anchor, or one that the part itself holds twice, travel with their text.
Segments that repeat inside one part are settled on the spot, and only their
place travels, so a passage that a third of all documents share costs a shard
one text per part.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTES = np.random.default_rng(2024).integers(0, 1 << 64, 256, np.uint64)  # a fixed random name for each byte
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: Text bytes handled at once, held by one part, and meant for one shard.
BATCH, PART, SHARD = 1 << 20, 16 << 20, 8 << 20
#: Windows of a segment at most; only runs of a short pattern reach it.
LONGEST = 1 << 16

Names = Callable[[np.ndarray, np.ndarray], np.ndarray]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit names."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _powers_upto(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the factor and of its inverse, kept by each worker."""
    global _powers
    if len(_powers[0]) <= size:
        both = np.full((2, 2 * size + 1), [[_FACTOR], [_INVERSE]])
        both[:, 0] = 1
        _powers = tuple(np.cumprod(both, axis=1, dtype=np.uint64))
    return _powers[0][: size + 1], _powers[1][: size + 1]


def _sums(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    power, inverse = _powers_upto(len(letters))
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(letters * power[:-1], dtype=np.uint64)]), inverse


def names_of(letters: np.ndarray) -> Names:
    """A function that names any runs of letters, given as starts and ends: equal runs, equal names."""
    sums, inverse = _sums(letters)
    return lambda start, end: mixed((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64))


def _grams(letters: np.ndarray, size: int) -> np.ndarray:
    """Names of all runs of ``size`` letters."""
    sums, inverse = _sums(letters)
    return mixed((sums[size:] - sums[:-size]) * inverse[:-size] + np.uint64(size))


def byte_letters(data: np.ndarray) -> np.ndarray:
    return _BYTES[data]


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of bytes other than white space."""
    inside = np.concatenate([[False], ~_SPACE[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def word_letters(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, piece: int = 1 << 16) -> np.ndarray:
    """Names of the words, ``piece`` at a time: naming takes several times the memory of the bytes it covers."""
    names = np.empty(len(starts), np.uint64)
    for low in range(0, len(starts), piece):
        left, right = starts[low : low + piece], ends[low : low + piece]
        name = names_of(byte_letters(data[left[0] : right[-1]]))
        names[low : low + piece] = name(left - left[0], right - left[0])
    return names


def segments(letters: np.ndarray, ends: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First window, last window and anchor name of each segment, and whether it holds its anchor at several places.

    ``ends`` holds, for each letter, where its document ends. In a run of a short
    pattern the anchors of neighbours differ in place but not in name; they share
    segments too.
    """
    if len(letters) < window:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64), np.zeros(0, bool))
    grams = _grams(letters, gram)
    least = (grams >> np.uint64(32) << np.uint64(32)) | np.arange(len(grams), dtype=np.uint64)  # ties: the leftmost
    width, done = window - gram + 1, 1
    while 2 * done <= width:
        least = np.minimum(least[:-done], least[done:])
        done *= 2
    if rest := width - done:
        least = np.minimum(least[:-rest], least[rest:])
    whole = np.flatnonzero(np.arange(len(least)) + window <= ends[: len(least)])
    anchor = (least[whole] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    if not len(whole):
        return whole, whole, np.zeros(0, np.uint64), np.zeros(0, bool)
    name = grams[anchor]
    new = np.concatenate([[True], (name[1:] != name[:-1]) | (np.diff(whole) != 1)])
    since = np.arange(len(new)) - np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    new = np.flatnonzero(since % LONGEST == 0)
    last = np.append(new[1:], len(whole)) - 1
    return whole[new], whole[last], name[new], anchor[new] != anchor[last]


def joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The runs of ``data`` from ``starts`` to ``ends``, one after another."""
    sizes = ends - starts
    offsets = np.cumsum(sizes) - sizes
    return data[np.repeat(starts - offsets, sizes) + np.arange(sizes.sum())]


def packed(*columns: np.ndarray) -> bytes:
    """Compressed columns, each after its length."""
    parts = []
    for column in columns:
        # Bytes of equal weight side by side compress better.
        raw = column.view(np.uint8).reshape(len(column), -1).T.tobytes() if len(column) else b""
        squeezed = pa.compress(raw, codec="zstd", asbytes=True)
        parts += [np.array([len(raw), len(squeezed)], np.int64).tobytes(), squeezed]
    return b"".join(parts)


def unpacked(data: bytes, *kinds: type) -> list[np.ndarray]:
    columns, at = [], 0
    for kind in kinds:
        size, squeezed = np.frombuffer(data, np.int64, 2, at)
        raw = pa.decompress(data[at + 16 : at + 16 + squeezed], int(size), codec="zstd", asbytes=True) if size else b""
        width = np.dtype(kind).itemsize
        columns.append(np.frombuffer(np.frombuffer(raw, np.uint8).reshape(width, -1).T.tobytes(), kind))
        at += 16 + int(squeezed)
    return columns


@dataclass
class Segments:
    """A shard's share of one part: places of its segments, and texts of the unsettled ones.

    ``doc``, ``start`` and ``count`` say where a segment's windows start; the
    first ``len(size)`` segments have a text of ``size`` bytes.
    """

    KINDS = (np.int64, np.int64, np.int32, np.int32, np.uint8)

    doc: np.ndarray
    start: np.ndarray
    count: np.ndarray
    size: np.ndarray
    text: np.ndarray

    def packed(self) -> bytes:
        return packed(*(c.astype(kind) for c, kind in zip(vars(self).values(), self.KINDS, strict=True)))

    @classmethod
    def unpacked(cls, data: bytes) -> Segments:
        return cls(*unpacked(data, *cls.KINDS))


@dataclass
class Located:
    """All segments of some texts, in order of document and place.

    ``several`` tells which hold their anchor at several places, ``name`` tells their
    whole texts apart, which lie in ``data`` from ``left`` to ``right``.
    """

    anchor: np.ndarray
    several: np.ndarray
    name: np.ndarray
    doc: np.ndarray
    start: np.ndarray
    count: np.ndarray
    left: np.ndarray
    right: np.ndarray
    data: np.ndarray


def cut_repeats(
    docs: DataFrame,
    window: int,
    gram: int,
    words: bool,
    same_document: bool,
    scan: Callable[[list[Segments]], tuple[np.ndarray, np.ndarray, np.ndarray]],
    cut: Callable[[np.ndarray, np.ndarray, np.ndarray], tuple],
    columns: tuple[str, ...],
) -> DataFrame:
    """Find the windows of all texts that repeat earlier ones, and cut them out.

    ``words`` chooses words as letters, otherwise bytes. With ``same_document``
    a window also repeats one that starts earlier in its own document. ``scan``
    gets all segments of a shard and returns document, start and end of what repeats;
    ``cut`` gets the bytes of a text with these starts and ends and returns the numbers
    named by ``columns`` and what is ``kept``, as bytes. Null texts have no windows, nor have
    texts without an id, which have no place in the order.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts, shards = 1 + size // PART, 1 + size // SHARD

    def place(anchor: np.ndarray) -> np.ndarray:
        """The shard of each anchor, and in the lower half its tag."""
        shard = (mixed(anchor) % np.uint64(shards)).astype(np.int64)
        return shard << 32 | anchor.astype(np.uint32)

    def name(part: pa.Table) -> pa.Table:
        held = [_located(p, window, gram, words).anchor for p in _pieces(part, window, words)]
        places = _distinct(place(np.concatenate([np.zeros(0, np.uint64), *held])))
        shard = places >> 32
        edges = np.flatnonzero(np.diff(shard, prepend=-1))
        rows = [_packed_tags(places[a:b]) for a, b in itertools.pairwise([*edges, len(places)])]
        number = pa.array(np.full(len(rows), part["part"][0].as_py()), pa.int64())
        return pa.table({"part": number, "shard": pa.array(shard[edges], pa.int32()), "tags": pa.array(rows, pa.binary())})

    def shared(shard: pa.Table) -> pa.Table:
        tags = [_tags(row) for row in shard["tags"]]
        every = np.sort(np.concatenate(tags))
        several = _distinct(every[1:][every[1:] == every[:-1]])
        rows = [_packed_tags(t[_among(t, several)]) for t in tags]
        return shard.set_column(2, "tags", pa.array(rows, pa.binary()))

    def send(part: pa.Table, known: pa.Table) -> pa.Table:
        held = [_located(p, window, gram, words) for p in _pieces(part, window, words)]
        names, rows = [], []
        if held:
            known = known.sort_by("shard")
            wanted = [(shard << 32) + _tags(row) for shard, row in zip(known["shard"].to_pylist(), known["tags"], strict=True)]
            for shard, segments in _sent(_together(held), np.concatenate([np.zeros(0, np.int64), *wanted]), place, same_document):
                names.append(shard)
                rows.append(segments.packed())
        number = pa.array(np.full(len(rows), part["part"][0].as_py() if rows else 0), pa.int64())
        return pa.table({"shard": pa.array(names, pa.int32()), "part": number, "segments": pa.array(rows, pa.binary())})

    def find(shard: pa.Table) -> pa.Table:
        segments = [Segments.unpacked(row.as_py()) for row in shard["segments"]]
        doc, start, end = scan(segments)
        # Spans return to the part that their document came from, in one row.
        docs, first = np.unique(np.concatenate([s.doc for s in segments]), return_index=True)
        part = np.repeat(shard["part"].to_numpy(), [len(s.doc) for s in segments])[first][np.searchsorted(docs, doc)]
        order = np.argsort(part, kind="stable")
        edges = np.flatnonzero(np.diff(part[order], prepend=-1))
        own = [order[a:b] for a, b in itertools.pairwise([*edges, len(order)])]
        rows = [packed(*(c[o].astype(np.int64) for c in (doc, start, end))) for o in own]
        return pa.table({"part": pa.array(part[order][edges], pa.int64()), "spans": pa.array(rows, pa.binary())})

    def finish(part: pa.Table, found: pa.Table) -> pa.Table:
        spans = [unpacked(row.as_py(), *(np.int64,) * 3) for row in found["spans"]]
        doc, start, end = map(np.concatenate, zip(*spans, strict=True)) if spans else (np.zeros(0, np.int64),) * 3
        order = np.argsort(doc, kind="stable")
        doc, start, end = doc[order], start[order], end[order]
        ids = part["doc_id"].to_pylist()
        wanted = pc.fill_null(part["doc_id"], 0).to_numpy()
        low, high = np.searchsorted(doc, wanted), np.searchsorted(doc, wanted, side="right")
        high[[i is None for i in ids]] = low[[i is None for i in ids]]
        rows = [(i, *cut(_bytes(text), start[a:b], end[a:b])) for i, text, a, b in zip(ids, part["text"], low, high, strict=True)]
        *numbers, kept = zip(*rows, strict=True) if rows else [()] * (len(columns) + 2)
        return pa.table([*(pa.array(n, pa.int64()) for n in numbers), pa.array(kept, pa.binary())], names=["doc_id", *columns, "kept"])

    # Every use of the dealt texts below has the same plan, so that Spark shuffles them once.
    key = F.coalesce("doc_id", F.xxhash64("text"))
    dealt = docs.select("doc_id", "text", F.pmod(F.xxhash64(key), F.lit(parts)).alias("part")).groupBy("part")
    tags = dealt.applyInArrow(name, "part long, shard int, tags binary")
    known = tags.groupBy("shard").applyInArrow(shared, "part long, shard int, tags binary")
    sent = dealt.cogroup(known.groupBy("part")).applyInArrow(send, "shard int, part long, segments binary")
    spans = sent.groupBy("shard").applyInArrow(find, "part long, spans binary")
    return dealt.cogroup(spans.groupBy("part")).applyInArrow(finish, " long, ".join(["doc_id", *columns, "kept binary"]))


def _distinct(values: np.ndarray) -> np.ndarray:
    """Sorted and each once; np.unique is several times slower."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are in the sorted ``known``."""
    return known[np.searchsorted(known, values).clip(max=len(known) - 1)] == values if len(known) else np.zeros(len(values), bool)


def _first_and_last(names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place, the first and the last one with the same name."""
    order = np.argsort(names)
    ordered, both = names[order], np.empty((2, len(names)), np.int64)
    if len(names):
        new = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        sizes = np.diff(np.append(new, len(names)))
        for found, extreme in zip(both, (np.minimum, np.maximum), strict=True):
            found[order] = np.repeat(extreme.reduceat(order, new), sizes)
    return both[0], both[1]


def _packed_tags(tags: np.ndarray) -> bytes:
    """Sorted tags as their differences, which are small."""
    return packed(np.diff(tags.astype(np.uint32), prepend=np.uint32(0)))


def _tags(row: pa.Scalar) -> np.ndarray:
    return np.cumsum(unpacked(row.as_py(), np.uint32)[0], dtype=np.int64)


def _bytes(text: pa.Scalar) -> np.ndarray:
    return np.frombuffer(text.as_buffer() if text.is_valid else b"", np.uint8)


def _pieces(part: pa.Table, window: int, words: bool) -> Iterator[list[tuple[int, int, bytes]]]:
    """Document, first letter and bytes of pieces that add up to about BATCH; long texts are cut with an overlap."""
    held, size = [], 0
    part = part.filter(pc.is_valid(part["doc_id"])).sort_by("doc_id")
    for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"], strict=True):
        for piece in _cut(_bytes(text), window, words):
            held.append((doc_id, *piece))
            size += len(piece[1])
            if size >= BATCH:
                yield held
                held, size = [], 0
    if held:
        yield held


def _cut(data: np.ndarray, window: int, words: bool) -> Iterator[tuple[int, bytes]]:
    if len(data) <= BATCH:
        yield 0, data.tobytes()
    elif words:
        starts, ends = word_bounds(data)
        step = BATCH // 8
        for at in range(0, max(1, len(starts) - window + 1), step):
            stop = min(at + step + window - 1, len(starts))
            yield at, data[starts[at] : ends[stop - 1]].tobytes() if stop else b""
    else:
        for at in range(0, len(data) - window + 1, BATCH):
            yield at, data[at : at + BATCH + window - 1].tobytes()


def _located(pieces: list[tuple[int, int, bytes]], window: int, gram: int, words: bool) -> Located:
    data = np.frombuffer(b"\n".join(p[2] for p in pieces), np.uint8)
    stops = np.cumsum([len(p[2]) + 1 for p in pieces]) - 1  # in bytes, without the line end
    if words:
        starts, ends = word_bounds(data)
        letters = word_letters(data, starts, ends)
        stops = np.searchsorted(starts, stops)
    else:
        letters = byte_letters(data)
    edges = np.minimum([0, *(stops + (not words))], len(letters))
    ends_at = np.repeat(stops, np.diff(edges))
    if not words:
        ends_at[stops[:-1]] = 0  # the line ends between pieces start no window
    first, last, anchor, several = segments(letters, ends_at, window, gram)
    owner = np.searchsorted(stops, first, side="right")
    begin = np.concatenate([[0], stops[:-1] + (not words)])
    start = first - begin[owner] + np.array([p[1] for p in pieces])[owner]
    left, right = (starts[first], ends[last + window - 1]) if words else (first, last + window)
    name = names_of(letters)(first, last + window)
    return Located(anchor, several, name, np.array([p[0] for p in pieces])[owner], start, last - first + 1, left, right, data)


def _together(held: list[Located]) -> Located:
    shift = np.cumsum([0, *(len(h.data) for h in held)])
    for h, by in zip(held, shift[:-1], strict=True):
        h.left, h.right = h.left + by, h.right + by
    return Located(*map(np.concatenate, zip(*(vars(h).values() for h in held), strict=True)))


def _sent(
    part: Located, wanted: np.ndarray, place: Callable[[np.ndarray], np.ndarray], same_document: bool
) -> Iterator[tuple[int, Segments]]:
    """What a part sends to each shard: segments whose anchor is ``wanted`` or stands twice here, and places of settled ones."""
    owner = np.arange(len(part.doc)) if same_document else part.doc
    settled = owner[_first_and_last(part.name)[0]] < owner
    places = place(part.anchor)
    shard = places >> 32
    none = np.zeros(0, np.int64)
    at = np.flatnonzero(settled)
    if len(at):
        # Neighbours that are all settled are one place.
        new = np.flatnonzero(np.concatenate([[True], (np.diff(part.doc[at]) != 0) | (part.start[at[1:]] != (part.start + part.count)[at[:-1]])]))
        yield int(shard[at[0]]), Segments(part.doc[at[new]], part.start[at[new]], np.add.reduceat(part.count[at], new), none, none)
    at = np.flatnonzero(~settled)
    first, last = _first_and_last(part.anchor[at])
    twice = owner[at[first]] < owner[at[last]]
    if same_document:
        twice |= part.several[at]
    at = at[twice | _among(places[at], wanted)]
    at = at[np.argsort(shard[at], kind="stable")]
    edges = np.flatnonzero(np.diff(shard[at], prepend=-1))
    for low, high in itertools.pairwise([*edges, len(at)]):
        own = at[low:high]
        left, right = part.left[own], part.right[own]
        yield int(shard[own[0]]), Segments(part.doc[own], part.start[own], part.count[own], right - left, joined(part.data, left, right))


def runs(flags: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last place of each run of set flags within one group."""
    at = np.flatnonzero(flags)
    if not len(at):
        return at, at
    new = np.flatnonzero(np.concatenate([[True], (np.diff(at) != 1) | (groups[at[1:]] != groups[at[:-1]])]))
    return at[new], at[np.append(new[1:], len(at)) - 1]


def covered(start: np.ndarray, end: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` letters lie in any of the spans."""
    if not len(start):
        return np.zeros(size, bool)
    return np.cumsum(np.bincount(start, minlength=size + 1) - np.bincount(end, minlength=size + 1))[:-1] > 0
