"""Exact similarity join of documents on their word shingles, by parity sketches.

A document's shingles are dealt to the parts of a sketch, and each part is the
XOR of its shingles' hashes. One shingle more or less changes one part, so the
number of differing parts never exceeds the symmetric difference of the two
sets. Two documents as similar as asked differ in few parts for their size;
by the pigeonhole principle they share one of the first few parts in any order
that both follow. The join is on those parts, within bands of set size, with
parts of common shingles last. A bit sketch of the same kind then drops pairs
whose Hamming distance, which is no more than the symmetric difference, is
already too large; the rest are verified on their whole sets.

Documents with equal sets are one class and join once, and parts shared by the
same documents count once. Within the groups of a few of its parts, each document
is first verified against one other that the sketches let pass, then within all
its groups against some, then against all; pairs already connected are never
verified, so large groups of copies cost a few comparisons each. Near copies share
hundreds of parts, and a pair comes out of the least of them, not of each.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.anchors import mixed, names_of, word_bounds, word_letters
from tidemark.llm.common import read, restricted, slices, stored, without_repeated_rows

WORDS = 5
#: A pair links if SHARE hundredths of its shingles are common; wanted by ``100 * common >= SHARE * all``.
SHARE = 75
#: Slots of the table of shingle frequencies, in chunks that are added up apart.
SLOTS, CHUNKS = 1 << 20, 64
#: Documents of one group that a task compares with each other, or with as many others.
BLOCK = 8192
#: Parts of each document that are looked at before all others.
FIRST_PARTS = 4
#: Least parts of a document that go along with it, to tell pairs that another group gives.
KNOWN_PARTS = 8
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32  # A-Z


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """The distinct shingle names of each text, sorted; one for a text of fewer words, none without words."""
    data = [(text or "").encode() for text in texts]
    joint = _LOWER[np.frombuffer(b" ".join(data), np.uint8)]
    starts, ends = word_bounds(joint)
    edges = np.searchsorted(starts, np.cumsum([0, *(len(d) + 1 for d in data)]))
    name, sets = names_of(word_letters(joint, starts, ends)), []
    for low, high in zip(edges[:-1], edges[1:], strict=True):
        first = np.arange(low, max(low + 1, high - WORDS + 1)) if high > low else np.zeros(0, np.int64)
        shingles = np.sort(name(first, np.minimum(first + WORDS, high)))
        sets.append(shingles[np.diff(shingles, prepend=~shingles[:1]) != 0])
    return sets


def sketch_parts(shingles: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Keys of the sketch parts that a similar document must share one of.

    ``levels`` ranks the slots of shingle frequencies, 0 for the usual ones.
    """
    size, keys = len(shingles), []
    largest = 100 * size // SHARE  # partner
    own = (size.bit_length() - 1) // 2  # bands end at powers of four
    for band in range(own, (largest.bit_length() - 1) // 2 + 1):
        differ = (size + min(largest, 4 ** (band + 1) - 1)) * (100 - SHARE) // (100 + SHARE)
        parts = max(4 ** (band + 1), 1 << 20 if band < 5 else 0)  # enough for more filled parts than may differ
        part = shingles % np.uint64(parts)
        order = np.argsort(part, kind="stable")
        new = np.flatnonzero(np.diff(part[order], prepend=np.uint64(parts)))
        value = np.bitwise_xor.reduceat(shingles[order], new)
        level = np.minimum.reduceat(levels[(shingles[order] >> np.uint64(40)) % np.uint64(SLOTS)], new)
        key = mixed(value ^ np.uint64(band << 58))
        keys.append(key[np.lexsort((key, level))[: differ + 1]])
    return np.concatenate(keys).view(np.int64)


def bit_sketch(shingles: np.ndarray) -> bytes:
    """One parity bit for each of 256 or more slots, about as many slots as shingles."""
    slots = max(256, 4 ** ((len(shingles).bit_length() + 1) // 2))
    flips = np.bincount((shingles & np.uint64(slots - 1)).astype(np.int64), minlength=slots)
    return np.packbits((flips & 1).astype(bool), bitorder="little").tobytes()


def close_pairs(sizes: np.ndarray, sketches: list[bytes], halves: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each row with the later ones whose sketches allow enough similarity; rows are in order of set size.

    Only rows of different ``halves`` are compared, or all if there is one half.
    The longer of two sketches is folded to the other's length.
    """
    lengths, across = np.array([len(s) // 8 for s in sketches]), halves.min() != halves.max()
    ends = np.searchsorted(sizes * SHARE, sizes * 100, side="right")
    for length in np.unique(lengths):
        first = int(np.searchsorted(lengths, length))
        folded = np.stack([np.bitwise_xor.reduce(np.frombuffer(s, np.uint64).reshape(-1, length), axis=0) for s in sketches[first:]])
        for row in range(first, first + int(np.count_nonzero(lengths == length))):
            end = ends[row]
            if end > row + 1:
                apart = np.bitwise_count(folded[row + 1 - first : end - first] ^ folded[row - first]).sum(axis=1, dtype=np.int64)
                close = apart * (100 + SHARE) <= (sizes[row + 1 : end] + sizes[row]) * (100 - SHARE)
                if across:
                    close &= halves[row + 1 : end] != halves[row]
                yield row, row + 1 + np.flatnonzero(close)


def _profile(docs: DataFrame) -> DataFrame:
    """A row for each document (``doc_id``, ``n``, ``key`` and ``sketch`` of its set), and chunks of shingle counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, counts = ["doc_id", "n", "key", "sketch", "chunk", "counts"], np.zeros(SLOTS, np.int64)
        for batch in slices(batches):
            sets = shingle_sets(batch["text"].to_pylist())
            for s in sets:
                np.add.at(counts, (s >> np.uint64(40)) % np.uint64(SLOTS), 1)
            keys = [s.sum(dtype=np.uint64).tobytes() + np.bitwise_xor.reduce(mixed(s)).tobytes() if len(s) else None for s in sets]
            empty = pa.nulls(len(sets))
            sketches = [bit_sketch(s) if len(s) else None for s in sets]
            columns = [batch["doc_id"], pa.array(map(len, sets), pa.int64()), pa.array(keys, pa.binary()), pa.array(sketches, pa.binary())]
            yield pa.RecordBatch.from_arrays([*columns, empty.cast(pa.int32()), empty.cast(pa.binary())], names=names)
        if counts.any():
            none, parts = pa.nulls(CHUNKS), [c.tobytes() for c in np.split(counts, CHUNKS)]
            columns = [*map(none.cast, (pa.int64(), pa.int64(), pa.binary(), pa.binary())), pa.array(range(CHUNKS), pa.int32())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(parts, pa.binary())], names=names)

    schema = "doc_id long, n long, key binary, sketch binary, chunk int, counts binary"
    return stored(docs.select("doc_id", "text").mapInArrow(run, schema), "shingle-profile")


def _levels(profile: DataFrame) -> np.ndarray:
    """How far each slot's shingles are above the mean frequency, in half powers of two."""

    def add(chunk: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c.as_buffer(), np.int64) for c in chunk["counts"])
        return pa.table({"chunk": chunk["chunk"][:1], "counts": pa.array([total.tobytes()], pa.binary())})

    rows = (
        profile.where(F.col("chunk").isNotNull())
        .select("chunk", "counts")
        .groupBy("chunk")
        .applyInArrow(add, "chunk int, counts binary")
        .collect()  # CHUNKS rows, SLOTS numbers in all
    )
    if not rows:
        return np.zeros(SLOTS, np.int8)
    counts = np.concatenate([np.frombuffer(r["counts"], np.int64) for r in sorted(rows, key=lambda r: r["chunk"])])
    return (2 * np.log2(np.maximum(counts / max(1.0, counts.mean()), 1))).astype(np.int8)


def _groups(docs: DataFrame, levels: np.ndarray) -> DataFrame:
    """Documents that share a sketch part: ``part``, ``doc_id`` and the group's ``size``."""
    shared = docs.sparkSession.sparkContext.broadcast(levels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            keys = [sketch_parts(s, shared.value) if len(s) else s.view(np.int64) for s in shingle_sets(batch["text"].to_pylist())]
            ids = np.repeat(batch["doc_id"].to_numpy(), [len(k) for k in keys])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), pa.array(ids)], names=["part", "doc_id"])

    # Most parts belong to one document. They cross the network once, as bare rows, and end here.
    parts = docs.select("doc_id", "text").mapInArrow(run, "part long, doc_id long")
    group = Window.partitionBy("part")
    x, y = (F.bit_xor(F.xxhash64("doc_id", F.lit(seed))).over(group) for seed in (0, 1))
    shared = stored(parts.select("part", "doc_id", F.count("*").over(group).alias("size"), x.alias("x"), y.alias("y")).where("size > 1"), "shared-parts")
    first = stored(shared.groupBy("size", "x", "y").agg(F.min("part").alias("part")).select("part"), "distinct-groups")
    return stored(restricted(shared.select("part", "doc_id", "size"), first, key="part"), "sketch-groups")


def _with_known_parts(sketches: DataFrame, groups: DataFrame) -> DataFrame:
    """The documents of any group, with the KNOWN_PARTS least parts of each, filled up with the largest number."""
    least = F.slice(F.sort_array(F.collect_list("part")), 1, KNOWN_PARTS)
    filled = F.slice(F.concat(least, F.array_repeat(F.lit((1 << 63) - 1), KNOWN_PARTS)), 1, KNOWN_PARTS)
    return stored(sketches.join(groups.groupBy("doc_id").agg(filled.alias("known")), "doc_id"), "grouped-sketches")


def _candidates(groups: DataFrame, sketches: DataFrame, low: int, high: int) -> DataFrame:
    """Pairs ``a``, ``b`` of a group that are not connected yet and whose sketches are close.

    Of the earlier documents that are close to one, those from the ``low``-th to
    before the ``high``-th count. A group of more than BLOCK documents is dealt to
    blocks, and each two blocks meet in a task of their own. A pair whose ``known``
    parts have a lesser one in common is left to that part's group, which is among
    ``groups`` unless it is connected.
    """

    def compare(cell: dict[str, np.ndarray], sketch: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids, label, known, seen = cell["doc_id"], cell["label"], cell["known"], np.zeros(len(sketch), np.int64)
        left, right = [ids[:0]], [ids[:0]]
        for row, close in close_pairs(cell["n"], sketch, cell["block"]):
            wanted = close[(seen[close] >= low) & (seen[close] < high) & (label[close] != label[row])]
            seen[close] += 1
            lesser = known[row][known[row] < cell["part"][0]]
            wanted = wanted[~np.isin(known[wanted], lesser).any(axis=1)]
            left.append(np.full(len(wanted), ids[row]))
            right.append(ids[wanted])
        return np.concatenate(left), np.concatenate(right)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cells in _whole_cells(batches):
            columns = {c: cells[c].to_numpy() for c in ("part", "one", "other", "block", "n", "doc_id", "label")}
            columns["known"] = cells["known"].combine_chunks().flatten().to_numpy().reshape(-1, KNOWN_PARTS)
            sketch = cells["sketch"].to_pylist()
            new = np.any([np.diff(columns[c], prepend=columns[c][:1]) != 0 for c in ("part", "one", "other")], axis=0)
            edges = [0, *np.flatnonzero(new), len(sketch)]
            found = [compare({c: v[i:j] for c, v in columns.items()}, sketch[i:j]) for i, j in itertools.pairwise(edges) if j > i + 1]
            if found:
                a, b = map(np.concatenate, zip(*found, strict=True))
                pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], axis=1), axis=0)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    blocks = F.ceil(F.col("size") / BLOCK)
    # A document with ``low`` earlier ones besides its partner stands in a group of low + 2 or more.
    dealt = groups.where(F.col("size") > low + 1).withColumn("block", F.pmod(F.xxhash64("doc_id"), blocks))
    dealt = dealt.withColumn("met", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    dealt = dealt.withColumn("one", F.least("block", "met")).withColumn("other", F.greatest("block", "met"))
    cells = dealt.join(sketches, "doc_id").select("part", "one", "other", "block", "n", "doc_id", "label", "known", "sketch")
    cells = cells.repartition("part", "one", "other").sortWithinPartitions("part", "one", "other", "n", "doc_id")
    return cells.mapInArrow(run, "a long, b long")


def _whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroups sorted rows so that no cell (``part``, ``one``, ``other``) is cut."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = np.all([(v := batch[c].to_numpy()) == v[-1] for c in ("part", "one", "other")], axis=0)
        cut = int(np.argmax(last))
        same = held and all(held[-1][c][-1] == batch[c][-1] for c in ("part", "one", "other"))
        if not same:
            held.append(batch.slice(0, cut))
            yield pa.Table.from_batches(held)
            held, batch = [], batch.slice(cut)
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def verified(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Those stored ``pairs`` (columns ``a``, ``b``) whose whole shingle sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            left, right = (shingle_sets(batch[c].to_pylist()) for c in ("text_a", "text_b"))
            common = [len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(left, right, strict=True)]
            similar = [100 * c >= SHARE * (len(x) + len(y) - c) for c, x, y in zip(common, left, right, strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    ids = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "candidate-ids")
    texts = stored(restricted(docs.select("doc_id", "text"), ids), "candidate-texts")
    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """``doc_id`` and the smallest id that it reaches over ``links``, for every linked document.

    Each step takes the smallest label among neighbours and then the label's
    own label, so that long chains shorten fast.
    """
    both = stored(links.union(links.select("b", "a")).toDF("doc_id", "other").distinct(), "links")
    labels = both.groupBy("doc_id").agg(F.least(F.min("other"), F.col("doc_id")).alias("label"))
    while True:
        labels = stored(labels, "labels")
        of_other = labels.toDF("other", "near")
        nearest = both.join(of_other, "other").groupBy("doc_id").agg(F.min("near").alias("near"))
        moved = labels.join(nearest, "doc_id").select("doc_id", F.least("label", "near").alias("label"), F.col("label").alias("old"))
        onward = labels.toDF("label", "next")
        after = stored(
            moved.join(onward, "label", "left").select("doc_id", F.least("label", F.coalesce("next", "label")).alias("label"), "old"),
            "labels",
        )
        labels = after.select("doc_id", "label")
        if after.where(F.col("label") != F.col("old")).isEmpty():
            return labels


def _linked(docs: DataFrame, groups: DataFrame, sketches: DataFrame) -> DataFrame:
    """Components of all documents that share a part with a similar one."""
    sketches, links, labels = _with_known_parts(sketches, groups), None, None
    for low, high in ((0, 1), (0, 16), (16, 1 << 62)):
        if labels is None:
            # The least parts of each document, the same ones in copies, connect most of a large group.
            nth = F.row_number().over(Window.partitionBy("doc_id").orderBy("part"))
            named = groups.withColumn("nth", nth).where(F.col("nth") <= FIRST_PARTS).withColumn("label", F.col("doc_id"))
        else:
            # What is left of a group matters while it has two components.
            named = groups.join(labels, "doc_id", "left").withColumn("label", F.coalesce("label", "doc_id"))
            several = named.groupBy("part").agg(F.min("label").alias("least"), F.max("label").alias("most")).where("least < most")
            several = stored(several.select("part"), "open-parts")
            named = restricted(named, several, key="part")
        pairs = stored(_candidates(named, sketches, low, high).distinct(), "candidate-pairs")
        if labels is not None and pairs.isEmpty():
            continue
        found = verified(pairs, docs)
        links = stored(found if links is None else links.union(found), "links")
        labels = components(links)
    return labels


def similar_documents(docs: DataFrame) -> DataFrame:
    """The set size and the component of each document under the similarity links.

    ``docs`` has ``doc_id`` (long, unique) and ``text``. Words are runs of
    anything but ASCII white space, with A-Z in lower case; a document's set is
    its distinct five-word shingles, or its whole sequence if shorter. Documents
    link if the sets' common part is at least 75 hundredths of their union; null
    and empty texts link with nothing. Returns ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest id reachable by links.
    """
    profile = _profile(docs)
    rows = profile.where(F.col("doc_id").isNotNull()).select("doc_id", "n", "key", "sketch")
    classes = stored(rows.where("n > 0").groupBy("key").agg(F.min_by(F.struct("doc_id", "n", "sketch"), "doc_id").alias("first")).select("key", "first.*"), "shingle-classes")
    single = stored(restricted(docs.select("doc_id", "text"), classes.select("doc_id")), "class-texts")
    labels = _linked(single, _groups(single, _levels(profile)), classes.select("doc_id", "n", "sketch"))
    named = classes.join(labels, "doc_id", "left").select("key", F.coalesce("label", "doc_id").alias("component_id"))
    return rows.join(named, "key", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_one(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id; columns unchanged.

    A row that is there twice stays once. Documents without an id are in no group and all stay.
    """
    docs = without_repeated_rows(docs)
    first = similar_documents(docs).where(F.col("doc_id") == F.col("component_id")).select("doc_id")
    kept = restricted(docs, stored(first, "first-documents"))
    return kept.unionByName(docs.where(F.col("doc_id").isNull()))


def group_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with the group of near duplicates that each belongs to."""
    return similar_documents(read(spark, folder, "documents"))
