"""Byte-level byte-pair encoding and decoding with a public rank file.

Each partition keeps a small DuckDB database with the merge table. A text is
split into words by the rank file's pattern; words not met before go through
one recursive query that starts from single bytes and, step by step, contracts
each word's leftmost pair of lowest rank until no pair can be merged. Decoding
joins ids with the vocabulary and aggregates the pieces in order.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from functools import cached_property

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.common import read

SPLIT = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
#: Cuts a text at single spaces; no match of SPLIT spans two of these pieces.
CHUNK = regex.compile(r" ?\S+|\s+(?!\S)|\s+")
#: Characters of the pieces that a worker keeps between batches, bytes above which a word is
#: merged with a heap, and bytes of new words that one query merges.
KEPT, LONG_WORD, MERGED = 4 << 20, 256, 1 << 18

MERGE_WORDS_SQL = """
WITH RECURSIVE state(word, ids, final) AS (
    SELECT word, letters, false FROM words
  UNION ALL
    SELECT
        s.word,
        CASE WHEN b.best IS NULL THEN s.ids
            ELSE s.ids[:b.best % 4294967296 - 1] || [(b.best // 4294967296)::INTEGER] || s.ids[b.best % 4294967296 + 2:]
        END,
        b.best IS NULL
    FROM state s
    LEFT JOIN (
        SELECT p.word, min(m.merged * 4294967296::BIGINT + p.pos) AS best
        FROM (
            SELECT word, unnest(ids[:-2]) AS first, unnest(ids[2:]) AS second, generate_subscripts(ids[2:], 1) AS pos
            FROM state WHERE NOT final
        ) p
        JOIN {merges} m ON m.first = p.first AND m.second = p.second
        GROUP BY p.word
    ) b ON b.word = s.word
    WHERE NOT s.final
)
SELECT word, ids FROM state WHERE final
"""

DECODE_SQL = """
SELECT row, array_to_string(list_select((SELECT list(piece ORDER BY id) FROM {vocabulary}), places), '') AS letters
FROM encoded
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a rank file (base64 token, space, rank)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Codec:
    """Encodes and decodes texts with one rank table; one instance per worker."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.kept: dict[str, list[int]] = {}
        self.size = 0  # characters in ``kept``
        self.letters = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.tokens = {i: i for i in ranks.values()}  # one object for each id, whatever lists hold it
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "200MB"})

    @cached_property
    def merges(self) -> str:
        """The table of pairs that merge, built when the first word needs it."""
        ranks = self.ranks
        merges = [
            (ranks[token[:i]], ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        first, second, merged = (pa.array(column, pa.int32()) for column in zip(*merges, strict=True))
        table = pa.table({"first": first, "second": second, "merged": merged})
        self.db.register("merge_rows", table)
        self.db.execute("CREATE TABLE merges AS SELECT * FROM merge_rows")
        self.db.unregister("merge_rows")
        return "merges"

    @cached_property
    def vocabulary(self) -> str:
        """The table of every token's bytes, built when the first ids are decoded."""
        # Each byte travels as the character of the same number, so that text functions apply.
        pieces = pa.table(
            {
                "id": pa.array(list(self.ranks.values()), pa.int32()),
                "piece": pa.array([token.decode("latin-1") for token in self.ranks]),
            }
        )
        self.db.register("piece_rows", pieces)
        self.db.execute("CREATE TABLE vocabulary AS SELECT * FROM piece_rows")
        self.db.unregister("piece_rows")
        return "vocabulary"

    def encode(self, texts: list[str]) -> list[list[int]]:
        """The ids of each text; no special tokens."""
        if self.size > KEPT:
            self.kept.clear()
            self.size = 0
        kept, found = self.kept, [CHUNK.findall(text) for text in texts]
        if new := set().union(*found).difference(kept):
            split = {chunk: SPLIT.findall(chunk) for chunk in new}
            words = {word for words in split.values() for word in words}
            ids = self._merge([word for word in words if word not in kept])
            for chunk, words in split.items():
                if chunk not in ids:
                    kept[chunk] = [i for word in words for i in ids.get(word) or kept[word]]
            kept.update(ids)
            self.size += sum(map(len, new))
        return [[i for chunk in chunks for i in kept[chunk]] for chunks in found]

    def _merge(self, words: list[str]) -> dict[str, list[int]]:
        """The ids of each word."""
        ids, rest = {}, {}
        for word in words:
            data = word.encode()
            if data in self.ranks:
                ids[word] = [self.ranks[data]]
            elif len(data) > LONG_WORD:
                ids[word] = self._merge_long(data)
            else:
                rest[word] = data
        names, ends = list(rest), np.cumsum([0, *map(len, rest.values())])
        cuts = np.searchsorted(ends, np.arange(MERGED, ends[-1], MERGED)).tolist()
        for low, high in zip([0, *cuts], [*cuts, len(names)], strict=True):
            ids.update(self._merge_rows({name: rest[name] for name in names[low:high]}))
        return ids

    def _merge_rows(self, words: dict[str, bytes]) -> dict[str, list[int]]:
        """The ids of some words by the recursive query."""
        if not words:
            return {}
        ends = np.cumsum([0, *map(len, words.values())], dtype=np.int32)
        letters = self.letters[np.frombuffer(b"".join(words.values()), np.uint8)]
        rows = {"word": np.arange(len(words)), "letters": pa.ListArray.from_arrays(ends, letters)}
        self.db.register("words", pa.table(rows))
        merged = self.db.sql(MERGE_WORDS_SQL.format(merges=self.merges)).to_arrow_table()
        self.db.unregister("words")
        lists, names = merged["ids"].combine_chunks(), list(words)
        ends, flat = lists.offsets.to_pylist(), [self.tokens[i] for i in lists.values.to_pylist()]
        return {names[k]: flat[ends[n] : ends[n + 1]] for n, k in enumerate(merged["word"].to_pylist())}

    def _merge_long(self, data: bytes) -> list[int]:
        """The same contraction with a heap: the recursive query's steps grow with the square of a word's length."""
        ends = list(range(1, len(data) + 1))  # of the token that starts here; 0 once merged away
        starts = list(range(-1, len(data)))  # of the token before
        rank = self.ranks.get

        def pair(at: int) -> tuple[int, int, int] | None:
            middle = ends[at]
            if middle < len(data) and (r := rank(data[at : ends[middle]])) is not None:
                return r, at, ends[middle]
            return None

        heap = [p for at in range(len(data)) if (p := pair(at))]
        heapq.heapify(heap)
        while heap:
            _, at, end = heapq.heappop(heap)
            middle = ends[at]
            if not middle or middle >= len(data) or ends[middle] != end:
                continue
            ends[at], ends[middle] = end, 0
            if end < len(data):
                starts[end] = at
            for changed in (at, starts[at]):
                if changed >= 0 and (p := pair(changed)):
                    heapq.heappush(heap, p)
        ids, at = [], 0
        while at < len(data):
            ids.append(rank(data[at : ends[at]]))
            at = ends[at]
        return ids

    def decode(self, ids: pa.Array) -> list[bytes]:
        """The bytes of each list of ids."""
        if not len(ids):
            return []
        places = pa.ListArray.from_arrays(pc.subtract(ids.offsets, ids.offsets[0]), pc.add(ids.flatten(), 1))
        rows = pa.table({"row": pa.array(range(len(ids)), pa.int32()), "places": places})
        self.db.register("encoded", rows)
        found = self.db.sql(DECODE_SQL.format(vocabulary=self.vocabulary)).fetchall()
        self.db.unregister("encoded")
        out = [b""] * len(ids)
        for row, letters in found:
            out[row] = (letters or "").encode("latin-1")
        return out


_CODECS: dict[str, Codec] = {}


def _codec(name: str) -> Codec:
    """The worker's codec for a rank file that the session distributed."""
    if name not in _CODECS:
        _CODECS[name] = Codec(read_ranks(SparkFiles.get(name)))
    return _CODECS[name]


def _slices(batch: pa.RecordBatch, column: str, most: int) -> Iterator[pa.RecordBatch]:
    """Cuts a batch where its column's values reach ``most`` bytes or items."""
    start = total = 0
    for i, size in enumerate(pc.fill_null(_sizes(batch[column]), 0).to_pylist()):
        if total and total + size > most:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += size
    yield batch.slice(start)


def _sizes(column: pa.Array) -> pa.Array:
    return pc.list_value_length(column) if pa.types.is_list(column.type) else pc.binary_length(column)


def encode(
    docs: DataFrame, ranks_path: str, text: str = "text", ids: str = "token_ids", data: str | None = None
) -> DataFrame:
    """Add ``ids``, the token ids of the column ``text``; a null text has none.

    With ``data``, that column holds the bytes which the ids decode to, found in the same
    pass, so that a task needs one worker for both. Every other column stays. Existing
    columns of the added names are replaced.
    """
    docs.sparkSession.sparkContext.addFile(ranks_path)
    name = os.path.basename(ranks_path)
    added = [ids, *([data] if data else [])]
    docs = docs.select(*[c for c in docs.columns if c not in added])
    kinds = [T.StructField(ids, T.ArrayType(T.IntegerType(), False)), T.StructField(data or "", T.BinaryType())]
    schema = T.StructType([*docs.schema, *kinds[: len(added)]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(name)
        for whole in batches:
            for batch in _slices(whole, text, 2 << 20):
                found = pa.array(codec.encode([t or "" for t in batch[text].to_pylist()]), pa.list_(pa.int32()))
                decoded = [pa.array(codec.decode(found), pa.binary())] if data else []
                yield pa.RecordBatch.from_arrays([*batch.columns, found, *decoded], names=[*batch.schema.names, *added])

    return docs.mapInArrow(run, schema)


def decode(encoded: DataFrame, ranks_path: str, ids: str = "token_ids", data: str = "data") -> DataFrame:
    """Add ``data``, the bytes that the column ``ids`` stands for; null ids give none."""
    encoded.sparkSession.sparkContext.addFile(ranks_path)
    name = os.path.basename(ranks_path)
    encoded = encoded.drop(data) if data in encoded.columns else encoded
    schema = T.StructType([*encoded.schema, T.StructField(data, T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(name)
        for whole in batches:
            for batch in _slices(whole, ids, 1 << 20):
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(codec.decode(batch[ids]), pa.binary())],
                    names=[*batch.schema.names, data],
                )

    return encoded.mapInArrow(run, schema)


def encode_documents(spark: SparkSession, folder: str, ranks_path: str | None = None) -> DataFrame:
    """Token counts of all documents, with digests of the ids and of the decoded bytes."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return encode(docs, path, data="data").select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("data", 256).alias("decoded_sha256"),
    )
