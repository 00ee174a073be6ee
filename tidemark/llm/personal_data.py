"""Personal data by patterns and a skip-chain random field.

Patterns find addresses, cards and phone numbers that stand in their full form.
The same number or address often comes again in another form, without its
country code or cut short, where no pattern can be sure. Number-like and
address-like mentions are therefore the nodes of a random field: neighbours in
the text are linked, and so is each mention with the one before that has the
same core, however far apart. Loopy message passing makes linked mentions agree,
and mentions that end up as personal data are added to what the patterns found.

The factors are trained one kind at a time (piecewise training) from pattern
matches in a bounded sample.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.common import read, slices

KINDS = ["email", "ip", "card", "phone"]
#: A run that cannot start a match is consumed whole, so no pattern rescans it.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+)?")
IP = re.compile(r"[0-9]++((?:\.[0-9]++){3})?")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
MENTION = re.compile(r"[^\s@,;]*+@[^\s@,;]*+|[+(]?[0-9][0-9().\x20-]*[0-9]")
SHAPES = 4096


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of all pattern matches, by kind and then start."""
    found = []
    if "@" in text:
        found += [("email", *m.span()) for m in EMAIL.finditer(text) if m[1]]
    if not re.search("[0-9]", text):
        return found
    for m in IP.finditer(text):
        if m[1] and all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(d := re.sub("[^0-9]", "", m[0])) <= 19 and luhn(d):
            found.append(("card", *m.span()))
    for m in PHONE.finditer(text) if "+" in text else ():
        if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


def core(mention: str) -> str:
    """What two forms of one mention share: the part before the @, or the last nine digits."""
    if "@" in mention:
        return mention.split("@")[0].lower()
    digits = re.sub("[^0-9]", "", mention)
    return digits[-9:] if len(digits) >= 9 else ""


def shape(mention: str) -> int:
    """A mention's form: its digits' number, its separators and its first sign."""
    digits = min(sum(c.isdigit() for c in mention), 20)
    if "@" in mention:
        return 32 + (mention.rpartition("@")[2].count(".") > 0)
    signs = sum(1 << i for i, c in enumerate("+(.- ") if c in mention)
    return (64 + digits * 32 + signs) % SHAPES


def graph(text: str, base: list[tuple[str, int, int]]) -> tuple[list[tuple[int, int]], list[int], list[int], list[tuple[int, int]]]:
    """Mentions, their labels by the patterns (0: none), their shapes, and skip links."""
    if not re.search("[0-9@]", text):
        return [], [], [], []
    spans = [m.span() for m in MENTION.finditer(text)]
    taken = sorted((start, end, 1 + KINDS.index(kind)) for kind, start, end in base)
    labels, links, last, k = [], [], {}, 0
    for i, (start, end) in enumerate(spans):
        while k < len(taken) and taken[k][1] <= start:
            k += 1
        labels.append(taken[k][2] if k < len(taken) and taken[k][0] < end else 0)
        if key := core(text[start:end]):
            if key in last:
                links.append((last[key], i))
            last[key] = i
    return spans, labels, [shape(text[a:b]) for a, b in spans], links


@dataclass
class MentionField:
    """Log factors: of a shape and a label, of neighbours' labels, and of linked mentions' labels."""

    shapes: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    def marginals(self, labels: list[int], shapes: list[int], links: list[tuple[int, int]], rounds: int = 10) -> np.ndarray:
        """Label probabilities of each mention after ``rounds`` of message passing.

        What a pattern found is taken as certain.
        """
        n, k = len(labels), len(KINDS) + 1
        own = self.shapes[shapes].copy()
        known = np.array(labels)
        own[known > 0] = -50.0
        own[known > 0, known[known > 0]] = 0.0
        chain = [(i, i + 1) for i in range(n - 1)]
        a, b = np.array([*chain, *links], np.int64).reshape(-1, 2).T
        factor = np.exp(np.concatenate([np.repeat(self.chain[None], n - 1, 0), np.repeat(self.skip[None], len(links), 0)]))
        there = np.zeros((len(a), k))  # log messages from a to b, and back
        back = np.zeros((len(a), k))
        for _ in range(rounds if len(a) else 0):
            belief = own.copy()
            np.add.at(belief, b, there)
            np.add.at(belief, a, back)
            for out, source, into, f in ((there, a, back, factor), (back, b, there, factor.transpose(0, 2, 1))):
                sent = belief[source] - into
                sent = np.log(np.einsum("ei,eij->ej", np.exp(sent - sent.max(axis=1, keepdims=True)), f) + 1e-30)
                new = sent - sent.max(axis=1, keepdims=True)
                out += 0.5 * (new - out)  # damped, so that loops settle
        belief = own.copy()
        np.add.at(belief, b, there)
        np.add.at(belief, a, back)
        belief = np.exp(belief - belief.max(axis=1, keepdims=True))
        return belief / belief.sum(axis=1, keepdims=True)

    def find(self, text: str, sure: float = 0.8) -> list[tuple[str, int, int]]:
        """Pattern matches and the mentions that the field adds with at least ``sure`` probability."""
        found = base_spans(text)
        if not found:
            return found  # nothing that a mention could agree with
        spans, labels, shapes, links = graph(text, found)
        linked = {i for link in links for i in link}
        if any(not labels[i] for i in linked):
            chance = self.marginals(labels, shapes, links)
            for i in sorted(linked):
                kind = int(chance[i, 1:].argmax())
                if not labels[i] and chance[i, kind + 1] >= sure:
                    found.append((KINDS[kind], *spans[i]))
        return sorted(found, key=lambda s: (KINDS.index(s[0]), s[1]))


def fit(texts: list[str]) -> MentionField:
    """Count the factors in texts, with pattern matches as labels.

    Skip factors are counted between mentions that the patterns recognise on
    both sides, or on one side only; the prior count keeps agreement likely
    where the sample has no such pair.
    """
    k = len(KINDS) + 1
    shapes, chain, alone = np.full((SHAPES, k), 0.2), np.full((k, k), 1.0), np.full(k, 1.0)
    skip = np.full((k, k), 0.1) + 20 * np.eye(k)
    for text in texts:
        _, labels, forms, links = graph(text, base_spans(text))
        for i, (label, form) in enumerate(zip(labels, forms, strict=True)):
            shapes[form, label] += 1
            alone[label] += 1
            if i:
                chain[labels[i - 1], label] += 1
        for i, j in links:
            if labels[i] and labels[j]:
                skip[labels[i], labels[j]] += 1
                skip[labels[j], labels[i]] += 1
    share = alone / alone.sum()
    # A shape that patterns never accept is no evidence against personal data, only weak evidence for none.
    votes = np.log(shapes / shapes.sum(axis=1, keepdims=True)) * 0.5
    independent = np.outer(share, share)
    skip /= skip.sum()
    return MentionField(votes, np.log(chain / chain.sum() / independent).clip(-1, 1), np.log(skip / np.outer(skip.sum(0), skip.sum(1))).clip(-6, 6))


def train(docs: DataFrame, most: int = 2_000, longest: int = 20_000) -> MentionField:
    """Fit on at most ``most`` texts of up to ``longest`` characters that hold a digit or an @."""
    usable = docs.where((F.length("text") <= longest) & F.col("text").rlike("[0-9@]"))
    chosen = usable.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    rows = usable.select("doc_id", "text").join(F.broadcast(chosen.distinct()), "doc_id").orderBy("doc_id").collect()
    return fit([r["text"] for r in rows])


def find(docs: DataFrame, model: MentionField) -> DataFrame:
    """Add ``base`` and ``found``: the patterns' spans, and all spans, as kind:start:end.

    Offsets count code points. Null and empty texts have none. Existing columns
    of these names are replaced.
    """
    docs = docs.drop("base", "found")
    lists = T.ArrayType(T.StringType())
    schema = T.StructType([*docs.schema, T.StructField("base", lists), T.StructField("found", lists)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base, found = [], []
            for text in batch["text"].to_pylist():
                spans = base_spans(text or "")
                base.append(["%s:%d:%d" % s for s in spans])
                found.append(["%s:%d:%d" % s for s in model.find(text)] if spans else [])
            kind = pa.list_(pa.string())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(base, kind), pa.array(found, kind)],
                names=[*batch.schema.names, "base", "found"],
            )

    return docs.mapInArrow(run, schema)


def mask(docs: DataFrame, model: MentionField) -> DataFrame:
    """Replace every span found in ``text`` by its kind in angle brackets; columns unchanged."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = []
            for text in batch["text"].to_pylist():
                spans = model.find(text) if text else []
                parts, at = [], 0
                for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
                    if end > at:
                        parts += [text[at:start], f"<{kind}>" if start >= at else ""]
                        at = end
                texts.append("".join([*parts, text[at:]]) if spans else text)
            place = batch.schema.get_field_index("text")
            yield batch.set_column(place, batch.schema.field(place), pa.array(texts, batch["text"].type))

    return docs.mapInArrow(run, docs.schema)


def find_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents: pattern counts and digest, and all spans."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    found = find(docs, train(docs)).drop("text")
    counts = [
        F.expr(f"size(filter(base, s -> startswith(s, '{kind}:')))").cast("long").alias(f"n_{kind}")
        for kind in KINDS
    ]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(F.array_join("base", ",").cast("binary"), 256).alias("base_sha256"),
        F.array_join("found", ",").alias("spans"),
    )
