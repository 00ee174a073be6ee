"""Toxicity by multiple-instance learning.

Only whole documents carry a label, but a few sentences make a document toxic.
Each sentence gets a probability from its words; the document's is their
noisy-or, the chance that at least one sentence is toxic. The word weights are
learned from document labels through that formula, so the sentences that a
toxic label speaks of are found along the way.

Length alone is no sign of toxicity. Sentences without weighted words add nothing
to the chance that any text has, and a text longer than the labelled ones is as
toxic as its worst stretch of their length, so faint signs far apart do not add up.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.common import fold, read, slices

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"[^\W\d_]+")


@dataclass
class SentenceModel:
    """Word weights and the bias of a sentence's log-odds.

    ``reach`` is the number of neighbouring sentences whose chances add up.
    """

    weights: dict[str, float]
    bias: float
    reach: int = 160

    def score(self, text: str | None) -> tuple[float, int, int]:
        """The document's probability, and the span of its likeliest toxic sentence.

        The span is empty where no sentence has a weighted word.
        """
        low = (text or "").lower()
        base = np.logaddexp(0, self.bias)
        if self.weights.keys().isdisjoint(WORD.findall(low)):
            return 1 - float(np.exp(-base)) if SENTENCE.search(low) else 0.0, 0, 0
        weight, odds, spans = self.weights.get, [], []
        for match in SENTENCE.finditer(low):
            odds.append(self.bias + sum(weight(word, 0.0) for word in set(WORD.findall(match[0]))))
            spans.append(match.span())
        best = int(np.argmax(odds))
        sums = np.append(0.0, np.cumsum(np.maximum(np.logaddexp(0, odds) - base, 0)))
        reach = min(self.reach, len(odds))
        return 1 - float(np.exp(-base - (sums[reach:] - sums[:-reach]).max())), *spans[best]


def fit(texts: list[str | None], labels: list[int], steps: int = 150, least: int = 3, common: float = 0.05) -> SentenceModel:
    """Learn sentence weights from document labels.

    Words in fewer than ``least`` documents, or in more than the share
    ``common`` of the clean ones, get no weight. The loss is the
    noisy-or's negative log-likelihood; weights that the labels do not support
    are shrunk to exactly zero. The model's reach is the length of all but the
    longest hundredth of the texts.
    """
    seen, usual = Counter(), Counter()
    for text, label in zip(texts, labels, strict=True):
        words = set(WORD.findall((text or "").lower()))
        seen.update(words)
        if not label:
            usual.update(words)
    most = max(1, common * sum(1 for label in labels if not label))
    places = {w: i for i, w in enumerate(w for w, n in seen.items() if n >= least and usual[w] <= most)}
    owner, sentence, word = array("i"), array("i"), array("i")
    for k, text in enumerate(texts):
        for part in SENTENCE.findall((text or "").lower()):
            found = {places[w] for w in WORD.findall(part) if w in places}
            word.extend(found)
            sentence.extend([len(owner)] * len(found))
            owner.append(k)
    n, documents = len(owner), len(texts)
    if not n or len(set(labels)) < 2:
        return SentenceModel({}, -20.0 if not any(labels) else 20.0)
    owner, sentence, word = (np.array(x, np.int64) for x in (owner, sentence, word))
    toxic = np.array(labels) == 1
    weights, bias = np.zeros(len(places)), np.log(toxic.mean() * documents / n)
    first, second = np.zeros(len(places) + 1), np.zeros(len(places) + 1)
    for step in range(1, steps + 1):
        odds = bias + np.bincount(sentence, weights[word], n)
        chance = 1 / (1 + np.exp(-odds))
        clean = np.bincount(owner, np.logaddexp(0, odds), documents)
        pull = np.where(toxic, -1 / np.maximum(np.expm1(np.minimum(clean, 500)), 1e-6), 1.0)[owner] * chance
        slope = np.append(np.bincount(word, pull[sentence], len(places)), pull.sum())
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        scale = 0.2 / (np.sqrt(second / (1 - 0.99**step)) + 1e-3)
        move = scale * first / (1 - 0.9**step)
        weights -= move[:-1]
        weights = np.sign(weights) * np.maximum(np.abs(weights) - 0.25 * scale[:-1], 0)
        bias -= move[-1]
    reach = max(1, int(np.quantile(np.bincount(owner, minlength=documents), 0.99)))
    return SentenceModel({w: float(weights[i]) for w, i in places.items() if weights[i]}, float(bias), reach)


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int, longest: int) -> DataFrame:
    """At most ``most`` labelled documents of up to ``longest`` characters, the same ones on every run."""
    chosen = (
        labels.where(F.col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(most)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where(
        F.coalesce(F.length("text"), F.lit(0)) <= longest
    )


def train(docs: DataFrame, labels: DataFrame, most: int = 12_000, longest: int = 20_000) -> SentenceModel:
    """Fit on a bounded sample of the labelled rows (see ``labelled_sample``)."""
    rows = labelled_sample(docs, labels, most, longest).orderBy("doc_id").collect()
    return fit([r["text"] for r in rows], [r["toxic"] for r in rows])


def score(docs: DataFrame, model: SentenceModel) -> DataFrame:
    """Add to every row its toxicity ``score`` and the span of its likeliest toxic sentence.

    ``toxic_start`` and ``toxic_end`` count characters; both are 0 for null and
    empty texts, whose score is 0. Existing columns of these names are replaced.
    """
    added = ["score", "toxic_start", "toxic_end"]
    docs = docs.drop(*added)
    spans = [T.StructField(c, T.IntegerType()) for c in added[1:]]
    schema = T.StructType([*docs.schema, T.StructField("score", T.DoubleType()), *spans])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [model.score(text) for text in batch["text"].to_pylist()]
            columns = zip(*found, strict=True) if found else ([], [], [])
            kinds = (pa.float64(), pa.int32(), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True))],
                names=[*batch.schema.names, *added],
            )

    return docs.mapInArrow(run, schema)


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learned from the labels outside the held-out fold."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    model = train(docs, labels.where(fold(F.col("doc_id"), 5) != 0))
    return score(docs.select("doc_id", "text"), model).select(
        "doc_id",
        (fold(F.col("doc_id"), 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "toxic_start",
        "toxic_end",
    )


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents whose toxicity stays below ``threshold``, columns unchanged."""
    model = train(docs, labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            kept = [model.score(text)[0] < threshold for text in batch["text"].to_pylist()]
            yield batch.filter(pa.array(kept, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
