"""Language of every word, and of the text, by a linear-chain random field.

Texts switch language between words. Each word has features (the word itself if
it is in the lexicon, its affixes and its letter n-grams) that vote for a
language, and learned transitions say how readily one language follows another.
Forward-backward gives every word its probability of each language; a text's
language is the one with most words in expectation.
"""

from __future__ import annotations

import random
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.common import fold, read

WORD = regex.compile(r"\p{L}+")
#: Feature table size, words in one training chain and in one block of a text, words kept per worker.
BUCKETS, CHAIN, KEPT = 1 << 16, 64, 500_000


def features(word: str, lexicon: frozenset[str]) -> list[int]:
    """Hashed features of a lower-case word: lexicon entry, affixes, letter pairs and triples."""
    padded = f"^{word}$"
    found = [f"p{word[:2]}", f"p{word[:3]}", f"s{word[-2:]}", f"s{word[-3:]}", "bias"]
    found += [padded[i : i + 2] for i in range(len(padded) - 1)]
    found += [padded[i : i + 3] for i in range(len(padded) - 2)]
    if word in lexicon:
        found.append(f"={word}")
    return [zlib.crc32(f.encode()) % BUCKETS for f in found]


def forward_backward(votes: np.ndarray, moves: np.ndarray, sizes: np.ndarray, before: np.ndarray | float = 1.0,
                     after: np.ndarray | float = 1.0) -> tuple[np.ndarray, np.ndarray, float]:
    """Marginals of words and expected moves of chains laid side by side.

    ``votes`` is step x chain x language (log scale), ``moves`` language x
    language (log scale), ``sizes`` the words of each chain, longest first.
    Also returns the sum of the chains' log partition functions. ``before`` and
    ``after`` (see ``from_outside``) continue longer chains, whose marginals then
    need scaling to a sum of 1.
    """
    steps, chains, n = votes.shape
    top = votes.max(axis=2, keepdims=True)
    seen, move = np.exp(votes - top), np.exp(moves)
    live = [int(np.searchsorted(-sizes, -t)) for t in range(steps)]  # chains longer than t
    ahead, back, scale = np.zeros_like(seen), np.ones_like(seen), np.ones((steps, chains, 1))
    back[sizes - 1, np.arange(chains)] = after
    for t in range(steps):
        k = live[t]
        ahead[t, :k] = seen[t, :k] * (ahead[t - 1, :k] @ move if t else before)
        scale[t, :k] = ahead[t, :k].sum(axis=1, keepdims=True)
        ahead[t, :k] /= scale[t, :k]
    expected = np.zeros((n, n))
    for t in range(steps - 2, -1, -1):
        k = live[t + 1]
        later = seen[t + 1, :k] * back[t + 1, :k] / scale[t + 1, :k]
        back[t, :k] = later @ move.T
        expected += (ahead[t, :k].T @ later) * move
    inside = np.arange(steps)[:, None] < sizes[None, :]
    total = float((np.log(scale[..., 0]) + top[..., 0])[inside].sum())
    return ahead * back, expected, total


def from_outside(votes: np.ndarray, moves: np.ndarray, sizes: np.ndarray, place: np.ndarray,
                 counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What the rest of its text says about the first and the last word of each block.

    A text's blocks are laid side by side like chains, block i of all texts at
    ``place[i]``; ``counts`` has the blocks of each text. Each block becomes one matrix
    that carries a message across it, so a text of any length is one chain, though only
    its blocks are walked one after the other.
    """
    chains, n = votes.shape[1:]
    seen, move = np.exp(votes - votes.max(axis=2, keepdims=True)), np.exp(moves)
    across = np.eye(n) * seen[0][:, None, :]
    for t in range(1, len(votes)):
        k = int(np.searchsorted(-sizes, -t))
        across[:k] = (across[:k] @ move) * seen[t, :k, None, :]
        across[:k] /= across[:k].max(axis=(1, 2), keepdims=True)
    across = across[place]
    before, after = np.ones((chains, n)), np.ones((chains, n))
    ends = np.cumsum(counts)
    for step in range(1, int(counts.max())):
        longer = counts > step
        to = (ends - counts)[longer] + step
        message = (before[to - 1, None, :] @ across[to - 1])[:, 0] @ move
        before[to] = message / message.sum(axis=1, keepdims=True)
        to = ends[longer] - 1 - step
        message = (across[to + 1] @ after[to + 1, :, None])[..., 0] @ move.T
        after[to] = message / message.sum(axis=1, keepdims=True)
    laid = np.argsort(place)
    return before[laid], after[laid]


@dataclass
class WordTagger:
    """Weights of the random field, with the words met so far kept per worker."""

    languages: list[str]
    weights: np.ndarray
    moves: np.ndarray
    lexicon: frozenset[str]
    places: dict[str, int] = field(default_factory=dict)
    votes: np.ndarray | None = None

    def _look_up(self, texts: list[list[str]]) -> np.ndarray:
        """Votes of all words of all texts, one row each."""
        if self.votes is None or len(self.places) > KEPT:
            self.places, self.votes = {}, np.zeros((0, len(self.languages)), np.float32)
        if new := list(set().union(*texts).difference(self.places)):
            found = [features(word, self.lexicon) for word in new]
            starts = np.cumsum([0, *map(len, found)])[:-1]
            flat = np.fromiter((i for one in found for i in one), np.int64)
            start = len(self.places)
            self.places.update(zip(new, range(start, start + len(new)), strict=True))
            self.votes = np.vstack([self.votes, np.add.reduceat(self.weights[flat], starts).astype(np.float32)])
        place = self.places.__getitem__
        return self.votes[np.fromiter((p for words in texts for p in map(place, words)), np.int64)]

    def tag(self, texts: list[str | None]) -> list[np.ndarray]:
        """Word x language probabilities of each text."""
        words = [WORD.findall((text or "").lower()) for text in texts]
        lengths = np.array([len(w) for w in words], np.int64)
        if not lengths.sum():
            return [np.zeros((0, len(self.languages)))] * len(texts)
        votes = self._look_up(words)
        ends = np.cumsum(lengths)
        blocks = np.array([(a, min(a + CHAIN, end)) for end, n in zip(ends, lengths, strict=True) for a in range(end - n, end, CHAIN)])
        order = np.argsort(blocks[:, 0] - blocks[:, 1], kind="stable")
        starts, stops = blocks[order].T
        sizes = stops - starts
        at = starts[None, :] + np.arange(sizes[0])[:, None]
        inside = at < stops[None, :]
        laid = votes[np.where(inside, at, 0)].astype(np.float64)
        outside = from_outside(laid, self.moves, sizes, np.argsort(order), -(-lengths // CHAIN))
        marginals = forward_backward(laid, self.moves, sizes, *outside)[0][inside]
        flat = np.empty((len(votes), len(self.languages)))
        flat[at[inside]] = marginals / marginals.sum(axis=1, keepdims=True)
        return np.split(flat, ends[:-1])

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Language and its share of the words; ``und`` and 0 without a letter."""
        out = []
        for marginals in self.tag(texts):
            if len(marginals):
                shares = marginals.mean(axis=0)
                best = int(shares.argmax())
                out.append((self.languages[best], float(min(1.0, shares[best]))))
            else:
                out.append(("und", 0.0))
        return out


def fit(texts: list[str], labels: list[str], steps: int = 60, chains: int = 4_000, seed: int = 7) -> WordTagger:
    """Learn from texts that carry one language label each.

    A training chain joins runs of words from different texts, so that the
    transitions see switches; every word has its text's label.
    """
    languages = sorted(set(labels))
    if not languages:
        raise ValueError("no labelled text to learn a language from")
    by_language: dict[str, list[list[str]]] = {}
    for text, label in zip(texts, labels, strict=True):
        if words := WORD.findall(text.lower()):
            by_language.setdefault(label, []).append(words)
    spread = {word for many in by_language.values() for words in many for word in set(words)}
    counts = Counter(w for many in by_language.values() for words in many for w in set(words))
    lexicon = frozenset(word for word in spread if counts[word] >= 3)
    pick, rows, truth = random.Random(seed), [], []
    for _ in range(chains if by_language else 0):
        chain, answer = [], []
        while len(chain) < CHAIN:
            label = pick.choice(sorted(by_language))
            words = pick.choice(by_language[label])
            start, size = pick.randrange(len(words)), pick.randint(4, CHAIN)
            run = words[start : start + size][: CHAIN - len(chain)]
            chain += run
            answer += [languages.index(label)] * len(run)
        rows.append(chain)
        truth.append(answer)
    k = len(languages)
    tagger = WordTagger(languages, np.zeros((BUCKETS, k)), np.zeros((k, k)), lexicon)
    if not rows:
        return tagger
    names = {word: i for i, word in enumerate({w for row in rows for w in row})}
    found = [features(word, lexicon) for word in names]
    flat, owner = np.concatenate(found), np.repeat(np.arange(len(names)), [len(f) for f in found])
    word = np.array([[names[w] for w in row] for row in rows]).T
    truth = np.array(truth).T
    sizes, seen_moves = np.full(len(rows), CHAIN), np.zeros((k, k))
    np.add.at(seen_moves, (truth[:-1], truth[1:]), 1)
    parts = [(tagger.weights, np.zeros((BUCKETS, k)), np.zeros((BUCKETS, k))), (tagger.moves, np.zeros((k, k)), np.zeros((k, k)))]
    for step in range(1, steps + 1):
        votes = np.stack([np.bincount(owner, tagger.weights[flat, j], len(names)) for j in range(k)], axis=1)
        marginals, expected, _ = forward_backward(votes[word], tagger.moves, sizes)
        error = marginals - np.eye(k)[truth]
        by_word = np.stack([np.bincount(word.ravel(), error[..., j].ravel(), len(names)) for j in range(k)], axis=1)
        slope = np.stack([np.bincount(flat, by_word[owner, j], BUCKETS) for j in range(k)], axis=1)
        for (value, first, second), g in zip(parts, (slope + 0.1 * tagger.weights, expected - seen_moves), strict=True):
            first += 0.1 * (g - first)
            second += 0.01 * (g * g - second)
            value -= 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-6)
    return tagger


def train(docs: DataFrame, per_language: int = 300, longest: int = 20_000) -> WordTagger:
    """Fit on at most ``per_language`` texts of each value of ``lang``, of up to ``longest`` characters."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    usable = docs.where(F.col("lang").isNotNull() & (F.length("text") <= longest))
    chosen = (
        usable.select("doc_id", "lang")
        .withColumn("nth", F.row_number().over(order))
        .where(F.col("nth") <= per_language)
        .select("doc_id")
        .distinct()
    )
    rows = usable.join(chosen, "doc_id").select("doc_id", "text", "lang").orderBy("doc_id").collect()
    return fit([r["text"] for r in rows], [r["lang"] for r in rows])


def predict(docs: DataFrame, tagger: WordTagger) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the predicted language's share of the words.

    Null texts and texts without a letter get ``und`` and 0. Existing columns
    of these names are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    schema = T.StructType(
        [*docs.schema, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                found = tagger.predict(batch["text"].to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array([f[0] for f in found]), pa.array([f[1] for f in found], pa.float64())],
                    names=[*batch.schema.names, "lang_pred", "score"],
                )

    return docs.mapInArrow(run, schema)


def identify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The language of all documents, learned outside the held-out fold."""
    docs = read(spark, folder, "documents")
    tagger = train(docs.where(fold(F.col("doc_id"), 4) != 2))
    return predict(docs.select("doc_id", "text"), tagger).select(
        "doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), "lang_pred", "score"
    )
