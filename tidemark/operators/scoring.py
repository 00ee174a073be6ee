"""Sentiment scoring at scale with a pluggable scorer.

A scorer factory is called once per task and returns a function from a list
of texts to one ``[{label, score}]`` list per text. Texts are scored in
batches inside ``mapInPandas`` (Arrow batches in, Arrow batches out), and the
articles to score are spread by article key first, so a ticker drawing much of
the news does not pile onto one task.

``LexiconScorer``, a small deterministic word-list model, serves as a baseline;
any other classifier comes in through its own factory. ``fit_text_scorer`` learns
one from stored scores instead; it scores inside the JVM.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.scores import SENTIMENT_LABELS
from tidemark.operators.articles import filter_english
from tidemark.operators.sentiment import articles_to_score
from tidemark.schemas import SCORE_ENTRY
from tidemark.session import ship_code

Scorer = Callable[[list[str]], list[list[dict]]]
ScorerFactory = Callable[[], Scorer]

SCORED = T.StructType(
    [T.StructField("ingest_seq", T.LongType()), T.StructField("scores", T.ArrayType(SCORE_ENTRY))]
)

# Words that tilt a financial headline up or down; a baseline lexicon of our own.
POSITIVE_WORDS = (
    "beat beats bullish buyback gain gains growth optimism outperform profit rallies rally "
    "raises rebound record recovery strong surge surges tailwinds tops upgrade upgrades"
).split()
NEGATIVE_WORDS = (
    "ban bearish concerns cut cuts decline downgrade downgrades drop drops fears headwinds "
    "lawsuit loss losses lowers misses pressure probe slump trims uncertainty warns weak"
).split()

_TOKEN = re.compile(r"[a-z]+")


class LexiconScorer:
    """Three-class probabilities from the shares of positive and negative words.

    The whole text is read. Logits are ``strength`` times the share of
    positive and of negative words, and a fixed neutral prior; a softmax turns
    them into probabilities that sum to 1.
    """

    def __init__(self, neutral_prior: float = 0.5, strength: float = 8.0):
        self.neutral_prior = neutral_prior
        self.strength = strength
        self.positive = frozenset(POSITIVE_WORDS)
        self.negative = frozenset(NEGATIVE_WORDS)

    def __call__(self, texts: list[str]) -> list[list[dict]]:
        out = []
        for text in texts:
            tokens = _TOKEN.findall((text or "").lower())
            size = max(len(tokens), 1)
            pos = sum(t in self.positive for t in tokens) / size
            neg = sum(t in self.negative for t in tokens) / size
            logits = [self.strength * pos, self.neutral_prior, self.strength * neg]
            top = max(logits)
            exps = [math.exp(v - top) for v in logits]
            total = sum(exps)
            out.append([{"label": lab, "score": e / total} for lab, e in zip(SENTIMENT_LABELS, exps)])
        return out


def _score_batches(factory: ScorerFactory, batch_size: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = None
        for pdf in batches:
            if pdf.empty:
                continue
            if scorer is None:
                scorer = factory()
            texts = pdf["text"].tolist()
            scores: list = []
            for start in range(0, len(texts), batch_size):
                scores.extend(scorer(texts[start:start + batch_size]))
            yield pd.DataFrame({"ingest_seq": pdf["ingest_seq"].to_numpy(), "scores": scores})

    return run


def score_texts(pending: DataFrame, factory: ScorerFactory, batch_size: int = 32,
                partitions: int | None = None) -> DataFrame:
    """Score ``(ingest_seq, text)`` rows; returns ``(ingest_seq, scores)``."""
    ship_code(pending.sparkSession)
    spread = pending.repartition(partitions, "ingest_seq") if partitions else pending.repartition("ingest_seq")
    return spread.select("ingest_seq", "text").mapInPandas(_score_batches(factory, batch_size), schema=SCORED)


def score_sentiment(articles: DataFrame, scores: DataFrame, factory: ScorerFactory, model: str,
                    scored_at, batch_size: int = 32, language: str = "en") -> DataFrame:
    """New score rows for every unscored, non-blank article in ``language``.

    Rows come out in the stored layout (``ingest_seq, scored_at, model,
    scores``), ready to append to the score table. Blank texts never reach the
    scorer; articles already holding complete scores are skipped, so scoring
    again after appending adds nothing.
    """
    pending = articles_to_score(filter_english(articles, language), scores)
    scored = score_texts(pending, factory, batch_size)
    stamp = scored_at if isinstance(scored_at, F.Column) else F.lit(scored_at).cast("timestamp")
    return scored.select("ingest_seq", stamp.alias("scored_at"), F.lit(model).alias("model"), "scores")


#: Bytes of text in one part of the training rows; a fit keeps each part in memory, about twelve times as large.
TEXT_PART = 4 << 20


def dealt_by_size(texts: DataFrame, part: int = TEXT_PART) -> DataFrame:
    """The rows in as many parts as their ``text`` needs, so that more texts make more parts and not larger ones."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return texts.repartition(1 + size // part)


def fit_text_scorer(scored: DataFrame, buckets: int = 1 << 13, penalty: float = 0.03) -> PipelineModel:
    """Learn the three probabilities from texts that already have them.

    ``scored`` has ``text`` and the three probabilities. Words and pairs of neighbouring
    words are hashed into ``buckets`` inputs of a multinomial regression. Each text counts
    once for every class, weighted by that class's probability, so the model learns the
    probabilities and not just the likeliest class.
    """
    classes = F.array(*[F.struct(F.lit(float(i)).alias("label"), F.greatest(F.col(c), F.lit(1e-6)).alias("weight"))
                        for i, c in enumerate(SENTIMENT_LABELS)])
    rows = dealt_by_size(scored).select("text", F.inline(classes))
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[\p{L}\p{N}]+", gaps=False),
        NGram(inputCol="words", outputCol="pairs"),
        HashingTF(inputCol="words", outputCol="word_counts", numFeatures=buckets, binary=True),
        HashingTF(inputCol="pairs", outputCol="pair_counts", numFeatures=buckets, binary=True),
        VectorAssembler(inputCols=["word_counts", "pair_counts"], outputCol="features"),
        LogisticRegression(family="multinomial", weightCol="weight", regParam=penalty, maxIter=30, standardization=False),
    ]).fit(rows)


def apply_text_scorer(model: PipelineModel, texts: DataFrame) -> DataFrame:
    """Add the three probabilities to rows with a ``text``; equal texts get equal ones."""
    found = model.transform(texts).withColumn("__p", vector_to_array("probability"))
    return found.select(*texts.columns, *[F.col("__p")[i].alias(c) for i, c in enumerate(SENTIMENT_LABELS)])


def scorer_errors(predicted: DataFrame, means: dict[str, float]) -> DataFrame:
    """Mean absolute error against the scores that came later, beside always giving ``means``.

    ``predicted`` has the three probabilities and the later ones as ``later_<label>``;
    only complete later scores count.
    """
    later = {c: F.col(f"later_{c}") for c in SENTIMENT_LABELS}
    known = predicted.where(sum(later.values(), F.lit(0.0)).isNotNull())
    return known.agg(
        F.count("*").alias("articles"),
        F.avg(sum((F.abs(F.col(c) - value) for c, value in later.items()), F.lit(0.0)) / 3).alias("error"),
        F.avg(sum((F.abs(means[c] - value) for c, value in later.items()), F.lit(0.0)) / 3).alias("error_of_means"),
    )
