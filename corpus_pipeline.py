"""From raw documents to token ids: the stages that a training corpus goes through.

Each stage takes ``(spark, docs, folder)`` and returns the documents that the next
one works on, with the same columns; the last one returns token ids. The folder
holds the tables that stages learn from or compare with.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import bpe, decontamination, near_duplicates, personal_data, toxicity
from tidemark.llm.common import read, stored
from tidemark.session import ship_code


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject toxic documents, learned from the labelled ones."""
    return toxicity.drop_toxic(docs, read(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    ship_code(spark)
    return near_duplicates.keep_one(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject documents that hold a benchmark item, edited copies included."""
    return decontamination.drop_leaks(docs, read(spark, folder, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    ship_code(spark)
    return personal_data.mask(docs, personal_data.train(docs))


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Turn texts into token ids; ``exact`` tells whether they decode to the same bytes."""
    ship_code(spark)
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    others = [c for c in docs.columns if c not in ("text", "token_ids", "exact")]
    decoded = bpe.encode(docs.select(F.struct(*(F.col(f"`{c}`") for c in others)).alias("row"), "text"), ranks, data="data")
    same = F.col("data") == F.coalesce("text", F.lit("")).cast("binary")
    return decoded.select(*(F.col(f"row.`{c}`") for c in others), "token_ids", same.alias("exact"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the stored documents, each result written before the next stage reads it."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name}")
    return docs
