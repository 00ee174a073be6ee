"""Reading the sentiment scorer's ``[{label, score}]`` output."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The scorer's three classes, in the order the tables store them.
SENTIMENT_LABELS = ("positive", "neutral", "negative")


def score_of(scores: Column, label: str) -> Column:
    """Score of the first entry whose lower-cased label equals ``label``.

    Entries may come in any order and any letter case; a missing entry or a
    missing array gives NULL.
    """
    matching = F.filter(scores, lambda e: F.lower(e["label"]) == F.lit(label))
    return F.try_element_at(matching, F.lit(1))["score"]


def score_columns(scores: Column) -> list[Column]:
    """``positive``, ``neutral`` and ``negative`` columns from a scores array."""
    return [score_of(scores, label).alias(label) for label in SENTIMENT_LABELS]
