"""Find licence notices in texts by their rarest words.

Notices are indexed by the place of each word in them. A word that few documents
hold says most about a notice, so only a notice's rarest words are looked up. Where
one stands in a text, it gives the place at which the notice would have to start;
the notice is there if enough of its rare words stand at their places from that
start on, and if its key phrases follow. A notice of a few words must be there whole.

Each row is judged by itself, so nothing is shuffled but the counts of licence words.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import read

BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # everything but ASCII letters and digits, and other scripts
PLACES = "array<struct<label:string,start:int,share:double>>"


@dataclass(frozen=True)
class Notice:
    """A licence notice in lower-case words, and phrases that no copy of it lacks."""

    label: str
    text: str
    keys: tuple[str, ...] = ()


#: Names that stand for a licence wherever they appear.
NAMES = (
    Notice("mit", "mit license"),
    Notice("apache", "apache license"),
    Notice("gpl", "general public license"),
)
#: Further names, and the sentences by which licences are granted.
NOTICES = (
    Notice("agpl", "affero general public license"),
    Notice("lgpl", "lesser general public license"),
    Notice("bsd", "bsd license"),
    Notice("cc", "creative commons"),
    Notice("cc", "licensed under cc by"),
    Notice("mpl", "mozilla public license"),
    Notice(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
        " documentation files the software to deal in the software without restriction",
        ("permission is hereby granted", "without restriction"),
    ),
    Notice(
        "apache",
        "licensed under the apache license version 2 0 the license you may not use this file except in compliance"
        " with the license you may obtain a copy of the license at",
        ("except in compliance with the license",),
    ),
    Notice(
        "gpl",
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general"
        " public license as published by the free software foundation",
        ("gnu general public license", "free software foundation"),
    ),
    Notice(
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted provided that"
        " the following conditions are met",
        ("source and binary forms", "conditions are met"),
    ),
    Notice(
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby"
        " granted provided that the above copyright notice and this permission notice appear in all copies",
        ("with or without fee",),
    ),
    Notice(
        "unlicense",
        "this is free and unencumbered software released into the public domain",
        ("unencumbered software",),
    ),
)


def words_of(text: Column) -> Column:
    """The words of a text, with A-Z in lower case; none for a null text.

    The Kelvin sign is the one other character whose lower case is an ASCII
    letter; it is replaced by another sign, so that it stays foreign.
    """
    low = F.lower(F.replace(text, F.lit("\u212a"), F.lit("\u212b")))
    return F.coalesce(F.array_remove(F.split(low, BREAKS), ""), F.array().cast("array<string>"))


def document_counts(words: DataFrame, vocabulary: Sequence[str]) -> dict[str, int]:
    """In how many rows of ``words`` each word of a small vocabulary stands."""
    known = F.array(*[F.lit(w) for w in vocabulary])
    held = words.select(F.explode(F.array_intersect("words", known)).alias("word"))
    return {r["word"]: r["count"] for r in held.groupBy("word").count().collect()}


def places_of(notice: Notice, hits: Column, counts: dict[str, int], rare: int, least: float) -> Column:
    """Where ``notice`` stands in the text, given the places ``hits`` of rare words."""
    words = notice.text.split()
    postings = sorted(enumerate(words), key=lambda p: (counts.get(p[1], 0), p[0]))
    looked_up = postings[: rare if notice.keys else 1]
    compared = postings[:rare] if notice.keys else postings

    def at(place: Column) -> Column:
        return F.get("words", place)

    def share(start: Column) -> Column:
        return sum((F.when(at(start + nth) == word, 1).otherwise(0) for nth, word in compared), F.lit(0)) / len(compared)

    starts = F.array_distinct(
        F.concat(*[F.transform(F.filter(hits, lambda i: at(i) == word), lambda i: i - nth) for nth, word in looked_up])
    )
    found = F.transform(starts, lambda s: F.struct(F.lit(notice.label).alias("label"), s.alias("start"), share(s).alias("share")))

    def whole(place: Column) -> Column:
        # Some words may have been put in or left out before the last key phrase.
        first = F.greatest(place["start"], F.lit(0)) + 1
        near = F.concat(F.lit(" "), F.array_join(F.slice("words", first, len(words) * 5 // 4), " "), F.lit(" "))
        kept = place["share"] >= (least if notice.keys else 1.0)
        for key in notice.keys:
            kept = kept & F.contains(near, F.lit(f" {key} "))
        return kept

    return F.filter(found, whole).cast(PLACES)


def find_notices(
    docs: DataFrame, notices: dict[str, Sequence[Notice]], rare: int = 8, least: float = 0.5
) -> DataFrame:
    """Add to every row ``n_words`` and, for each entry of ``notices``, its places.

    Each entry names a column of ``label``, ``start`` (word number from 0) and
    ``share``: the part of the notice's ``rare`` rarest words that stand at their
    places, at least ``least``. Notices without key phrases must be there whole.
    A null or empty text has no words and no places. Existing columns of these
    names are replaced. Rarity is counted over all rows.
    """
    everything = [n for group in notices.values() for n in group]
    vocabulary = sorted({w for n in everything for w in n.text.split()})
    counts = document_counts(docs.select(words_of(F.col("text")).alias("words")), vocabulary)

    def rarest(notice: Notice) -> list[str]:
        return sorted(notice.text.split(), key=lambda w: counts.get(w, 0))[: rare if notice.keys else 1]

    wanted = sorted({w for n in everything for w in rarest(n)})
    kept = F.struct(*[F.col(c) for c in docs.columns if c not in ("n_words", *notices)]).alias("row")
    rows = docs.select(kept, words_of(F.col("text")).alias("words"))
    hit = F.transform("words", lambda word, i: F.when(word.isin(wanted), i))
    some = F.arrays_overlap("words", F.array(*[F.lit(w) for w in wanted]))
    rows = rows.withColumn("hits", F.when(some, F.array_compact(hit)).otherwise(F.array().cast("array<int>")))
    places = [
        F.concat(*[places_of(n, F.col("hits"), counts, rare, least) for n in group]).alias(name)
        for name, group in notices.items()
    ]
    return rows.select("row.*", F.size("words").cast("long").alias("n_words"), *places)


def labels_of(*places: str) -> Column:
    """The distinct labels of columns of places, sorted and joined by commas."""
    return F.array_join(F.array_sort(F.array_distinct(F.concat(*[F.col(p)["label"] for p in places]))), ",")


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document names or grants."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    found = find_notices(docs, {"names": NAMES, "grants": NOTICES})
    return found.select(
        "doc_id",
        "n_words",
        F.size("names").cast("long").alias("n_base"),
        F.array_min(F.col("names")["start"]).cast("long").alias("first_word"),
        F.array_max(F.col("names")["start"]).cast("long").alias("last_word"),
        labels_of("names").alias("base_labels"),
        labels_of("names", "grants").alias("labels"),
        F.coalesce(F.array_max(F.concat(F.col("names")["share"], F.col("grants")["share"])), F.lit(0.0)).alias("score"),
    )
