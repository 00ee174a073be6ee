"""Periodic runs against a plain search over all periods."""

import random

import numpy as np

from tidemark.llm.periodic_runs import collapse_runs, find_runs
from tidemark.session import ship_code


def plain(words, least, rounds=3):
    """Every maximal stretch for every period; equal stretches keep the smallest."""
    found = {}
    for period in range(1, len(words) // rounds + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at - start + period
            if at > start and length >= max(least, rounds * period):
                found.setdefault((start, length), period)
            at += 1
    return sorted([(s, n, p) for (s, n), p in found.items()], key=lambda run: (run[0], run[2]))


def looping(pick, size):
    """Few different words, with pieces that are said again and again."""
    words = []
    while len(words) < size:
        if words and pick.random() < 0.4:
            words += words[-pick.randint(1, 15) :] * pick.randint(1, 5)
        else:
            words += pick.choices(range(pick.choice([1, 2, 3, 9])), k=4)
    return words[:size]


def test_runs_equal_a_plain_search():
    pick, total = random.Random(11), 0
    for _ in range(1500):
        words, least = looping(pick, pick.randint(0, 130)), pick.choice([3, 6, 24])
        wanted = plain(words, least)
        assert find_runs(np.array(words, np.int64), least) == wanted
        total += len(wanted)
    assert total > 1000


def test_one_repeated_word_is_one_run():
    assert find_runs(np.zeros(200_000, np.int64)) == [(0, 200_000, 1)]


def test_texts_are_collapsed_to_the_first_round(spark):
    ship_code(spark)
    pick = random.Random(2)
    texts = ["  ".join(f"w{w}" for w in looping(pick, pick.randint(0, 300))) for _ in range(120)]
    texts += [None, "", " \n", "one", "a b\n" * 40, "no no\tno " * 100_000, texts[0]]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    found = collapse_runs(docs.repartition(3))
    assert found.columns == ["doc_id", "runs", "collapsed"]
    rows = {r["doc_id"]: r for r in found.collect()}
    assert len(rows) == len(texts)
    for doc_id, text in enumerate(texts):
        words = (text or "").replace("\t", " ").replace("\n", " ").split(" ")
        words = [w for w in words if w]
        runs = plain(words, 24) if len(words) < 1000 else [(0, len(words), 1)]
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(r) for r in rows[doc_id]["runs"]] == runs
        assert rows[doc_id]["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert collapse_runs(docs.limit(0)).count() == 0
