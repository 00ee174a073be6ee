"""Licence notices against a plain search for their words. All texts are made up for the test."""

import random
import re

import pytest

from tidemark.llm import license_scan as L

MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated"
    ' documentation files (the "Software"), to deal\nin the Software without restriction, including'
)


def places(text, phrase):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words, wanted = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low), phrase.split()
    return len(words), [i for i in range(len(words)) if words[i : i + len(wanted)] == wanted]


def test_names_equal_a_plain_search(spark):
    pick = random.Random(3)
    parts = ["mit", "MIT", "license", "License.", "general", "public", "apache", "Apache-License", "läw", "mitK", "-", "x"]
    texts = [" ".join(pick.choices(parts, k=pick.randint(0, 40))) for _ in range(200)]
    texts += [None, "", " \n", "mit", "MIT License", "MIT License", "mit license " * 3000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    found = L.find_notices(docs, {"names": L.NAMES})
    assert found.columns == ["doc_id", "text", "n_words", "names"]
    for row in found.collect():
        for notice in L.NAMES:
            n, starts = places(row["text"], notice.text)
            assert row["n_words"] == n
            assert sorted(p["start"] for p in row["names"] if p["label"] == notice.label) == starts


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        (MIT, ["mit"]),
        ("// " + MIT.replace("a copy", "one copy").replace("deal", "trade"), ["mit"]),
        (MIT.replace("Permission is hereby granted", "Nothing is granted"), []),
        ("deal without restriction in copies of this software and associated files", []),
        ("The text is licensed under CC BY-SA 4.0", ["cc"]),
        (None, []),
    ],
)
def test_grants_allow_edits_but_need_their_key_phrases(spark, text, labels):
    docs = spark.createDataFrame([(text,)] * 2, "text string")
    for row in L.find_notices(docs, {"grants": L.NOTICES}).collect():
        assert sorted({p["label"] for p in row["grants"]}) == labels


def test_empty_table_and_no_python_workers(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    found = L.find_notices(docs, {"names": L.NAMES})
    assert found.count() == 0
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "InArrow" not in plan and "InPandas" not in plan
