"""Each text job against a plain version of itself, on small rows made up here."""

import os
import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
import tiktoken

from tidemark.llm import (
    anchors,
    bpe,
    decontamination,
    language,
    near_duplicates,
    personal_data,
    search,
    sharding,
    substring_dedup,
    suffix_dedup,
    toxicity,
)
from tidemark.session import ship_code

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
PICK = random.Random(5)
WORDS = ["".join(PICK.choices("abcdefghij", k=PICK.randint(2, 7))) for _ in range(400)]


def prose(n, words=WORDS):
    return " ".join(PICK.choices(words, k=n))


@pytest.fixture(scope="module")
def docs(spark):
    """Invented prose with copies, a shared passage, odd white space, a null and an extra column."""
    ship_code(spark)
    texts = [prose(PICK.randint(30, 120)) for _ in range(30)]
    passage = prose(40)
    texts += [texts[0], texts[1].replace(texts[1].split()[5], "edited", 1), texts[2].upper(), texts[0]]
    texts += [f"{prose(20)}\n\t{passage}  {prose(9)}" for _ in range(6)]
    texts += [None, "", " \n ", "one", "one", "ä" * 80, "ä" * 80, prose(25) * 4]
    rows = [(i * 3, t, "x") for i, t in enumerate(texts)]
    PICK.shuffle(rows)
    return spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(3).cache()


def rows_of(docs):
    return sorted((r["doc_id"], r["text"]) for r in docs.collect() if r["text"] is not None) + [
        (r["doc_id"], "") for r in docs.collect() if r["text"] is None
    ]


def test_suffix_dedup_equals_plain_scan(docs):
    found = {r["doc_id"]: r for r in suffix_dedup.remove_repeats(docs).collect()}
    first = {}
    for doc_id, text in sorted(rows_of(docs)):
        data = text.encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 49):
            if first.setdefault(data[at : at + 50], doc_id) < doc_id:
                gone[at : at + 50] = b"\1" * 50
        row = found[doc_id]
        assert bytes(row["kept"]) == bytes(b for b, g in zip(data, gone, strict=True) if not g)
        assert (row["n_removed"], row["n_spans"]) == (sum(gone), len(re.findall(b"\1+", bytes(gone))))


def test_word_window_dedup_equals_plain_scan(docs):
    found = {r["doc_id"]: r for r in substring_dedup.remove_repeats(docs).collect()}
    seen = set()
    for doc_id, text in sorted(rows_of(docs)):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        gone = [False] * len(words)
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            if window in seen:
                gone[at : at + 20] = [True] * 20
            seen.add(window)
        assert bytes(found[doc_id]["kept"]).decode() == " ".join(w for w, g in zip(words, gone, strict=True) if not g)


def test_dedup_does_not_depend_on_parts_and_shards(docs, monkeypatch):
    jobs = (suffix_dedup.remove_repeats, substring_dedup.remove_repeats)
    whole = [sorted(job(docs).collect()) for job in jobs]
    monkeypatch.setattr(anchors, "PART", 3000)
    monkeypatch.setattr(anchors, "SHARD", 2000)
    assert [sorted(job(docs).collect()) for job in jobs] == whole


def test_words_repeated_at_short_distance_are_cut(spark):
    ship_code(spark)
    head, turn, tail = prose(30).split(), prose(3).split(), prose(25).split()
    docs = spark.createDataFrame([(1, " ".join(head + turn * 20 + tail)), (2, " ".join(["x"] * 21))], "doc_id long, text string")
    found = {r["doc_id"]: (r["n_removed"], bytes(r["kept"]).decode()) for r in substring_dedup.remove_repeats(docs).collect()}
    assert found == {1: (57, " ".join(head + turn + tail)), 2: (20, "x")}


def sent_bytes(texts, wanted=()):
    """Text bytes that a part with these texts sends to shards."""
    pieces = [(i, 0, text.encode()) for i, text in enumerate(texts)]
    part = anchors._located(pieces, 50, 16, words=False)
    sent = anchors._sent(part, np.array(wanted, np.int64), lambda anchor: anchor.astype(np.uint32).astype(np.int64), same_document=False)
    return sum(len(segments.text) for _, segments in sent)


def test_texts_travel_only_where_they_may_repeat():
    texts = [prose(200) for _ in range(5)]
    assert sent_bytes(texts) < 0.1 * sum(map(len, texts))
    assert 0 < sent_bytes([*texts, prose(30) + texts[0][300:500] + prose(30)]) < 0.5 * sum(map(len, texts))


def test_a_run_of_one_letter_travels_about_once():
    runs = ["=" * 100_000, "=" * 90_000 + "abc" * 30_000]
    assert sent_bytes(runs) < 1.1 * sum(map(len, runs))


def test_repeated_rows_and_missing_ids_lose_no_text(spark):
    ship_code(spark)
    texts = [prose(60) for _ in range(3)]
    rows = [(1, texts[0]), (1, texts[0]), (2, texts[1]), (None, texts[2]), (None, texts[0])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
    whole = Counter([(1, texts[0]), *rows[2:]])
    for job in (suffix_dedup.remove_repeats, substring_dedup.remove_repeats):
        assert Counter((r["doc_id"], bytes(r["kept"]).decode()) for r in job(docs).collect()) == whole
    assert Counter(map(tuple, near_duplicates.keep_one(docs).collect())) == whole


def test_word_names_do_not_depend_on_the_piece():
    data = np.frombuffer(f" {prose(50)}\n\n{prose(50)} ä".encode(), np.uint8)
    whole = anchors.word_letters(data, *anchors.word_bounds(data))
    assert len(whole) == 101
    for piece in (1, 7, 101):
        assert (anchors.word_letters(data, *anchors.word_bounds(data), piece) == whole).all()
    nothing = np.zeros(0, np.uint8)
    assert len(anchors.word_letters(nothing, *anchors.word_bounds(nothing))) == 0


def test_near_duplicates_equal_all_pairs(docs):
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.similar_documents(docs).collect()}
    sets = {}
    for doc_id, text in rows_of(docs):
        words = text.lower().split()
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    label = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and 100 * len(a & b) >= 75 * len(a | b):
                    label[i] = min(label[i], label[j])
    assert found == {i: (len(s), label[i]) for i, s in sets.items()}


def test_near_copies_pair_once_and_not_in_every_shared_group(spark):
    ship_code(spark)
    words = prose(300).split()
    texts = [" ".join([*words[: 12 * i], "edited", *words[12 * i + 1 :]]) for i in range(20)]
    copies = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    profile = near_duplicates._profile(copies).where("doc_id is not null")
    groups = near_duplicates._groups(copies, np.zeros(near_duplicates.SLOTS, np.int8))
    sketches = near_duplicates._with_known_parts(profile.select("doc_id", "n", "sketch"), groups)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        pairs = [tuple(r) for r in near_duplicates._candidates(groups.selectExpr("*", "doc_id AS label"), sketches, 0, 1 << 62).collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert set(pairs) == {(a, b) for b in range(20) for a in range(b)}
    assert len(pairs) < 1.2 * len(set(pairs))


def test_encoding_equals_library_and_decodes(docs):
    ranks = bpe.read_ranks(RANKS)
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT.pattern, mergeable_ranks=ranks, special_tokens={})
    codec = bpe.Codec(ranks)
    odd = ["", "it's  'RE\t\t x²½ 1٣ é", "a" * 900 + "bcd" * 90, "🙂\x1c\x85  z", " " * 300]
    assert codec.encode(odd) == [library.encode_ordinary(t) for t in odd]
    for row in bpe.decode(bpe.encode(docs, RANKS), RANKS).collect():
        assert row["token_ids"] == library.encode_ordinary(row["text"] or "")
        assert bytes(row["data"]).decode() == (row["text"] or "")
    both = bpe.encode(docs.withColumnRenamed("score", "data"), RANKS, data="data")
    assert all(bytes(r["data"]).decode() == (r["text"] or "") for r in both.collect())


def test_pieces_forgotten_and_merged_in_parts_give_the_same_ids(monkeypatch):
    ranks = bpe.read_ranks(RANKS)
    texts = [prose(80) for _ in range(20)]
    whole = bpe.Codec(ranks).encode(texts)
    monkeypatch.setattr(bpe, "KEPT", 100)
    monkeypatch.setattr(bpe, "MERGED", 50)
    codec = bpe.Codec(ranks)
    assert [codec.encode([text])[0] for text in texts] == whole and codec.encode(texts) == whole


def test_shards_are_near_equal_whole_and_gapless(docs):
    rows = sharding.shard_by_bytes(docs, shards=4).collect()
    sizes, groups = Counter(), {}
    for r in rows:
        sizes[r["shard"]] += r["size"]
        groups.setdefault(r["text_crc32"], set()).add(r["shard"])
    assert len(rows) == docs.count() and all(len(s) == 1 for s in groups.values())
    assert max(sizes.values()) <= sum(sizes.values()) / 4 + max(r["size"] for r in rows) * 2
    for shard in sizes:
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in rows)))


def test_one_large_group_leaves_the_other_shards_near_equal(spark):
    ship_code(spark)
    texts = [prose(30) for _ in range(800)]
    copies = [texts[0]] * 400
    rows = spark.createDataFrame(list(enumerate(copies + texts[1:])), "doc_id long, text string")
    sizes, copied = Counter(), set()
    for r in sharding.shard_by_bytes(rows, shards=16).collect():
        sizes[r["shard"]] += r["size"]
        if r["doc_id"] < len(copies):
            copied.add(r["shard"])
    assert len(copied) == 1 and sorted(sizes) == list(range(16))
    others = [size for shard, size in sizes.items() if shard not in copied]
    assert max(others) - min(others) <= 3 * max(len(t) + 1 for t in texts)


def test_cuts_leave_no_shard_empty():
    for _ in range(50):
        sizes = [PICK.randint(5, 9) for _ in range(PICK.randint(6, 20))]
        cuts = [0, *sharding.cut_points(sizes, 6), len(sizes)]
        assert len(cuts) == 7 and all(a < b for a, b in pairwise(cuts))


def test_cut_points_minimise_the_largest_shard():
    for _ in range(50):
        sizes = [PICK.randint(1, 30) for _ in range(PICK.randint(1, 9))]

        def best(sizes, shards):
            if shards == 1 or len(sizes) < 2:
                return sum(sizes)
            return min(max(sum(sizes[:i]), best(sizes[i:], shards - 1)) for i in range(1, len(sizes) + 1))

        cuts = [0, *sharding.cut_points(sizes, 3), len(sizes)]
        assert len(cuts) <= 4
        assert max(sum(sizes[a:b]) for a, b in pairwise(cuts)) == best(sizes, 3)


def test_search_equals_brute_force_with_ties_and_bad_vectors(spark):
    ship_code(spark)
    vectors = [[PICK.choice([-0.5, 0.0, 0.25, 1.0]) for _ in range(6)] for _ in range(120)]
    rows = [(i, v) for i, v in enumerate(vectors)] + [(200, None), (300, [1.0, None]), (400, [float("nan")] * 6)]
    table = search.integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    found = search.top_k(table.where("vec_id % 40 = 0"), table, k=5).collect()
    for query in (0, 40, 80):
        scores = sorted((-sum(int(a * 1024) * int(b * 1024) for a, b in zip(vectors[query], v, strict=True)), i) for i, v in enumerate(vectors) if i != query)
        got = sorted((r["rank"], -r["score"], r["vec_id"]) for r in found if r["query_id"] == query)
        assert [g[1:] for g in got] == scores[:5]
    assert {r["query_id"] for r in found} == {0, 40, 80}


def test_search_broadcasts_no_vectors(spark):
    table = search.integer_vectors(spark.range(50).selectExpr("id AS vec_id", "array(float(id), 1f) AS embedding"))
    plan = search.top_k(table.where("vec_id % 10 = 0"), table, k=3)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_personal_data_patterns_equal_plain_search():
    # Made-up strings of the characters that the patterns treat specially.
    for _ in range(3000):
        text = "".join(PICK.choices("aa11234.@@+- ()%_", k=40))
        plain = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        plain += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text) if max(map(int, m[0].split("."))) < 256]
        for kind, pattern, low, high in (
            ("card", r"[0-9]([\x20-]?[0-9])+", 13, 19),
            ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 9, 15),
        ):
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m[0])
                if low <= len(digits) <= high and (kind == "phone" or personal_data.luhn(digits)):
                    plain.append((kind, *m.span()))
        assert personal_data.base_spans(text) == plain


def test_repeated_number_is_found_without_its_country_code():
    # Made-up phone numbers.
    texts = [f"{prose(5)} +1 ({i:03}) 555-{i:04} {prose(5)}" for i in range(100, 160)]
    text = "call +1 (212) 555-0199 today, or just 212 555-0199 at night"
    assert "phone:38:50" in ["%s:%d:%d" % s for s in personal_data.fit(texts).find(text)]


def test_toxicity_generalises_and_locates_the_sentence():
    # "grumbo" and "snark" stand in for insults; the texts are made up.
    def text(toxic):
        parts = [prose(8) for _ in range(6)]
        if toxic:
            parts[PICK.randrange(6)] += PICK.choice([" grumbo", " snark"])
        return ". ".join(parts)

    labels = [i % 4 == 0 for i in range(400)]
    model = toxicity.fit([text(y) for y in labels], [int(y) for y in labels])
    assert all((model.score(text(y))[0] >= 0.5) == y for y in [True, False] * 30)
    score, start, end = model.score("all fine here. you grumbo now. fine again")
    assert score >= 0.5 and "all fine here. you grumbo now. fine again"[start:end].strip() == "you grumbo now"
    assert model.score(None)[0] == model.score("")[0] == 0
    clean = ". ".join([prose(8) for _ in range(50)] * 1000)
    assert model.score(clean)[0] < 0.5 <= model.score(f"{clean}. you grumbo now. {clean}")[0]


def test_faint_signs_far_apart_do_not_make_a_long_text_toxic():
    model = toxicity.SentenceModel({"odd": 3.0, "grumbo": 12.0}, -8.0)
    clean = ("an odd thing. " + "all fine here. " * 19) * 1000
    assert model.score(clean)[0] < 0.5 <= model.score(clean + "you grumbo now")[0]


def test_toxic_documents_go_and_texts_travel_once(spark, monkeypatch, capsys):
    ship_code(spark)
    monkeypatch.setattr(toxicity, "train", lambda docs, labels: toxicity.SentenceModel({"grumbo": 12.0}, -8.0))
    rows = [(i, "you grumbo" if i % 3 == 0 else "all fine", i / 2) for i in range(1200)] + [(None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    kept = toxicity.drop_toxic(docs, None)
    assert kept.schema == docs.schema
    assert Counter(map(tuple, kept.collect())) == Counter(r for r in rows if r[1] != "you grumbo")
    kept.explain()
    assert "struct(" not in capsys.readouterr().out


def test_language_of_held_out_and_switched_texts():
    tongues = {"one": ["kalo", "melo", "tiro", "savo"], "two": ["brun", "grunt", "stund", "frind"]}
    texts = [(prose(30, words), name) for name, words in tongues.items() for _ in range(20)]
    tagger = language.fit([t for t, _ in texts], [y for _, y in texts], steps=30, chains=200)
    assert [p[0] for p in tagger.predict(["melo savolo tiro", "grund brunt", None, "12 !"])] == ["one", "two", "und", "und"]
    tags = tagger.tag([prose(10, tongues["one"]) + " " + prose(10, tongues["two"])])[0].argmax(axis=1)
    assert list(tags) == [0] * 10 + [1] * 10


def test_leaks_are_found_when_edited_and_clean_texts_stay(spark, docs):
    items = [(i, prose(40)) for i in range(5)] + [(9, None), (10, "too short")]
    edited = items[1][1].split()
    edited[7:9], edited[20] = ["changed"], "other"
    rows = [(1, f"{prose(50)} {items[0][1]} {prose(9)}"), (2, f"{prose(30)} {' '.join(edited)}"), (3, prose(200)), (4, None)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in decontamination.match(texts, benchmark).collect()} == {(1, 0), (2, 1)}
    assert {r["doc_id"] for r in decontamination.drop_leaks(texts, benchmark).collect()} == {3, 4}


def test_empty_tables_give_empty_results(docs):
    none = docs.where("doc_id < 0")
    for job in (
        suffix_dedup.remove_repeats,
        substring_dedup.remove_repeats,
        near_duplicates.similar_documents,
        sharding.shard_by_bytes,
        lambda d: bpe.decode(bpe.encode(d, RANKS), RANKS),
        lambda d: toxicity.score(d, toxicity.SentenceModel({}, -5.0)),
        lambda d: personal_data.find(d, personal_data.fit([])),
    ):
        assert job(none).count() == 0
