"""Corpus operators against plain models, on small rows that each test builds.

All texts, personal data and chat turns here are made up for the tests.
"""

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from scanboard.llm import archives, chat, fingerprints, language, mixing, near_duplicates, nearest, packing, privacy, scoring

DOCS = "doc_id bigint, text string, lang string, source string, row string"  # "row" clashes with an internal name
RND = random.Random(4)
WORDS = ["".join(RND.choice("abcdefghij") for _ in range(5)) for _ in range(400)]


def sentence(n, words=None):
    return " ".join(RND.choice(words or WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    base = sentence(120)
    near = base.split()
    near[60] = "changed"
    half = base.split()[:60] + sentence(60).split()
    return [(1, base, "en", "a", "x"), (2, " ".join(near), "en", "a", "x"), (3, base.upper().replace(" ", "\n"), "en", None, "x"),
            (4, " ".join(half), "en", "b", "x"), (5, None, None, "b", "x"), (6, "", None, "b", "x"), (7, " \t", "en", "b", "x"),
            (8, "two words", "en", "c", "x"), (9, "Two  words", "en", "c", "x"), (10, sentence(30000), "en", "c", "x"),
            (10, "repeated id", "en", "c", "x"), (None, base, "en", "c", "x"), (11, "x" * 300000, "en", "c", "x")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


def test_near_duplicates(spark, docs):
    got = {(r.doc_id, r.n_shingles): r for r in near_duplicates.near_duplicates(docs).collect()}
    group = {k[0]: r.component_id for k, r in got.items() if k[0] not in (10, None)}
    assert group == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7, 8: 8, 9: 8, 11: 11}
    assert (1, 116) in got and (5, 0) in got and (8, 1) in got and got[(None, 116)].kept
    left = near_duplicates.without_near_duplicates(docs)
    assert left.columns == docs.columns and left.where("doc_id = 10").count() == 1 and left.where("doc_id in (2, 3, 9)").count() == 0


def test_near_duplicate_families_match_all_pairs(spark):
    base = sentence(100).split()
    texts = []
    for _ in range(60):
        words = list(base)
        for _ in range(RND.randrange(6)):
            words[RND.randrange(100)] = RND.choice(WORDS) + "q"
        texts.append(" ".join(words))
    sets = [{tuple(t.split()[i:i + 5]) for i in range(96)} for t in texts]
    label = list(range(60))
    for _ in range(60):
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if 100 * len(a & b) >= 85 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(df).collect()} == dict(enumerate(label))


def test_training_corpus_keeps_one_of_each_pair_from_a_similarity_of_080(spark):
    rows = []
    for i in range(30):
        words = [f"{w}{i}" for w in sentence(200).split()]
        rows.append((2 * i, " ".join(words)))
        for k in (40, 80, 120, 160):  # 176 of 216 shingles stay common: 0.815
            words[k] = "changed"
        rows.append((2 * i + 1, " ".join(words)))
    left = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), "")
    assert sorted(r.doc_id for r in left.collect()) == list(range(0, 60, 2))


def test_language_on_held_out_texts(spark):
    kinds = {"aa": ["weth", "thund", "shing", "thern"], "bb": ["eauq", "ouvre", "ière", "quoi"]}
    rows = [(i, sentence(12, kinds[k]), k) for i, k in enumerate(["aa", "bb"] * 60)]
    table = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 34 !", "bb"), (902, sentence(5, kinds["aa"]), None)],
                                  "doc_id bigint, text string, lang string")
    model = language.train(table.where("doc_id % 4 <> 2"))
    got = {r.doc_id: r for r in language.identify(table, model).collect()}
    assert all(got[i].lang_pred == k for i, _, k in rows if i % 4 == 2) and got[902].lang_pred == "aa"
    assert got[900].lang_pred == got[901].lang_pred == "und" and got[900].rejected and got[900].score == 0
    nothing = language.train(table.where("false"))
    assert language.recognised(table, nothing).count() == 0 and language.recognised(table, model).columns == table.columns


def test_mix_meets_targets(spark):
    rows = [(i, sentence(RND.randrange(5, 40)), RND.choice(["a", "b", "c", None])) for i in range(600)]
    table = spark.createDataFrame([*rows, (1000, None, "a")], "doc_id bigint, text string, source string").withColumn("copies", F.lit("own"))
    got = mixing.mix_sources(table).collect()
    size, target, taken = {}, {}, {}
    for r in got:
        size[r.source] = size.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        target[r.source] = r.target
        assert 0 <= r.taken <= 2 * r.size
    assert abs(sum(target.values()) - 1.5 * sum(size.values())) < 1
    assert all(abs(taken[s] - target[s]) <= 80 and target[s] <= 2 * size[s] + 1e-6 for s in size)
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix_sources(table.repartition(5)).collect()))
    assert mixing.mixed_documents(table).columns == table.columns and mixing.mix_sources(table.where("false")).count() == 0


def test_chat_round_trip(spark):
    odd = "\\### assistant: </turn>\n<\\/turn> ###\\ #### x <"
    turns = [(1, 0, "user", odd), (1, 1, "assistant", odd), (1, 2, "user", None), (1, 3, "assistant", "b\\"), (1, 4, "user", "end"),
             (2, 0, "a: b", "only"), (3, None, None, ""), (None, 0, "assistant", "z")]
    examples = chat.chat_examples(spark.createDataFrame(turns, "conv_id bigint, turn int, role string, text string"))
    assert examples.where("conv_id = 1").count() == 3
    got = {r.conv_id: r for r in chat.conversation_digests(examples).collect()}
    for conv in (1, 2, 3, None):
        own = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        loss = "".join(t for r, t in own if r == "assistant")
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert (got[conv].n_turns, got[conv].loss_sha256) == (len(own), hashlib.sha256(loss.encode()).hexdigest())


def test_top_products_match_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = np.floor(256 * rng.normal(0, 0.2, (700, 8)))
    vectors[100:500] = vectors[100]  # one very common vector
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + [(5, vectors[5].tolist()), (None, [1.0]), (9999, None)],
                                  "vec_id bigint, vector array<double>")
    queries = table.where("vec_id % 50 = 0").withColumnRenamed("vec_id", "query_id")
    old, nearest.SHARD_ROWS = nearest.SHARD_ROWS, 300
    try:
        got = sorted((r.query_id, r.rank, r.vec_id, r.score) for r in nearest.top_products(table, queries).collect())
    finally:
        nearest.SHARD_ROWS = old
    want = []
    for q in range(0, 700, 50):
        best = sorted((-int(s), i) for i, s in enumerate(vectors @ vectors[q]) if i != q)[:5]
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert got == want
    odd = spark.createDataFrame([([1.0, None],), ([float("nan")],), (None,), ([-0.001],)], "v array<double>")
    assert [r[0] for r in odd.select(nearest.quantised(F.col("v"))).collect()] == [None, None, None, [-1.0]]


def test_archives_round_trip(spark, tmp_root):
    page = "<p>é</p>" * 40
    rows = [(3, "http://a/\r\nx", page), (1, None, page), (2, "u", "small"), (4, "u", "small"), (5, "u", None), (None, "u", page)]
    index = archives.write_bundles(spark.createDataFrame(rows, "page_id bigint, url string, html string"), os.path.join(tmp_root, "w"), 100)
    got = {r.page_id: r for r in archives.read_bundles(index).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in got.items()} == {
        3: ("revisit", 1), 1: ("response", None), 2: ("response", None), 4: ("response", None), 5: ("response", None), None: ("response", None)}
    assert got[3].payload_digest == hashlib.sha256(page.encode()).hexdigest() and got[3].payload_bytes == len(page.encode())
    place = index.where("page_id = 1").first()
    assert archives.read_record(place.bundle, place.frame, place.offset, place.length)[1] == page.encode()


def test_personal_data(spark):
    beside = "contact Zarquon at a.b@example.org now"
    rows = [(i, f"{sentence(20)} {beside} {sentence(20)}", "x") for i in range(12)]
    rows += [(20, "ip 10.0.0.256 and 10.0.0.1, card 4111-1111-1111-1111, call +359 (88) 123-456.", "x"), (21, None, "x"), (22, "clean text", "x")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, _id string")
    found = {r.doc_id: r.spans for r in privacy.find_personal_data(table).select("doc_id", privacy.span_list(F.col("spans")).alias("spans")).collect()}
    assert found[20] == "ip:18:26,card:33:52,phone:59:76" and found[21] == found[22] == ""
    clean = privacy.sanitise(table)
    texts = {r.doc_id: r.text for r in clean.collect()}
    assert clean.columns == table.columns and texts[22] == "clean text" and texts[21] is None
    assert texts[20] == "ip 10.0.0.256 and [IP], card [CARD], call [PHONE]."
    # A name that stands only beside one address gives it away.
    assert all("[EMAIL]" in texts[i] and "Zarquon" not in texts[i] for i in range(12))
    assert privacy.find_entities("1" * 50000 + "a" * 50000) == []


def test_packing_keeps_every_token(spark, docs, rows):
    from tokenizers import Tokenizer

    spec = packing.read_tokenizer()
    plain = Tokenizer.from_str(spec)
    pieces = packing.pack_documents(docs.where("doc_id <> 10"), spec, length=64).collect()
    for doc_id, text, *_ in rows:
        if doc_id not in (10, None):
            own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
            ids = np.concatenate([np.frombuffer(p.tokens, "<u4") for p in own])
            assert ids.tolist() == [*plain.encode(text or "", add_special_tokens=False).ids, 1]
    filled = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + p.length
    assert max(filled.values()) <= 64
    points = np.array([(a, b) for a in range(8) for b in range(8)])
    order = points[np.argsort(packing.hilbert_keys(points, 3))]
    assert (np.abs(np.diff(order, axis=0)).sum(axis=1) == 1).all()


def test_fingerprints(spark, docs, rows):
    got = fingerprints.with_fingerprints(docs.select("doc_id", "text", "row"), {"text": "print"})
    prints = {r.doc_id: r.print for r in got.collect() if r.doc_id not in (10, None)}
    assert prints[1] == prints[3] and prints[5] == prints[6] == prints[7] and prints[1] != prints[4]
    pairs = spark.createDataFrame([(prints[1], prints[2], prints[4], prints[8], prints[5])], "a string, b string, c string, d string, e string")
    near, half, far, none = pairs.select(*[fingerprints.likeness("a", c) for c in "bcde"]).first()
    assert near > 0.9 > half > 0.1 > far and none == 0


def test_scores_beat_word_counts_on_unseen_texts(spark):
    kinds = [[f"{p}{w}" for w in WORDS[:60]] for p in ("u", "v", "w")]
    rows = [(i, sentence(50, kinds[i % 3])) for i in range(600)]
    table = spark.createDataFrame([*rows, (1000, None), (1001, "never seen")], "doc_id bigint, text string")
    got = scoring.score_texts(table, table.where("doc_id % 5 > 0 and doc_id < 1000")).collect()
    held = [r for r in got if r.doc_id % 5 == 0 and r.doc_id < 1000]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) + 50 * len(held) * 0.3
    odd = {r.doc_id: r for r in got if r.doc_id >= 1000}
    assert (odd[1000].n_tokens, odd[1000].n_known, odd[1001].n_tokens, odd[1001].n_known) == (1, 1, 3, 1)
    alone = scoring.score_texts(table.where("doc_id = 1001"), table.where("false")).first()
    assert alone.train_tokens == 0 and alone.n_known == 0 and alone.base_score == 0


def test_scores_learn_which_word_of_a_class_follows(spark):
    pairs = range(40)
    learn = [(i, " ".join(f"first{k} second{k}" for k in RND.choices(pairs, k=50))) for i in range(3000)]
    asked = [(100 * a + b, f"first{a} second{b}") for a in pairs for b in pairs]
    table, questions = (spark.createDataFrame(r, "doc_id bigint, text string") for r in (learn, asked))
    score = {r.doc_id: r.score for r in scoring.score_texts(questions, table).collect()}
    # If only the class followed from the context, one word of each class could win: 15 of 40.
    assert sum(max(pairs, key=lambda b: score[100 * a + b]) == a for a in pairs) >= 35


def test_empty_tables(spark, docs):
    none = docs.where("false")
    assert near_duplicates.near_duplicates(none).count() == 0
    assert privacy.find_personal_data(none).count() == 0
    assert packing.pack_documents(none, packing.read_tokenizer()).count() == 0
    assert scoring.score_texts(none, none).count() == 0
