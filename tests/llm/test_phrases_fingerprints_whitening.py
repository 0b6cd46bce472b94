"""Collocations, SimHash groups and whitening against plain models, on small rows that each test builds."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from scanboard.llm import archives, collocations, privacy, whitening

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def model_collocations(rows, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n\v\f\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts[lang or "und"].update(zip(*[words[k:] for k in range(size)]))
    out = []
    for lang, of in counts.items():
        phrases = {p: a for p, a in of.items() if len(p) > 1 and a >= least}
        inner = {q for p, a in phrases.items() if len(p) == 3 for q in (p[:2], p[1:]) if 2 * a >= of[q]}
        scored = []
        for p, a in phrases.items():
            if p not in inner:
                score, k = min((1000000 * a * a // (of[p[:k]] * of[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), of[p[:k]], of[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, totals[lang], -s)
                for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top])]
    return sorted(out)


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(8)
    words = ["The", "of", "é", "日本", "new", "york", "a\xa0b", *"bcdefghij"]
    weights = [60, 30, 20, 10, 9, 8, 7, *range(9, 0, -1)]
    rows = [("".join(w + rnd.choice([" ", " ", "\t ", " ", ", ", "\n"]) for w in rnd.choices(words, weights, k=rnd.randrange(90))),
             rnd.choice(["en", "fr", None])) for _ in range(60)]
    return rows + [rows[0]] * 3 + [(None, "en"), ("", None), (" \t.", "de"), ("New York " * 4000, "en"), ("x", "und")]


@pytest.mark.parametrize("ranked", [1 << 20, 8])
def test_collocations(spark, texts, ranked, monkeypatch):
    monkeypatch.setattr(collocations, "RANKS", ranked)  # with few ranks, most phrases are counted by their keys
    table = spark.createDataFrame([(*r, 1) for r in texts], "text string, lang string, n int").repartition(3)
    got = sorted(tuple(r) for r in collocations.collocations(table, least=5, top=12).collect())
    assert got == model_collocations(texts, 5, 12)
    assert collocations.collocations(table.where("false")).collect() == []


def test_tiles_count_each_pair_once():
    rng = np.random.default_rng(3)
    left, right = (np.minimum(rng.geometric(0.002, 400_000), collocations.RANKS - 1) for _ in range(2))
    left[:1000] = -left[:1000]  # units without a rank
    tiles = collocations.PairTiles()
    found = [*tiles.add(left[:200_000], right[:200_000]), *tiles.add(left[200_000:], right[200_000:]), *tiles.rest()]
    got = Counter()
    for a, b, n in found:
        for x, y, m in zip(a.tolist(), b.tolist(), n.tolist()):
            got[x, y] += m
    assert tiles.dense and got == Counter(zip(left.tolist(), right.tolist()))


def model_fingerprint(text):
    words = re.findall("[^ \t\n\v\f\r]+", (text or "").translate(LOWER))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values):
    label = list(range(len(values)))
    while True:
        new = [min(label[j] for j, w in enumerate(values) if (v ^ w).bit_count() <= 2) for v in values]
        if new == label:
            return label
        label = new


def graded(rng):
    return rng.normal(size=(200, 24)) * np.logspace(0, -8, 24)


CASES = {
    "graded": graded, "equal": lambda rng: np.eye(24), "few": lambda rng: rng.normal(size=(3, 24)),
    "repeated": lambda rng: np.repeat(rng.normal(size=(90, 6)), 4, axis=1), "zero": lambda rng: np.zeros((9, 24)),
    "close": lambda rng: np.linalg.qr(rng.normal(size=(90, 24)))[0] * (1 + 1e-11 * np.arange(24)) @ np.linalg.qr(rng.normal(size=(24, 24)))[0],
}


@pytest.mark.parametrize("name", CASES)
def test_principal_directions(name):
    rows = CASES[name](np.random.default_rng(1))
    r = np.linalg.qr(rows, mode="r")
    r = np.concatenate([r, np.zeros((24 - len(r), 24))])
    values, vectors = whitening.principal_directions(r, 24)
    plain = np.linalg.svd(rows, compute_uv=False) ** 2
    plain = plain[plain > 1e-19 * plain.max()]
    assert len(values) == len(plain) and np.allclose(values, plain, rtol=1e-12 if name != "graded" else 1e-7)
    white = rows @ vectors / np.sqrt(values)
    assert np.abs(white.T @ white - np.eye(len(values))).max(initial=0) < 1e-6


def test_whiten(spark, monkeypatch):
    rng = np.random.default_rng(5)
    x = (rng.normal(size=(300, 6)) * [90, 50, 20, 9, 0, 5]).astype(int) + 1000000
    x[:, 5] = x[:, 0]
    rows = [(i, v.tolist(), "a") for i, v in enumerate(x)] + [(0, x[0].tolist(), "a"), (900, None, "a"), (901, [1], "a")]
    table = spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>, n string").repartition(20)
    monkeypatch.setattr(whitening, "FAN_IN", 3)
    got = whitening.whiten(table, 32).toPandas().sort_values(["vec_id", "component"], kind="stable")
    x = np.concatenate([x[:1], x])
    away = len(x) * x - x.sum(axis=0)
    assert len(got) == 301 * 4 and set(got.n) == {301} and got.identity_error.max() < 1e-9
    assert got.deviation.tolist() == np.repeat((away ** 2).sum(axis=1), 4).tolist()
    e, v = np.linalg.eigh(np.cov(x.T, bias=True))
    plain = (away / len(x)) @ v[:, :1:-1] / np.sqrt(e[:1:-1])
    white = got.whitened.to_numpy()[8:].reshape(-1, 4)  # without the repeated row
    assert np.allclose(np.abs(white), np.abs(plain[2:]), atol=1e-8)
    assert np.allclose(got.explained.tail(4), e[:1:-1] / e.sum())
    for none in (table.where("false"), table.where("vec_id = 1"), table.where("vec_id = 900")):
        assert whitening.whiten(none).collect() == []
    odd = spark.createDataFrame([([1.0, None],), ([float("nan")],), (None,), ([-0.001],)], "v array<double>")
    assert [r[0] for r in odd.select(whitening.quantised(F.col("v"))).collect()] == [None, None, None, [999999]]


def test_personal_data_counts(spark, tmp_root):
    # Addresses and numbers are made up for the test.
    rows = [(1, "a@b.cd and c@d.ef, 1.2.3.4"), (2, "4111 1111 1111 1111, +359 88 123 456"), (3, None), (4, "none")]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{tmp_root}/documents.parquet")
    got = {r.doc_id: (r.n_email, r.n_ip, r.n_card, r.n_phone) for r in privacy.document_personal_data(spark, tmp_root).collect()}
    assert got == {1: (2, 1, 0, 0), 2: (0, 0, 1, 1), 3: (0, 0, 0, 0), 4: (0, 0, 0, 0)}


def test_bundles_are_read_in_many_tasks(spark, tmp_root):
    pages = spark.range(400).selectExpr("id as page_id", "'u' as url", "repeat(cast(id as string), 50) as html").repartition(4)
    index = archives.write_bundles(pages, f"{tmp_root}/w")
    records = archives.read_bundles(index).withColumn("task", F.spark_partition_id()).collect()
    assert len(records) == 400 and len({r.bundle for r in index.collect()}) > 1 and len({r.task for r in records}) > 1
