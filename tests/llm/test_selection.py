"""Quality verdicts, ranked search and whitening against brute force."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import quality, search, whitening
from rows import frame, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_counts(text):
    found, places = WORD.findall(text), defaultdict(list)
    for i in range(len(found) - 7):
        places[tuple(found[i : i + 8])].append(i)
    repeated = {j for at in places.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_plain_counts_equal_brute_force(spark, odd_docs):
    draw, texts = random.Random(4), []
    for k in range(60):
        few = words(k, 4)
        texts.append("".join(draw.choice(few) + draw.choice([" ", "\n", "\t", " # ", "é\x0b", "\x1c"]) for _ in range(k * 2)))
    texts += [" ".join(words(1, 12) * 2), "a " * 9, "a " * 8, "a b c d e f g h", "\n\n x\n x\n"]
    docs = odd_docs.unionByName(frame(spark, [(100 + i, t, "en") for i, t in enumerate(texts)]))
    wanted = Counter((r["doc_id"], *plain_counts(r["text"] or "")) for r in docs.collect())
    rows = quality.judge(docs, spark.createDataFrame([], "doc_id long, quality int")).collect()
    assert Counter(tuple(r)[:6] for r in rows) == wanted
    for r in rows:
        assert r["base_failed"] == (r["n_words"] < 20 or 100 * r["n_repeat_words"] > 30 * r["n_words"])
        assert r["kept"] == (not r["base_failed"]) and abs(r["log_ratio"]) < 1e-9


def test_texts_unlike_trusted_ones_go(spark, no_docs):
    """Made-up prose from 200 words is trusted; a third of the texts use other words."""
    draw, good, bad = random.Random(2), words(1, 200), words(2, 200)
    docs = frame(spark, [(k, " ".join(draw.choices(bad if k % 3 == 0 else good, k=150)), "en") for k in range(3000)])
    labels = spark.createDataFrame(
        [(k, int(k % 3 > 0)) for k in range(0, 3000, 2)] + [(1, 1), (1, 1), (2, None), (9999, 1)], "doc_id long, quality int"
    )
    rows = quality.judge(docs, labels).collect()
    assert all(r["kept"] == (r["doc_id"] % 3 > 0) for r in rows) and len(rows) == 3000
    assert quality.judge(no_docs, labels).count() == 0


def ranked(docs, items, top):
    """The same ranking, text by text."""
    lower = {c: c + 32 for c in range(65, 91)}
    counts = [(i, Counter(TERM.findall((t or "").translate(lower)))) for i, t in docs]
    counts = [(i, c) for i, c in counts if c]
    total, found = sum(sum(c.values()) for _, c in counts), Counter(t for _, c in counts for t in c)
    for item, text in items:
        scores = []
        for i, c in counts:
            m = 75 + 25 * sum(c.values()) * len(counts) // total
            score = sum(
                math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * found[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                for t in TERM.findall((text or "").translate(lower))
            )
            scores.append((-score, i is None, i))
        for place, (score, _, i) in enumerate(sorted(s for s in scores if s[0] < 0)[:top]):
            yield item, place + 1, i, -score


def test_search_equals_brute_force(spark, odd_docs, no_docs, monkeypatch):
    draw, few = random.Random(3), words(3, 60)
    copies = [" ".join(draw.choices(few, k=n)) for n in (5, 5, 40, 200)]
    rows = [(1000 + i, draw.choice(copies) if i % 3 == 0 else " ".join(draw.choices(few, k=draw.randint(0, 50))), "en") for i in range(300)]
    docs = odd_docs.where("doc_id is not null").unionByName(frame(spark, rows))
    docs = docs.dropDuplicates(["doc_id"]).unionByName(frame(spark, [(None, copies[0], None)])).repartition(5)
    items = [(i, " ".join(draw.choices(few, k=8)).upper()) for i in range(20)]
    items += [(50, copies[0]), (51, None), (52, ""), (53, "?!"), (54, "unknownword"), (None, few[0]), (55, "žluťoučký 漢字 text")]
    table = spark.createDataFrame([(*i, 1) for i in items] + [(50, copies[0], 1)], "item_id int, text string, rank int")
    wanted = Counter(ranked([(r["doc_id"], r["text"]) for r in docs.collect()], items, 7))
    assert Counter(map(tuple, search.rank_documents(docs, table, 7).collect())) == wanted
    monkeypatch.setattr(search, "PASS_BYTES", 400)
    assert Counter(map(tuple, search.rank_documents(docs, table, 7).collect())) == wanted
    assert search.rank_documents(no_docs, table).count() == 0
    assert search.rank_documents(docs, table.limit(0)).count() == 0


def test_whitening_equals_direct_decomposition(spark):
    draw = np.random.default_rng(5)
    vectors = (draw.normal(size=(400, 24)) * np.linspace(2, 0.2, 24)) @ np.linalg.qr(draw.normal(size=(24, 24)))[0]
    table = [(i, v.tolist(), 1, "x") for i, v in enumerate(vectors)] + [(1000 + i, vectors[0].tolist(), 1, "x") for i in range(300)]
    odd = [None, [None] * 24, [float("nan")] * 24, [float("inf")] * 24, []]
    schema = "vec_id long, embedding array<double>, n int, x string"
    odd = spark.createDataFrame([(5000 + i, v, None, None) for i, v in enumerate(odd)], schema)
    rows = whitening.whiten(spark.createDataFrame(table, schema).unionByName(odd).repartition(6)).collect()
    x = np.floor(np.array([t[1] for t in table]) * 256).astype(int)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    found = {(r["vec_id"], r["component"]): r for r in rows}
    assert len(found) == len(rows) == 4 * len(table)
    for k in range(4):
        mine = np.array([found[t[0], k + 1]["whitened"] for t in table])
        theirs = (x - sums / n) @ axes[:, -1 - k] / np.sqrt(values[-1 - k])
        assert min(np.abs(mine - theirs).max(), np.abs(mine + theirs).max()) < 1e-9
        assert found[0, k + 1]["explained"] == pytest.approx(values[-1 - k] / values.sum())
    for i, t in enumerate(table):
        assert found[t[0], 1]["deviation"] == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[i], sums))
    assert rows[0]["n"] == 400 and rows[0]["identity_error"] < 1e-9


def test_whitening_with_little_variation(spark):
    def components(vectors):
        rows = whitening.whiten(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")).collect()
        return Counter(r["vec_id"] for r in rows)

    assert components([]) == components([[1.0, 2.0]]) == components([[1.0, 2.0]] * 5) == {}
    # Two directions among three entries, and vectors of another length.
    assert components([[1.0, 0.0, 1.0], [0.0, 1.0, 1.0], [0.0, 0.0, 1.0], [1.0], [2.0]]) == {0: 2, 1: 2, 2: 2, 3: 1, 4: 1}


def test_large_deviations_are_exact():
    x = np.array([[3 << 40, 1], [0, 5]])
    assert whitening.deviations(x, 2, [7, 6]) == [None, 65]
    assert whitening.deviations(x // (1 << 20), 2, [0, 0]) == [4 * (3 << 20) ** 2, 0]
