"""Exact and near duplicates, of texts and of embeddings, against brute force."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import embeddings, near_dedup
from starmart.llm.exact_dedup import drop_duplicates, mark_duplicates
from starmart.llm.graph import in_blocks
from starmart.session import scratch_dir
from rows import frame, words


def test_exact_groups(spark, odd_docs, no_docs):
    texts = [(r["doc_id"], r["text"] or "") for r in odd_docs.collect()]
    for keep, best in (("largest", max), ("smallest", min)):
        rows = mark_duplicates(odd_docs.repartition(4), keep).collect()
        assert sorted((r["doc_id"] is None, r["doc_id"] or 0) for r in rows) == sorted((i is None, i or 0) for i, _ in texts)
        kept = {}
        for r in rows:
            same = [i for i, t in texts if hashlib.sha256(t.encode()).hexdigest() == r["text_sha256"]]
            assert r["group_size"] == len(same) and r["keep_id"] == best(i for i in same if i is not None)
            kept[r["text_sha256"]] = kept.get(r["text_sha256"], 0) + r["kept"]
        assert set(kept.values()) == {1}
    assert mark_duplicates(no_docs).count() == 0


def test_exact_merge_over_many_runs(spark):
    docs = spark.range(3000, numPartitions=70).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "hot").otherwise((F.col("id") % 500).cast("string")).alias("text"))
    rows = mark_duplicates(docs).where("kept").collect()
    assert {r["doc_id"]: r["group_size"] for r in rows}[2997] == 1000
    assert len(rows) == 501


def stored(spark, docs):
    path = scratch_dir(spark, "docs")
    docs.write.parquet(path)
    return spark.read.parquet(path)


def test_dropping_keeps_one_whole_row(spark, odd_docs):
    docs = stored(spark, odd_docs)
    for drop, left in ((drop_duplicates, 6), (near_dedup.drop_near_duplicates, 7)):
        kept = drop(docs)
        assert kept.columns == docs.columns
        assert kept.where("text = 'one text'").count() == 1
        assert kept.count() == left


def similarity(a, b):
    found = [{tuple(t[i : i + 5]) for i in range(len(t) - 4)} for t in (a, b)]
    return len(found[0] & found[1]) / len(found[0] | found[1])


def test_near_groups(spark):
    """Copies with more and more changed words join their original exactly from the threshold on."""
    draw, texts = random.Random(5), []
    for k in range(30):
        base = words(k, 300)
        texts.append(base)
        for changes in (1, 3, 5, 12, 40):
            copy = list(base)
            for at in draw.sample(range(300), changes):
                copy[at] = "changed%d" % draw.randrange(10**9)
            texts.append(copy)
    docs = frame(spark, [(i, " ".join(t), "en") for i, t in enumerate(texts)])
    group = {r["doc_id"]: r["group_id"] for r in near_dedup.mark_near_duplicates(stored(spark, docs)).collect()}
    for i, t in enumerate(texts):
        found = similarity(texts[i - i % 6], t)
        if found >= 0.82:
            assert group[i] == i - i % 6
        if found < 0.6:
            assert group[i] == i


def test_near_groups_of_a_large_family(spark):
    """Copies that are only near their original stay with it when a third of all texts are copies."""
    draw, base = random.Random(5), words(0, 300)
    texts = [base]
    for k in range(99):
        copy = list(base)
        for at in range(draw.randrange(5, 45), 295, 50):
            copy[at] = f"changed{k}at{at}"
        texts.append(copy)
    assert all(0.8 <= similarity(base, t) < 0.85 for t in texts[1:])
    docs = frame(spark, [(i, " ".join(t), "en") for i, t in enumerate(texts + [words(k, 300) for k in range(1, 201)])])
    group = {r["doc_id"]: r["group_id"] for r in near_dedup.mark_near_duplicates(stored(spark, docs)).collect()}
    assert group == {i: 0 if i < 100 else i for i in range(300)}


def test_near_groups_of_odd_rows(spark, odd_docs, no_docs):
    rows = near_dedup.mark_near_duplicates(odd_docs).collect()
    assert len(rows) == 10 and sum(r["kept"] for r in rows) == 7
    assert near_dedup.mark_near_duplicates(no_docs).count() == 0


@pytest.mark.parametrize("n", [1, 2, 10, 11, 25, 95])
def test_all_rows_of_a_key_meet_once(spark, n):
    rows = in_blocks(spark.range(n).withColumn("key", F.lit(1)), ["key"], "id", 10).collect()
    blocks, met = {}, {}
    for r in rows:
        blocks.setdefault((r["part_a"], r["part_b"]), []).append(r)
    for block in blocks.values():
        for a in block:
            for b in block:
                if a["id"] < b["id"] and (a["own"] != b["own"] or a["pairs"]):
                    met[a["id"], b["id"]] = met.get((a["id"], b["id"]), 0) + 1
    assert met == {(a, b): 1 for a in range(n) for b in range(a + 1, n)}


def test_linked_embeddings_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK", 16)
    random_, rows = np.random.default_rng(1), []
    for _ in range(60):
        centre = random_.normal(size=32)
        rows += [centre + random_.normal(size=32) * 0.25 for _ in range(random_.integers(1, 9))]
    rows += [rows[0], rows[0] * 2]
    unit = np.stack([r / np.linalg.norm(r) for r in rows])
    near = unit @ unit.T >= 0.9
    table = [(i, [float(x) for x in r], 3, 9) for i, r in enumerate(rows)]
    odd = [None, [0.0] * 32, [float("nan")] * 32, [1.0] * 5, [None] * 32, []]
    # Vectors of another length link among themselves.
    table += [(2000 + i, v, None, 9) for i, v in enumerate([[1.0, 2.0], [2.0, 4.0], [2.0, -1.0]])]
    table += [(1000 + i, v, None, 9) for i, v in enumerate(odd)] + [(None, None, 1, 9)]
    schema = "vec_id long, embedding array<double>, label int, n long"
    found = {r["vec_id"]: r for r in embeddings.link_vectors(spark.createDataFrame(table, schema)).collect()}
    assert len(found) == len(table)
    links = sum(found[i]["n_links"] for i in range(len(rows)))
    assert links >= 0.98 * (near.sum() - len(rows))
    assert all(found[i]["n_links"] <= near[i].sum() - 1 for i in range(len(rows)))
    assert all(found[1000 + i]["n_links"] == 0 and found[1000 + i]["kept"] for i in range(len(odd)))
    assert [found[i]["component_id"] for i in (2000, 2001, 2002)] == [2000, 2000, 2002]
    assert embeddings.link_vectors(spark.createDataFrame([], schema)).count() == 0
