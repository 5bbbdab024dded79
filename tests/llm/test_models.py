"""Classifiers on held-out rows, language model scores by hand, pseudonyms and URL rules."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from starmart.llm import language, language_model, pseudonyms, toxicity, urls
from rows import frame, words


def test_languages_of_odd_rows(odd_docs, no_docs):
    rows = language.identify(odd_docs).collect()
    assert len(rows) == 10
    assert all(r["lang_pred"] == "und" for r in rows if r["doc_id"] in (3, 4, 6, 7))
    assert language.identify(no_docs).count() == 0
    assert language.drop_unrecognized(odd_docs).columns == odd_docs.columns


def test_toxicity_is_learned(spark, no_docs):
    # Made-up insult among made-up words.
    texts = [" ".join(words(k, 40) + ["grumblehead"] * (k % 3 == 0)) for k in range(600)]
    docs = frame(spark, [(k, t, "en") for k, t in enumerate(texts)] + [(None, None, None)])
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(600)] + [(5, None)], "doc_id long, toxic int")
    rows = [r for r in toxicity.rate(docs, labels).collect() if r["held_out"]]
    assert sum(r["predicted"] == (r["doc_id"] % 3 == 0) for r in rows) >= 0.95 * len(rows) > 0
    assert {r["score"] for r in toxicity.rate(docs, labels.limit(0)).collect()} == {0.5}
    assert toxicity.rate(no_docs, labels).count() == 0


def test_base_scores_by_hand(odd_docs, no_docs):
    def tokens(text):
        return (text or "").encode().lower().split() + [b""]

    rows = odd_docs.collect()
    counts = Counter()
    for r in rows:
        if zlib.crc32(str(r["doc_id"]).encode()) % 5 != 1 or r["doc_id"] is None:
            counts.update(tokens(r["text"]))
    n, kinds = sum(counts.values()), len(counts)
    wanted = sorted(sum(math.log10((counts[t] + 0.5) / (n + 0.5 * (kinds + 1))) for t in tokens(r["text"])) for r in rows)
    found = language_model.score(odd_docs).collect()
    assert sorted(r["base_score"] for r in found) == pytest.approx(wanted)
    assert all(r["train_tokens"] == n and r["score"] < 0 for r in found)
    assert language_model.score(no_docs).count() == 0


def test_pseudonyms_keep_formats(spark, odd_docs):
    key = b"test"
    assert sorted(pseudonyms.permute(i, 1000, key, "t") for i in range(1000)) == list(range(1000))
    # Made-up personal data; the second card number has a wrong check digit.
    text = "pay 4111111111111111 or 4111111111111112, +1 (555) 010-0199 1.2.3.4 on 2020-02-30 and 2020-02-29, a.b7@mail.example"
    docs = frame(spark, [(1, text, "en"), (2, "card 4111 1111 1111 1111.", "en")])
    first, second = [r["text"] for r in pseudonyms.pseudonymize(docs, "test").orderBy("doc_id").collect()]
    new = first.split()[1]
    assert new != "4111111111111111" and pseudonyms.check_digit(new[:-1]) == new[-1]
    assert second.replace(" ", "") == f"card{new}."
    assert "4111111111111112" in first and "2020-02-30" in first
    assert not any(x in first for x in ("010-0199", "1.2.3.4", "2020-02-29", "a.b7@"))
    assert pseudonyms.pseudonymize(odd_docs, "test").collect() == odd_docs.collect()


def test_more_formats_of_personal_data(spark):
    # Made-up values, all written with spaces or separators as people do.
    account = f"GB{pseudonyms.account_check('GB', 'NWBK60161331926819')} NWBK 6016 1331 9268 19"
    values = ["12/31/1980", "31-12-1980", "josé@x.example", "020 7946 0958", "555 010 0199", account, "078-05-1120",
              "2001:db8::ff00:42:8329"]
    harmless = ["12:30:45", "GB00 NWBK 6016 1331 9268 19", "31/31/1980", "1 000 000 people", "std::vector", "12/2020"]
    texts = [f"see {v}, or ask" for v in values] + [f"{account} LONDON"] + [f"see {h} there" for h in harmless]
    docs = frame(spark, [(i, t, "en") for i, t in enumerate(texts)])
    found = [r["text"] for r in pseudonyms.pseudonymize(docs, "k" * 70 + "a").orderBy("doc_id").collect()]
    for v, text in zip(values, found):
        assert v not in text and text.startswith("see ") and text.endswith(", or ask")
    new = found[5][4:-8]
    assert pseudonyms.account_check("GB", new.replace(" ", "")[4:]) == new[2:4] and found[8] == f"{new} LONDON"
    assert int(found[0][7:9]) > 12
    assert found[9:] == texts[9:]
    other = [r["text"] for r in pseudonyms.pseudonymize(docs, "k" * 70 + "b").orderBy("doc_id").collect()]
    fresh = [r["text"] for r in pseudonyms.pseudonymize(docs).orderBy("doc_id").collect()]
    assert all(len({a, b, c}) == 3 for a, b, c in zip(found[:9], other, fresh))


def test_languages_of_held_out_texts(spark):
    """Made-up languages: words from different letters."""
    alphabets = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "жзийклмн"}
    draw = random.Random(1)
    rows = [(i, " ".join("".join(draw.choices(alphabets[lang], k=5)) for _ in range(30)), lang)
            for i in range(300) for lang in [list(alphabets)[i % 3]]]
    docs = frame(spark, rows + [(900, "x² ½ Ⅷ ٣", "aa"), (901, "²", None)])
    found = {r["doc_id"]: r for r in language.identify(docs).collect()}
    held_out = [(i, lang) for i, _, lang in rows if found[i]["held_out"]]
    assert len(held_out) > 50 and all(found[i]["lang_pred"] == lang for i, lang in held_out)
    assert found[900]["lang_pred"] != "und" and found[901]["lang_pred"] == "und"


def test_model_scores_are_probabilities_and_beat_counts(spark):
    shares = np.full(language_model.CLASSES, 1 / language_model.CLASSES)
    model = language_model.LogBilinear.fresh(shares)
    texts = [np.append([3, 1, 4, 1, 5], last) for last in range(language_model.CLASSES)]
    scores = model.scores(np.concatenate(texts), np.arange(len(texts) + 1) * 6)
    assert np.exp(scores[5::6]).sum() == pytest.approx(1, abs=1e-4)
    # Made-up texts in which each word decides the next.
    few, draw = words(1, 30), random.Random(1)
    starts = [draw.randrange(30) for _ in range(600)]
    docs = frame(spark, [(i, " ".join(few[(s + 7 * k) % 30] for k in range(60)), "en") for i, s in enumerate(starts)])
    rows = [r for r in language_model.score(docs).collect() if r["held_out"]]
    assert len(rows) > 80 and all(r["score"] > r["base_score"] + 20 for r in rows)


def test_every_token_is_learned():
    shares = np.full(language_model.CLASSES, 1 / language_model.CLASSES)
    model = language_model.LogBilinear.fresh(shares)
    seen = language_model.LogBilinear(np.zeros_like(model.flat))
    classes = np.arange(200)
    assert model.train(classes, np.array([0, 120, 200]), shares, seen, np.random.default_rng(1)) == 200


@pytest.mark.parametrize("card", ["5500 0000 0000 0004", "4111-1111-1111-1111", "4111111111111111", "3782 822463 10005", "6304 0000 0000 0000 000"])
def test_card_numbers_beside_other_numbers(spark, card):
    # Well-known test numbers and a made-up long one, with made-up neighbours.
    digits = card.replace(" ", "").replace("-", "")
    card = card[:-1] + pseudonyms.check_digit(digits[:-1])
    beside = ["{}", "{} 12/27", "{} 11/29", "{} 123", "{} 7", "7 {}", "12 {} 345", "2024 {}", "{} 10.20.30.40", "{} 24.12.2024",
              "{} 2024-12-24", "+49 170 1234567 {}", "1 2 3 4 5 {} 6 7 8 9"]
    docs = frame(spark, [(i, t.format(card), "en") for i, t in enumerate(beside)])
    found = [r["text"] for r in pseudonyms.pseudonymize(docs, "test").orderBy("doc_id").collect()]
    new = found[0]
    assert new != card and pseudonyms.check_digit("".join(filter(str.isdigit, new))[:-1]) == new[-1]
    for t, text in zip(beside, found):
        assert new in text
        personal = [x for x in ("10.20.30.40", "24.12.2024", "2024-12-24", "1234567") if x in t]
        assert not any(x in text for x in personal)
        assert personal or text == t.format(new)


def test_url_rules(spark):
    pages = spark.createDataFrame([
        (1, "http://A.Example.com/en/1?x=1"), (2, "https://www.example.com/en/2"), (3, "http://b.net/fr/#x"),
        (4, "http://notcom/"), (5, None), (6, "no address"), (7, "http://x.com"), (8, "http://x.com/a/b"),
    ], "page_id long, url string")
    found = {r["page_id"]: (r["host"], r["path"], r["rule"]) for r in urls.judge(pages).collect()}
    assert found == {
        1: ("a.example.com", "/en/1", "example.com/en/"), 2: ("www.example.com", "/en/2", "www.example.com/en/"),
        3: ("b.net", "/fr/", "net/fr/"), 4: ("notcom", "/", None), 5: ("", "", None), 6: ("", "", None),
        7: ("x.com", "", None), 8: ("x.com", "/a/b", "com/"),
    }
    assert urls.judge(pages.limit(0)).count() == 0
