"""Tokenizing operators against the tokenizer libraries, and packing against its rules."""

from __future__ import annotations

import random

import numpy as np
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.llm.byte_bpe import SPLIT_PATTERN, TreeEncoder, decoder, encode, read_ranks
from starmart.llm.common import tokenizer_path
from starmart.llm.packing import pack, write_buckets
from starmart.session import scratch_dir

WORDS = tokenizer_path("word_bpe_49k.json")
RANKS = tokenizer_path("byte_bpe_multi_50k.tiktoken")
TRICKY = ["don't you'LL 'tis rock'n'roll!'s", "ÀÉß straße ÇA é ΣΑΣ İstanbul", "a1b2 ١٢٣ ½ x²", "名字 тест العربية",
          "end<|endoftext|>", "a b\x1cc d", "..''..--''s", "😀👍🏽", "ª º µ × ÷", "   ", "x" * 5000,
          ".\x7f a.\x01b !\x0b? --\x1f", "".join(map(chr, range(256)))]


def by_document(rows):
    out = {}
    for r in rows:
        out.setdefault(r["doc_id"], []).append(r)
    return out


def test_packed_pieces_hold_the_tokens(spark):
    docs = spark.createDataFrame(list(enumerate([*TRICKY, None, "", " ".join(TRICKY) * 3])), "doc_id long, text string")
    packed = by_document(pack(docs, WORDS, sequence_tokens=64).collect())
    tokenizer = Tokenizer.from_file(WORDS)
    tokenizer.encode_special_tokens = True
    for doc_id, text in docs.collect():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        pieces = sorted(packed[doc_id], key=lambda r: r["start"])
        assert np.frombuffer(b"".join(bytes(r["tokens"]) for r in pieces), dtype="<u4").tolist() == ids
        assert [r["start"] for r in pieces] == np.cumsum([0] + [r["length"] for r in pieces])[:-1].tolist()
        assert all(r["length"] in (1, 2, 4, 8, 16, 32, 64) and r["doc_tokens"] == len(ids) for r in pieces)


def test_packing_odd_rows(spark, odd_docs, no_docs):
    packed = pack(odd_docs, WORDS)
    rows = packed.collect()
    assert len({r["sequence_id"] for r in rows}) == len(rows)
    assert [r["length"] for r in rows if r["doc_id"] == 3] == [1]
    assert pack(no_docs, WORDS).count() == 0
    path = scratch_dir(spark, "buckets")
    write_buckets(packed, path)
    assert spark.read.parquet(f"{path}/length=1").where("doc_id = 3").count() == 1


def library():
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(RANKS), special_tokens={})


def test_byte_bpe_round_trip(spark, odd_docs, no_docs):
    docs = odd_docs.select("text").unionByName(spark.createDataFrame([(t,) for t in TRICKY], "text string"))
    docs = docs.withColumn("doc_id", F.monotonically_increasing_id()).withColumn("ids", F.lit("other"))
    rows = encode(docs, RANKS).withColumn("back", decoder(RANKS)(F.col("ids"))).join(docs.drop("ids"), "doc_id").collect()
    theirs = library()
    assert len(rows) == docs.count()
    for r in rows:
        assert r["ids"] == theirs.encode_ordinary(r["text"] or "")
        assert bytes(r["back"]).decode() == (r["text"] or "")
    assert encode(no_docs, RANKS).count() == 0


TREE, LIBRARY = TreeEncoder(read_ranks(RANKS)), library()


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet="abcdeinorst", min_size=1, max_size=300), st.integers(1, 40))
def test_tree_reduction_equals_direct_merging(letters, repeat):
    for text in (letters, letters[:5] * repeat):
        assert [TREE.ranks[t] for t in TREE.encode(text.encode())] == LIBRARY.encode_ordinary(text)


def test_tree_reduction_of_runs():
    draw = random.Random(3)
    for n in (25, 100, 3000):
        for letters in ("a", "ab", "aeé"):
            text = "".join(draw.choices(letters, k=n))
            assert [TREE.ranks[t] for t in TREE.encode(text.encode())] == LIBRARY.encode_ordinary(text)
