"""The stages of the corpus pipeline together."""

from __future__ import annotations

import corpus_pipeline
from starmart.session import scratch_dir
from rows import frame, words


def packed(spark, docs):
    folder = scratch_dir(spark, "corpus")
    docs.write.parquet(f"{folder}/documents.parquet")
    return corpus_pipeline.run(spark, folder)


def test_pipeline_keeps_one_of_each_text(spark, odd_docs, no_docs):
    text = words(9, 300)
    near = [*text[:150], "changed", *text[151:]]
    # Two nearly equal texts, and a made-up phone number.
    more = frame(spark, [(20, " ".join(text), "en"), (21, " ".join(near), "en"), (22, "call 555 010 0199 now", "en")])
    rows = packed(spark, odd_docs.unionByName(more)).collect()
    ids = {r["doc_id"] for r in rows}
    assert ids - {20, 21} == {2, 5, 8, 22} and len(ids & {20, 21}) == 1
    for i in ids:
        pieces = [r for r in rows if r["doc_id"] == i]
        assert sum(r["length"] for r in pieces) == pieces[0]["doc_tokens"]
    assert packed(spark, no_docs).count() == 0
