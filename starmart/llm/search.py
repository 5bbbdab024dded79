"""Ranked search for many queries at once, with equal documents scored only once.

Each document is reduced to the words that occur in some query, with their counts: its bag.
Documents with equal bags and equal length weights get equal scores, so they form a class.
Classes are grouped by a hash and verified by their whole content, then scored once, and only
the best ones are expanded into their documents again.

The weights are whole numbers throughout, so ranks do not depend on how the work is cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.common import passes, table
from starmart.llm.shingles import WORD_BYTE, runs_of
from starmart.session import checkpoint_root

TOP = 20
#: Query text that is searched for in one pass over the documents, in bytes, about.
PASS_BYTES = 8 << 20
#: Parts that the documents of one class are cut into before the first ones are found.
PARTS = 64

CLASS = ["hash", "m", "bag"]


def terms_of(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every term of all texts, and each text's first term as an index (one more
    than texts).  Terms are runs of ASCII letters and digits and of non-ASCII characters; only
    A to Z are lower-cased."""
    found, first, _ = runs_of([(t or "").encode("utf-8", "replace").lower() for t in texts], WORD_BYTE)
    return found, first


class Queries:
    """The terms of a block of queries, numbered by their hashes in ascending order."""

    def __init__(self, texts: list[str | None]):
        found, first = terms_of(texts)
        self.terms, number = np.unique(found, return_inverse=True)
        #: For each query, the numbers of its terms and how often it repeats them.
        self.parts = [np.unique(p, return_counts=True) for p in np.split(number, first[1:-1])]

    def find(self, found: np.ndarray) -> np.ndarray:
        """The number of each term, or -1 if no query has it."""
        if not len(self.terms):
            return np.full(len(found), -1)
        at = np.minimum(np.searchsorted(self.terms, found), len(self.terms) - 1)
        return np.where(self.terms[at] == found, at, -1)


def unpacked(bags: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All entries of some bags: the bag's place, the term's number and its count."""
    entries = np.frombuffer(b"".join(bags), dtype="<u4").reshape(-1, 2).astype(np.int64)
    return np.repeat(np.arange(len(bags)), bags.map(len).to_numpy(dtype=np.int64) // 8), entries[:, 0], entries[:, 1]


def bags_of(docs: DataFrame, queries: Queries) -> DataFrame:
    """Each document's doc_id, its number of terms n, and its bag: term numbers in ascending order,
    each with its count, as pairs of unsigned 32-bit numbers."""

    @F.pandas_udf("n long, bag binary")
    def bagged(texts: pd.Series) -> pd.DataFrame:
        sizes, bags = [], []
        for some in passes(list(texts)):
            found, first = terms_of(list(texts[some]))
            number = queries.find(found)
            owner = np.repeat(np.arange(len(first) - 1), np.diff(first))[number >= 0]
            entry, count = np.unique(owner << 32 | number[number >= 0], return_counts=True)
            pairs = np.stack([entry & 0xFFFFFFFF, count], axis=1).astype("<u4")
            cuts = np.searchsorted(entry >> 32, np.arange(len(first)))
            sizes.append(np.diff(first))
            bags += [pairs[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
        return pd.DataFrame({"n": np.concatenate(sizes), "bag": bags})

    return docs.select("doc_id", bagged(F.col("text")).alias("d")).select("doc_id", "d.*")


def document_counts(classes: DataFrame, terms: int) -> np.ndarray:
    """In how many documents each term occurs."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n = np.zeros(terms)
        for batch in batches:
            place, term, _ = unpacked(batch["bag"])
            n += np.bincount(term, weights=batch["members"].to_numpy()[place], minlength=terms)
        yield pd.DataFrame({"term": np.flatnonzero(n), "n": n[n > 0].astype(np.int64)})

    rows = classes.select("bag", "members").mapInPandas(counted, "term long, n long")
    found = rows.groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(terms)
    out[found["term"].to_numpy(dtype=np.int64)] = found["n"].to_numpy()
    return out


def best_classes(classes: DataFrame, queries: Queries, weights: np.ndarray, top: int) -> DataFrame:
    """The best classes of each query in each partition: query, class_id, score and first."""

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = [None] * len(queries.parts)
        for batch in batches:
            place, term, count = unpacked(batch["bag"])
            m = batch["m"].to_numpy()[place]
            value = weights[term] * (1_000_000_000 * count // (1000 * count + 12 * m))
            order = np.argsort(term, kind="stable")
            place, value = place[order], value[order].astype(float)
            start = np.searchsorted(term[order], np.arange(len(weights) + 1))
            ids, first = batch["class_id"].to_numpy(), batch["first"].to_numpy()
            for k, (terms, repeats) in enumerate(queries.parts):
                total = np.zeros(len(batch))
                for t, n in zip(terms, repeats):
                    # A term occurs once in a bag.
                    total[place[start[t] : start[t + 1]]] += n * value[start[t] : start[t + 1]]
                least = max(1.0, np.partition(total, -top)[-top] if len(total) > top else 0)
                at = np.flatnonzero(total >= least)
                if len(at):
                    new = pd.DataFrame({"class_id": ids[at], "score": total[at], "first": first[at]})
                    both = new if best[k] is None else pd.concat([best[k], new])
                    best[k] = both.sort_values(["score", "first"], ascending=[False, True]).head(top)
        for k, rows in enumerate(best):
            if rows is not None:
                yield rows.astype({"score": np.int64}).assign(query=k)

    columns = ["class_id", "m", "bag", "first"]
    return classes.select(columns).mapInPandas(scored, "query int, class_id long, score long, first long")


def first_rows(rows: DataFrame, keys: list[str], order: list[Column], n: int) -> DataFrame:
    """The first n rows of each key, with their place from 1."""
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", place).where(F.col("place") <= n)


def search(docs: DataFrame, texts: list[str | None], top: int) -> DataFrame:
    """The best documents for each text: query (its place in the list), place, doc_id and score."""
    queries = Queries(texts)
    bags = bags_of(docs, queries).where("n > 0").checkpoint()
    total = bags.agg(F.count("*").alias("docs"), F.sum("n").alias("terms")).first()
    m = F.expr(f"75L + (25L * n * {total['docs']}L) div {total['terms'] or 1}L")
    rows = bags.where(F.length("bag") > 0).select("doc_id", m.alias("m"), "bag").withColumn("hash", F.xxhash64("bag", "m"))
    first = F.coalesce(F.min("doc_id"), F.lit((1 << 63) - 1))
    classes = rows.groupBy(*CLASS).agg(F.count("*").alias("members"), first.alias("first"))
    classes = classes.withColumn("class_id", F.monotonically_increasing_id()).checkpoint()
    found = document_counts(classes, len(queries.terms))
    weights = np.floor(1000 * np.log((2 * total["docs"] + 2) / (2 * found + 1))).astype(np.int64)
    by_id = F.asc_nulls_last("doc_id")
    best = best_classes(classes, queries, weights, top)
    best = first_rows(best, ["query"], [F.desc("score"), F.asc("first")], top).select("query", "class_id", "score").checkpoint()
    wanted = best.select("class_id").distinct().join(classes.select("class_id", *CLASS), "class_id")
    members = rows.join(wanted, CLASS).select("class_id", "doc_id", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).alias("part"))
    members = first_rows(first_rows(members, ["class_id", "part"], [by_id], top), ["class_id"], [by_id], top)
    return first_rows(best.join(members.select("class_id", "doc_id"), "class_id"), ["query"], [F.desc("score"), by_id], top)


def rank_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The documents that match each item best.

    items has item_id and text.  Returns up to top rows for each item: item_id, rank (from 1),
    doc_id and score, which is above 0.  Equal scores are ranked by ascending doc_id, NULL last.
    Items or documents without terms (NULL, empty, only punctuation) match nothing; an item that
    is repeated word for word is searched for once.  A long list of items is cut into blocks."""
    checkpoint_root(docs.sparkSession)
    items = items.select("item_id", "text").where(F.length("text") > 0).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, out = 1 + size // PASS_BYTES, None
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k).orderBy("item_id", "text").collect()
        names = docs.sparkSession.createDataFrame(
            [(i, r["item_id"]) for i, r in enumerate(block)], f"query int, item_id {items.schema['item_id'].dataType.simpleString()}"
        )
        found = search(docs, [r["text"] for r in block], top).join(F.broadcast(names), "query")
        found = found.select("item_id", F.col("place").cast("int").alias("rank"), "doc_id", "score")
        out = found if out is None else out.unionByName(found)
    return out


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return rank_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
