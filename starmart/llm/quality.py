"""Quality rules: which texts read like trusted ones.

Single words and pairs of neighbouring words are hashed into a fixed number of buckets.  Two
multinomials over the buckets are counted: one over all texts, and one over the texts that are
labelled as good.  A text is rated by the logarithm of how much likelier its words are under
the second than under the first, divided by their number, so that long and short texts are
held to one limit.  Every text that reaches the limit stays, each time.

Plain counts come along: words, symbols, repeated lines and words in repeated passages.  Texts
that are too short or repeat themselves too much fail by these alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.common import passes, table
from starmart.llm.shingles import TOKEN_BYTE, joined_words, mixed, runs_of
from starmart.operators.joins import bounded_broadcast

BUCKETS = 1 << 16
#: Words for each bucket by which the trusted texts are taken to resemble all texts beforehand.
#: Without them, few trusted texts would condemn every word that they happen to lack.
PRIOR = 4
#: A text stays if the mean log-likelihood ratio of its words and pairs is at least this.
LEAST_RATIO = -0.15
#: Texts with fewer words fail, and those with a larger share (in percent) of repeated words.
LEAST_WORDS, MOST_REPEATED = 20, 30
#: Words in a row that count as a passage.
PASSAGE = 8

SPACES, SYMBOLS = " \t\n\v\f\r", "#*$%&|<>"


def split_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of all texts, and each text's first word as an index (one more
    than texts).  Words are what stands between white space, upper case and punctuation kept."""
    found, first, _ = runs_of([t.encode("utf-8", "replace") for t in texts], TOKEN_BYTE)
    return found, first


def buckets_of(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every word and every pair of neighbours, and the text that each is in."""
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    same = owner[:-1] == owner[1:]
    pairs = mixed(words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:])[same]
    hashes = np.concatenate([words, pairs]) % np.uint64(BUCKETS)
    return hashes.astype(np.int64), np.concatenate([owner, owner[:-1][same]])


def repeated_words(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each text, its words that lie in a passage found twice or more in it."""
    hashes, begin = joined_words(words, first, PASSAGE)
    made = np.where(np.diff(first) >= PASSAGE, np.diff(begin), 0)
    # Shorter texts have one entry too, which isn't a whole passage.
    whole = np.repeat(made > 0, np.diff(begin))
    owner = np.repeat(np.arange(len(made)), made)
    start = np.arange(len(owner)) + np.repeat(first[:-1] - np.cumsum(made) + made, made)
    key = mixed(hashes[whole] + mixed(owner.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(key)
    equal = np.flatnonzero(key[order[1:]] == key[order[:-1]])
    twice = start[np.unique(np.concatenate([order[equal], order[equal + 1]]))]
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, twice, 1)
    np.add.at(change, twice + PASSAGE, -1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(change)[:-1] > 0)])
    return covered[first[1:]] - covered[first[:-1]]


def repeated_lines(text: str) -> int:
    """The lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return len(lines) - len(set(lines))


def count_buckets(texts: DataFrame) -> np.ndarray:
    """How many words and pairs of all texts fall into each bucket."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            texts = batch["text"].fillna("").tolist()
            for some in passes(texts):
                n += np.bincount(buckets_of(*split_words(texts[some]))[0], minlength=BUCKETS)
        yield pd.DataFrame({"bucket": np.flatnonzero(n), "n": n[n > 0]})

    rows = texts.select("text").mapInPandas(counted, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(BUCKETS)
    out[rows["bucket"].to_numpy(dtype=np.int64)] = rows["n"].to_numpy()
    return out


def log_ratios(trusted: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """How much likelier each bucket is in trusted texts than in all, as a logarithm; 0 without
    trusted texts."""
    share = (raw + 1) / (raw + 1).sum()
    return np.log((trusted + PRIOR * BUCKETS * share) / (trusted.sum() + PRIOR * BUCKETS) / share)


def judge(docs: DataFrame, labels: DataFrame, least_ratio: float = LEAST_RATIO) -> DataFrame:
    """Judge every text; labels (doc_id, quality) name the trusted ones with a quality of 1.

    Returns one row for each row of docs: doc_id, n_words, word_chars (characters in words),
    n_symbols, n_dup_lines (lines that equal an earlier one), n_repeat_words (words in repeated
    passages), base_failed (too few words, or too many repeated), log_ratio (the mean
    log-likelihood ratio) and kept (log_ratio reaches the limit, and base_failed is false).

    A NULL text counts as empty and fails.  Labels that are NULL, name no document or are
    repeated change nothing; without any trusted text the plain counts alone decide."""
    good = labels.where(F.col("quality") == 1).select("doc_id")
    # The texts only move through a shuffle if there are more labels than a task can hold.
    good = bounded_broadcast(good, good.count())
    ratios = log_ratios(
        count_buckets(docs.select("doc_id", "text").join(good, "doc_id", "left_semi")), count_buckets(docs)
    )

    @F.pandas_udf(
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, log_ratio double"
    )
    def measured(column: pd.Series) -> pd.DataFrame:
        texts, out = column.fillna("").tolist(), []
        for some in passes(texts):
            words, first = split_words(texts[some])
            found, owner = buckets_of(words, first)
            n = len(first) - 1
            total = np.bincount(owner, weights=ratios[found], minlength=n)
            out.append(pd.DataFrame({
                "n_words": np.diff(first),
                "word_chars": [len(t) - sum(map(t.count, SPACES)) for t in texts[some]],
                "n_symbols": [sum(map(t.count, SYMBOLS)) for t in texts[some]],
                "n_dup_lines": [repeated_lines(t) for t in texts[some]],
                "n_repeat_words": repeated_words(words, first),
                "log_ratio": total / np.maximum(np.bincount(owner, minlength=n), 1),
            }))
        return pd.concat(out, ignore_index=True)

    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return (
        docs.select("doc_id", measured(F.col("text")).alias("m"))
        .select("doc_id", "m.*")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("log_ratio") >= least_ratio))
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality verdict on every document."""
    return judge(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
