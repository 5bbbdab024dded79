"""Toxicity scores by logistic regression over hashed word features.

The features of a text are its words, its pairs of neighbouring words and its pairs of words
with one word between them, each hashed into a fixed number of weights.  The weights are
learned with FTRL-proximal: every weight has its own learning rate, and an L1 penalty keeps
weights at exactly zero until there is enough evidence for them, so the trained model is a
short list that is cheap to send to every task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.common import in_fold, passes, table
from starmart.llm.shingles import mixed, words_of

WEIGHTS = 1 << 20
#: Labelled texts that the model is fitted on, at most about; drawn by a hash of their ids.
FIT_TEXTS = 20_000
EPOCHS = 5
ALPHA, BETA, L1, L2 = 1.0, 1.0, 6.0, 0.5
THRESHOLD = 0.3


def features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The weight number of every feature of the texts, and the text it belongs to.

    A feature that occurs again in its text is listed again."""
    words, first = words_of(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    found, owners = [words], [owner]
    for apart in (1, 2):
        pair = mixed(words[:-apart] * np.uint64(0x9E3779B97F4A7C15 + 2 * apart) + words[apart:])
        same = owner[:-apart] == owner[apart:]
        found.append(pair[same])
        owners.append(owner[:-apart][same])
    return (np.concatenate(found) % np.uint64(WEIGHTS)).astype(np.int64), np.concatenate(owners)


def fitted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Learn weights from batches of (text, toxic); yields the weights that are not zero, the
    bias as number -1."""
    examples = []
    for batch in batches:
        for some in passes(list(batch["text"])):
            numbers, owner = features(list(batch["text"][some]))
            once = np.unique(owner * WEIGHTS + numbers)
            ends = np.searchsorted(once, np.arange(1, some.stop - some.start) * WEIGHTS)
            examples += zip(np.split((once % WEIGHTS).astype(np.int32), ends), batch["toxic"][some].astype(float))
    # Last place: the bias.
    z, n = np.zeros(WEIGHTS + 1), np.zeros(WEIGHTS + 1)

    def weights(at: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - np.where(at < WEIGHTS, L1, 0), 0)
        return -shrunk / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    order = np.random.default_rng(7)
    for _ in range(EPOCHS):
        for k in order.permutation(len(examples)):
            at, label = examples[k]
            at = np.append(at, WEIGHTS)
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            z[at] += gradient - (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / ALPHA * w
            n[at] += gradient**2
    w = weights(np.arange(WEIGHTS + 1))
    kept = np.flatnonzero(w)
    yield pd.DataFrame({"number": np.where(kept < WEIGHTS, kept, -1), "weight": w[kept]})


def train(labelled: DataFrame, fit_texts: int = FIT_TEXTS) -> dict[int, float]:
    """The weights learned from (doc_id, text, toxic), by feature number.

    One task learns from at most about fit_texts rows, chosen by a hash of the id."""
    n = labelled.count()
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("fit")), F.lit(1_000_000)) < int(1_000_000 * min(1.0, fit_texts / max(n, 1)))
    rows = labelled.where(drawn).select("text", "toxic").repartition(1)
    return {r["number"]: r["weight"] for r in rows.mapInPandas(fitted, "number long, weight double").collect()}


def scorer(weights: dict[int, float]) -> Callable[[Column], Column]:
    """A column function: text to its toxicity, from 0 to 1; a NULL text counts as empty."""
    bias = weights.get(-1, 0.0)
    numbers = np.array([k for k in weights if k >= 0], dtype=np.int64)
    values = np.array([v for k, v in weights.items() if k >= 0])

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weight = np.zeros(WEIGHTS)
        weight[numbers] = values
        for texts in batches:
            total = np.full(len(texts), bias)
            for some in passes(list(texts)):
                found, owner = features(list(texts[some]))
                told = weight[found] != 0
                # Each feature counts once in a text.
                once = np.unique(owner[told] * WEIGHTS + found[told])
                total[some] += np.bincount(
                    once // WEIGHTS, weights=weight[once % WEIGHTS], minlength=some.stop - some.start
                )
            yield pd.Series(1 / (1 + np.exp(-np.clip(total, -30, 30))))

    return score


def rate(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The toxicity of every document, learned from labels (doc_id, toxic).

    Labels of documents in the held-out fold (CRC-32 of the id modulo 4 is 2) are not used,
    nor are NULL labels; scores depend on the text alone.  Returns one row for each row of
    docs: doc_id, held_out, score and predicted (1 from a score of THRESHOLD).  Without any
    labels every score is 0.5.  A document that is labelled twice is learned from twice."""
    held_out = in_fold(F.col("doc_id"), 4, 2)
    marked = labels.where(F.col("toxic").isNotNull() & ~held_out).select("doc_id", "toxic")
    scored = scorer(train(docs.select("doc_id", "text").join(marked, "doc_id")))
    return docs.select("doc_id", held_out.alias("held_out"), scored(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int")
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document."""
    return rate(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
