"""Near-duplicate texts by weighted MinHash over TF-IDF shingles.

A text is the bag of its five-word shingles.  A shingle weighs as much as it is rare: its
count in the text times its inverse document frequency, between 1 and 2, so that passages which
many documents share (licences, footers) tie texts less.  Improved consistent weighted sampling
draws samples from each bag such that two bags agree in a sample with the probability of their
weighted Jaccard similarity.  Texts that agree in all samples of a band become candidates,
candidates that agree in half of all samples are gathered, and the exact Jaccard similarity of
the gathered texts decides, weighted or plain.  The plain one keeps large families together:
what all their texts share is common and weighs less than the changes in each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.common import passes, stable_row_id, table
from starmart.llm.graph import forest, in_blocks, whole_blocks
from starmart.llm.shingles import mixed, shingles_of
from starmart.operators.components import components
from starmart.session import checkpoint_root

SIMILARITY = 0.8
#: A pair at the threshold shares no band with probability (1 - 0.8**3)**12, 1 in 5,000.
BANDS, BAND_SAMPLES = 12, 3
SAMPLES = BANDS * BAND_SAMPLES
#: Share of samples in which candidates must agree to be compared in full; a pair at the
#: threshold misses it by four and a half standard deviations.
GATHERED = 0.5
#: Counters of document frequencies.  Shingles share counters, so every shingle counts as about
#: as common as the average one at least, whatever the size of the corpus.
CELLS = 1 << 18
#: Texts that are compared with each other in one task.
BLOCK = 4096
PASS = 400_000


def bags(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of each text in order, their counts there, and each text's first
    entry (one more than texts)."""
    found, first = shingles_of(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    new = np.ones(len(found), dtype=bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    at = np.flatnonzero(new)
    return found[at], np.diff(np.append(at, len(found))), np.searchsorted(owner[at], np.arange(len(texts) + 1))


def rarity(docs: DataFrame) -> np.ndarray:
    """The inverse document frequency of each counter, from 1 (in all texts) to 2, counted over
    all texts.  Its size is fixed."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cells, n = np.zeros(CELLS + 1, dtype=np.int64), 0
        for batch in batches:
            n += len(batch)
            for some in passes(list(batch["text"])):
                found, _, _ = bags(list(batch["text"][some]))
                cells[:-1] += np.bincount((found % np.uint64(CELLS)).astype(np.int64), minlength=CELLS)
        cells[-1] = n
        used = np.flatnonzero(cells)
        yield pd.DataFrame({"cell": used, "n": cells[used]})

    totals = docs.select("text").mapInPandas(counted, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    counts = totals.toPandas()
    cells = np.zeros(CELLS + 1)
    cells[counts["cell"]] = counts["n"]
    n = max(cells[-1], 2)
    return (1 + np.log(n / np.clip(cells[:-1], 1, n)) / np.log(n)).astype(np.float32)


def samples(found: np.ndarray, weights: np.ndarray, first: np.ndarray) -> np.ndarray:
    """SAMPLES consistent samples of each weighted bag (none may be empty), as hashes."""
    out = np.empty((len(first) - 1, SAMPLES), dtype=np.uint64)
    log_weight, place = np.log(weights).astype(np.float32), np.arange(len(found))
    half, unit = np.float32(0.5), np.float32(1 / 65536)
    for k in range(SAMPLES):
        bits = mixed(found + np.uint64((k + 1) * 0x9E3779B97F4A7C15 % 2**64))
        u = [((bits >> np.uint64(s)) & np.uint64(0xFFFF)).astype(np.float32) for s in (0, 16, 32, 48)]
        u = [(x + half) * unit for x in u]
        beta = (((bits * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(40)).astype(np.float32)) * np.float32(2**-24)
        # r and c are drawn from Gamma(2, 1), beta evenly from 0 to 1.
        r, c = -np.log(u[0] * u[1]), -np.log(u[2] * u[3])
        step = np.floor(log_weight / r + beta)
        cost = np.log(c) - r * (step - beta) - r
        # The smallest cost of each bag, with its place in the lower half.
        order = cost.view(np.int32).astype(np.int64)
        order = np.where(order < 0, order ^ 0x7FFFFFFF, order)
        best = np.minimum.reduceat((order << 32) | place, first[:-1]) & 0xFFFFFFFF
        out[:, k] = mixed(found[best] + step[best].astype(np.int64).astype(np.uint64))
    return out


def signer(idf: np.ndarray) -> Callable[[Column], Column]:
    """A column function: text to its signature, a struct of two hashes of the bag, one hash for
    each band, and a byte of every sample.  NULL for a text without words."""

    @F.pandas_udf("bag_a long, bag_b long, bands array<long>, sketch binary")
    def signed(texts: pd.Series) -> pd.DataFrame:
        out = []
        for some in passes(list(texts), PASS):
            found, counts, first = bags(list(texts[some]))
            has = np.diff(first) > 0
            starts = np.append(first[:-1][has], len(found))
            columns = np.full((4, len(has)), None, dtype=object)
            if has.any():
                weights = idf[(found % np.uint64(CELLS)).astype(np.int64)] * counts
                drawn = samples(found, weights, starts)
                joined = mixed(found + mixed(counts.astype(np.uint64)))
                columns[0][has] = np.add.reduceat(joined, starts[:-1]).view(np.int64)
                columns[1][has] = np.add.reduceat(mixed(joined), starts[:-1]).view(np.int64)
                band = np.zeros((len(drawn), BANDS), dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)
                for k in range(BAND_SAMPLES):
                    band = mixed(band * np.uint64(0x9E3779B97F4A7C15) + drawn[:, k * BANDS : (k + 1) * BANDS])
                for i, b, d in zip(np.flatnonzero(has), band.view(np.int64), drawn.astype(np.uint8)):
                    columns[2][i], columns[3][i] = b, d.tobytes()
            out.append(pd.DataFrame(dict(zip(["bag_a", "bag_b", "bands", "sketch"], columns))))
        return pd.concat(out, ignore_index=True).astype({"bag_a": "Int64", "bag_b": "Int64"})

    return signed


def gathered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links between the bags of each block whose samples agree often enough; one for each bag
    at most, to the first bag that it hangs together with."""
    for rows in whole_blocks(batches, ["band", "part_a", "part_b"]):
        sketch = np.frombuffer(b"".join(rows["sketch"]), dtype=np.uint8).reshape(len(rows), SAMPLES)
        block = rows.groupby(["band", "part_a", "part_b"], sort=False).ngroup().to_numpy()
        root = np.arange(len(rows))
        for apart in range(1, len(rows)):
            at = np.flatnonzero(block[apart:] == block[:-apart])
            if not len(at):
                break
            at = at[root[at] != root[at + apart]]
            at = at[(sketch[at] == sketch[at + apart]).sum(axis=1) >= GATHERED * SAMPLES]
            root = forest(root, at, at + apart)
        ids = rows["bag"].to_numpy()
        tied = root != np.arange(len(rows))
        yield pd.DataFrame({"a": ids[tied], "b": ids[root[tied]]})


def compared(idf: np.ndarray, similarity: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """A function that links the texts of a block whose exact Jaccard similarity, weighted or of
    the plain sets of shingles, reaches the threshold."""

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        found, counts, first = bags(list(rows["text"]))
        weights = idf[(found % np.uint64(CELLS)).astype(np.int64)].astype(np.float64)
        _, number = np.unique(found, return_inverse=True)
        total, size = np.add.reduceat(weights * counts, first[:-1]), np.diff(first)
        root, times = np.arange(len(rows)), np.zeros(len(found), dtype=np.int64)
        for i in range(len(rows) - 1):
            if (root == root[i]).all():
                continue
            own = slice(first[i], first[i + 1])
            times[number[own]] = counts[own]
            both = np.minimum(times[number], counts)
            times[number[own]] = 0
            shared, same = np.add.reduceat(weights * both, first[:-1]), np.add.reduceat(both > 0, first[:-1], dtype=np.int64)
            near = np.flatnonzero(
                (shared >= similarity * (total + total[i] - shared) - 1e-9) | (same >= similarity * (size + size[i] - same) - 1e-9)
            )
            low = root[near].min()
            root[np.isin(root, root[near])] = low
        ids = rows["bag"].to_numpy()
        tied = root != np.arange(len(rows))
        return pd.DataFrame({"a": ids[tied], "b": ids[root[tied]]})

    return links


def near_groups(docs: DataFrame, row_id: Column, similarity: float = SIMILARITY) -> DataFrame:
    """row_id, doc_id and group of every row, where group is the row_id of one of its rows.

    docs must give the same rows in the same order when it is read again, as files do."""
    checkpoint_root(docs.sparkSession)
    idf = rarity(docs)
    signed = docs.select(row_id.alias("row_id"), "doc_id", signer(idf)(F.col("text")).alias("s"))
    rows = signed.select("row_id", "doc_id", "s.*").checkpoint()
    # Texts with the same bag are one text from here on.
    bag = ["bag_a", "bag_b"]
    distinct = (
        rows.where(F.col("bands").isNotNull())
        .groupBy(*bag)
        .agg(F.min("row_id").alias("bag"), F.min(F.struct("bands", "sketch")).alias("s"))
    ).checkpoint()
    banded = distinct.select("bag", "s.sketch", F.explode("s.bands").alias("band"))
    keys = ["band", "part_a", "part_b"]
    blocks = in_blocks(banded, ["band"], "bag", BLOCK).repartition(*keys).sortWithinPartitions(*keys)
    likely = components(blocks.select(*keys, "bag", "sketch").mapInPandas(gathered, "a long, b long"))
    texts = (
        docs.select(row_id.alias("node"), "text")
        .join(likely, "node")
        .select(F.col("node").alias("bag"), "text", "component")
    )
    met = in_blocks(texts, ["component"], "bag", BLOCK // 2)
    near = components(
        met.groupBy("component", "part_a", "part_b").applyInPandas(compared(idf, similarity), "a long, b long")
    )
    named = distinct.select(*bag, "bag").join(near.withColumnRenamed("node", "bag"), "bag", "left")
    named = named.select(F.col("bag_a"), F.col("bag_b"), F.coalesce("component", "bag").alias("group")).hint("rebalance")
    return rows.select("row_id", "doc_id", *bag).join(named, bag, "left").select(
        "row_id", "doc_id", F.coalesce("group", "row_id").alias("group")
    )


def mark_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Group the documents whose texts are nearly the same.

    Texts are linked if their weighted or plain Jaccard similarity reaches the threshold, and
    linked texts form a group, also by way of others.  Returns one row for each row of docs: doc_id,
    group_id (the smallest doc_id of its group), group_size and kept, true for one row of each
    group.  Texts without words (NULL, empty, only punctuation) are never duplicates.  Other
    columns are ignored."""
    rows = near_groups(docs, stable_row_id(docs), similarity).checkpoint()
    groups = rows.groupBy("group").agg(
        F.min("doc_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return rows.join(groups.hint("rebalance"), "group").select(
        "doc_id", "group_id", "group_size", (F.col("row_id") == F.col("group")).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The documents with one row of each group of near duplicates, with all its columns.

    docs must give the same rows in the same order when it is read again, as files do."""
    row_id = stable_row_id(docs)
    groups = near_groups(docs, row_id, similarity)
    dropped = groups.where(F.col("row_id") != F.col("group")).select(F.col("row_id").alias(ROW))
    return docs.withColumn(ROW, row_id).join(dropped, ROW, "left_anti").drop(ROW)


#: The name of a column that only exists while rows are dropped.
ROW = "__row_of_docs"


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicate texts of every document."""
    return mark_near_duplicates(table(spark, data_dir, "documents"))
