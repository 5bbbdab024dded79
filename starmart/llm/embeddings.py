"""Near-duplicate embeddings found with an inverted multi-index.

Each half of the vectors has a codebook of its own, and the two codebooks together form a grid
of cells.  A vector visits its nearest cells in the order of their distance (the sum of the
distances of its halves), as many as it takes for two vectors at the threshold to meet with the
target recall.  Vectors that meet are compared exactly.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.common import table
from starmart.llm.graph import forest, in_blocks
from starmart.operators.components import components
from starmart.session import checkpoint_root

COSINE = 0.9
RECALL = 0.998
#: Vectors of a cell, on average; the codebooks grow with the square root of the table.
CELL_VECTORS = 16
#: Vectors per codebook entry that the codebooks are fitted on, drawn by a hash.
FIT_VECTORS = 64
#: Vectors that are compared with each other in one task, at most twice this.
BLOCK = 1024


def distances(half: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Squared distances of all rows to all entries of a codebook."""
    return (half**2).sum(axis=1)[:, None] - 2 * half @ book.T + (book**2).sum(axis=1)


def codebook(half: np.ndarray, size: int) -> np.ndarray:
    """The centres of a k-means clustering."""
    random = np.random.default_rng(7)
    book = half[random.choice(len(half), size, replace=False)]
    for _ in range(12):
        # In slices, as all distances at once outgrow the memory.
        nearest = np.concatenate([distances(half[k : k + 4096], book).argmin(axis=1) for k in range(0, len(half), 4096)])
        counts = np.bincount(nearest, minlength=size)
        sums = np.zeros_like(book)
        np.add.at(sums, nearest, half)
        book = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], book)
    return book


def nearest_cells(vectors: np.ndarray, books: tuple[np.ndarray, np.ndarray], n: int) -> np.ndarray:
    """The n nearest cells of each vector, nearest first.

    The entries of each codebook are taken in order of distance.  The cell of the i-th and the
    j-th entry comes after the i * j - 1 cells of nearer entries, so only cells with i * j <= n
    can be among the first n."""
    half = len(books[0][0])
    a, b = distances(vectors[:, :half], books[0]), distances(vectors[:, half:], books[1])
    first, second = np.argsort(a, axis=1)[:, :n], np.argsort(b, axis=1)[:, :n]
    i, j = np.nonzero(np.outer(np.arange(1, first.shape[1] + 1), np.arange(1, second.shape[1] + 1)) <= n)
    total = np.take_along_axis(a, first, 1)[:, i] + np.take_along_axis(b, second, 1)[:, j]
    order = np.argsort(total, axis=1, kind="stable")[:, :n]
    return np.take_along_axis(first[:, i], order, 1) * len(books[1]) + np.take_along_axis(second[:, j], order, 1)


def cells_to_visit(vectors: np.ndarray, books: tuple[np.ndarray, np.ndarray], cosine: float, recall: float) -> int:
    """How many cells a vector must visit to meet one at the given cosine with this recall,
    measured on neighbours made in random directions."""
    random = np.random.default_rng(7)
    some = vectors[:2000]
    aside = random.normal(size=some.shape)
    aside -= (aside * some).sum(axis=1, keepdims=True) * some
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    near = cosine * some + np.sqrt(1 - cosine**2) * aside
    most = len(books[0]) * len(books[1])
    n = 1
    while n < most:
        ours, theirs = nearest_cells(some, books, n), nearest_cells(near, books, n)
        if (ours[:, :, None] == theirs[:, None, :]).any(axis=(1, 2)).mean() >= recall:
            break
        n += max(1, n // 4)
    return min(n, most)


def visitor(books: tuple[np.ndarray, np.ndarray], n: int) -> Callable[[Column], Column]:
    """A column function: unit vector to its n nearest cells."""

    @F.pandas_udf("array<long>")
    def visited(units: pd.Series) -> pd.Series:
        vectors = np.stack(units.to_numpy()) if len(units) else np.zeros((0, 2))
        return pd.Series([c for k in range(0, len(vectors), 2000) for c in nearest_cells(vectors[k : k + 2000], books, n)], dtype=object)

    return visited


def linker(cosine: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """A function that compares the vectors of a block.  Returns for each vector with links how
    many it has here, and one vector that it hangs together with."""

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        units, cells = np.stack(rows["unit"].to_numpy()), np.stack(rows["cells"].to_numpy())
        copies, cell = rows["copies"].to_numpy(), rows["cell"].iloc[0]
        own, counts = rows["own"].to_numpy(), np.zeros(len(rows), dtype=np.int64)
        near = units @ units.T >= cosine
        np.fill_diagonal(near, False)
        # A pair counts in the smallest cell that both visit, and there in one block.
        near &= (own[:, None] != own) | rows["pairs"].to_numpy()
        a, b = np.nonzero(near)
        for k in range(0, len(a), 1 << 18):
            i, j = a[k : k + (1 << 18)], b[k : k + (1 << 18)]
            shared = (cells[i][:, :, None] == cells[j][:, None, :]).any(axis=2)
            counted = np.where(shared, cells[i], np.iinfo(np.int64).max).min(axis=1) == cell
            counts += np.bincount(i[counted], weights=copies[j[counted]], minlength=len(rows)).astype(np.int64)
        root = forest(np.arange(len(rows)), a, b)
        tied = (counts > 0) | (root != np.arange(len(rows)))
        ids = rows["node"].to_numpy()
        return pd.DataFrame({"node": ids[tied], "other": ids[root[tied]], "n": counts[tied]})

    return links


def unit_vectors(rows: DataFrame) -> DataFrame:
    """The rows whose vector has a direction, with that as unit: neither NULL nor zero, and without
    NULL or non-finite parts."""
    vector = F.col("vector")
    square = F.aggregate(vector, F.lit(0.0), lambda s, x: s + x * x)
    valid = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (square > 0)
    good = rows.where(F.coalesce(valid, F.lit(False)))
    return good.withColumn("unit", F.transform(vector, lambda x: x / F.sqrt(square)))


def links_among(distinct: DataFrame, n: int, cosine: float, recall: float) -> DataFrame:
    """The links found in the blocks of all cells, for n distinct vectors of one length."""
    size = int(np.ceil(np.sqrt(n / CELL_VECTORS)))
    share = min(1.0, FIT_VECTORS * size / n)
    drawn = F.pmod(F.xxhash64("vector"), F.lit(1_000_000)) < int(np.ceil(share * 1_000_000))
    rows = distinct.where(drawn).select("unit").collect() or distinct.select("unit").take(1)
    sample = np.stack([r["unit"] for r in rows])
    size, half = min(size, len(sample)), (sample.shape[1] + 1) // 2
    books = codebook(sample[:, :half], size), codebook(sample[:, half:], size)
    visits = cells_to_visit(sample, books, cosine, recall)
    visiting = distinct.select("node", "copies", "unit", visitor(books, visits)(F.col("unit")).alias("cells"))
    met = in_blocks(visiting.withColumn("cell", F.explode("cells")), ["cell"], "node", BLOCK)
    return met.groupBy("cell", "part_a", "part_b").applyInPandas(linker(cosine), "node long, other long, n long")


def link_vectors(vectors: DataFrame, cosine: float = COSINE, recall: float = RECALL) -> DataFrame:
    """Link the vectors whose cosine reaches the threshold.

    Returns one row for each row of vectors (vec_id, embedding): vec_id, n_links (the other
    rows it is linked with), component_id (the smallest vec_id reachable by links, its own
    included) and kept (whether that is its own).  Vectors that are NULL, zero, or hold NULL or
    non-finite parts link with nothing, and only vectors of equal length link.  Other columns are
    ignored."""
    checkpoint_root(vectors.sparkSession)
    rows = vectors.select(
        F.monotonically_increasing_id().alias("row_id"), "vec_id", F.col("embedding").cast("array<double>").alias("vector")
    ).checkpoint()
    # Equal vectors are one from here on.
    distinct = (
        unit_vectors(rows)
        .groupBy("vector")
        .agg(F.min("row_id").alias("node"), F.count("*").alias("copies"), F.first("unit").alias("unit"))
        .checkpoint()
    )
    found = distinct.select("node", F.lit(0).cast("long").alias("n"), F.col("node").alias("component")).limit(0)
    lengths = distinct.groupBy(F.size("vector").alias("size")).count().where("count > 1").orderBy("size").collect()
    alike = [(distinct.where(F.size("vector") == r["size"]), r["count"]) for r in lengths]
    if alike:
        links = reduce(DataFrame.unionByName, [links_among(d, n, cosine, recall) for d, n in alike]).checkpoint()
        together = components(links.select(F.col("node").alias("a"), F.col("other").alias("b")))
        found = links.groupBy("node").agg(F.sum("n").alias("n")).join(together, "node")
    named = (
        distinct.join(found, "node", "left")
        .select("vector", "copies", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("component", "node").alias("component"))
        .hint("rebalance")
    )
    marked = rows.join(named, "vector", "left").select(
        "vec_id",
        F.coalesce(F.col("n") + F.col("copies") - 1, F.lit(0)).alias("n_links"),
        F.coalesce("component", "row_id").alias("component"),
    ).checkpoint()
    smallest = marked.groupBy("component").agg(F.min("vec_id").alias("component_id")).hint("rebalance")
    return marked.join(smallest, "component").select(
        "vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept")
    )


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The links and components of all embeddings, whatever their labels."""
    return link_vectors(table(spark, data_dir, "embeddings"))
