"""Links within blocks of rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def forest(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the components of nodes 0, 1, ... along the links from a to b.

    root holds the smallest node of each node's component so far (the node itself, at first)."""
    root = root.copy()
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low != high
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root = root[root]
    return root


def in_blocks(rows: DataFrame, keys: list[str], node: str, size: int) -> DataFrame:
    """Deal the rows of each key to blocks such that any two of them meet in some block.

    A key with up to size rows is one block, and keys with a single row are dropped.  A larger
    one is cut into parts, and each pair of parts makes a block, of about twice that size.
    Adds the columns part_a and part_b, which name the block together with the keys, own, the
    row's part, and pairs: whether pairs of rows of that part count in this block.  (Pairs of
    rows of two parts meet in one block only.)"""
    counts = rows.groupBy(*keys).agg(F.count("*").alias("n")).where(F.col("n") > 1)
    counts = counts.select(*keys, F.ceil(F.col("n") / size).alias("parts"))
    own, parts, apart = F.col("own"), F.col("parts"), F.col("apart")
    other = F.pmod(own + apart, parts)
    return (
        rows.join(counts, keys)
        .withColumn("own", F.pmod(F.xxhash64(node), parts))
        .withColumn("apart", F.explode(F.sequence(F.least(parts - 1, F.lit(1)), F.greatest(parts - 1, F.lit(0)))))
        .withColumn("part_a", F.least(own, other))
        .withColumn("part_b", F.greatest(own, other))
        .withColumn("pairs", apart <= 1)
        .drop("apart", "parts")
    )


def whole_blocks(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Join batches of sorted rows such that no block of equal keys is cut."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        last = (batch[keys] == batch[keys].iloc[-1]).all(axis=1).to_numpy()
        start = len(batch) - int(last[::-1].argmin()) if not last.all() else 0
        if held and (start or (held[-1][keys].iloc[-1] != batch[keys].iloc[0]).any()):
            yield pd.concat([*held, batch.iloc[:start]], ignore_index=True)
            held = []
        elif start:
            yield batch.iloc[:start].reset_index(drop=True)
        held.append(batch.iloc[start:])
    if held:
        yield pd.concat(held, ignore_index=True)
