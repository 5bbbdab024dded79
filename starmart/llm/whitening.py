"""Whitening of embeddings: their leading principal components, each scaled to variance one.

The components are found without the covariance matrix.  A block of directions is multiplied
with the covariance by passes over the vectors, each task adding up its own share.  A Chebyshev
polynomial of such products damps everything outside the leading part of the spectrum, and a
Rayleigh-Ritz step turns what is left into components.  This is repeated until the residuals
certify them.  Only blocks of a few directions ever reach the driver.

Entries are rounded down to multiples of 1/256, and each distinct vector counts once in all
statistics, so copies do not pull the components towards themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.common import table
from starmart.session import checkpoint_root

COMPONENTS = 4
STEPS = 256
#: Directions that are refined besides the wanted ones; more of them need fewer rounds.
SPARE = 28
#: Products with the covariance in one round.
DEGREE = 8
#: The largest residual of a certified component, as a share of the largest variance.
RESIDUAL = 1e-12
ROUNDS = 50
#: Bytes of vectors that one task goes through in a pass, about.
PART_BYTES = 16 << 20

COLUMNS = (
    "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
)


def matrix(batch: pa.RecordBatch) -> np.ndarray:
    """A batch of vectors of equal length as the rows of a matrix."""
    return batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)


def covariance_times(fit: DataFrame, n: int, mean: np.ndarray, block: np.ndarray) -> np.ndarray:
    """The covariance of n vectors, multiplied with the columns of block in one pass over them."""
    names = [f"c{k}" for k in range(block.shape[1])]

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros_like(block)
        for batch in batches:
            centred = matrix(batch) - mean
            total += centred.T @ (centred @ block)
        rows = pd.DataFrame(total, columns=names)
        yield pa.RecordBatch.from_pandas(rows.assign(place=np.arange(len(rows))))

    parts = fit.mapInArrow(added, ", ".join(f"{c} double" for c in names) + ", place long")
    sums = parts.groupBy("place").agg(*(F.sum(c).alias(c) for c in names)).toPandas()
    return sums.sort_values("place")[names].to_numpy() / n


def leading_components(
    times: Callable[[np.ndarray], np.ndarray], size: int, wanted: int
) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a positive semidefinite matrix, falling, and their unit vectors
    as columns; times gives the product of the matrix with a block.

    Eigenvalues of 0 are left out."""
    block = np.linalg.qr(np.random.default_rng(7).normal(size=(size, min(size, wanted + SPARE))))[0]
    for _ in range(ROUNDS):
        image = times(block)
        inner = block.T @ image
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, block, image = values[::-1], block @ turn[:, ::-1], image @ turn[:, ::-1]
        residuals = np.linalg.norm(image - block * values, axis=0)[:wanted]
        if residuals.max() <= RESIDUAL * max(values[0], 0):
            found = min(wanted, int((values > RESIDUAL * values[0]).sum()))
            return values[:found], block[:, :found]
        # The polynomial stays small from 0 to the least value found and grows fast above it.
        half = max(values[-1], RESIDUAL * values[0]) / 2
        scale = first = half / (values[0] - half)
        before, now = block, (image - half * block) * (scale / half)
        for _ in range(DEGREE - 1):
            after = 1 / (2 / first - scale)
            before, now = now, 2 * (after / half) * (times(now) - half * now) - scale * after * before
            scale = after
        block = np.linalg.qr(now)[0]
    raise ArithmeticError(f"no certified components after {ROUNDS} rounds; residuals {residuals}")


def deviations(x: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """The sum of (n * x - sums)**2 of each row, exactly; None if it exceeds 64 bits."""
    most = n * max(int(x.max()), -int(x.min())) + max(map(abs, sums))
    kind = np.int64 if len(sums) * most**2 < 1 << 63 else object
    square = ((x.astype(kind) * n - np.array(sums, dtype=kind)) ** 2).sum(axis=1)
    return [int(s) if s < 1 << 63 else None for s in square]


def whiten_equal_lengths(rows: DataFrame, size: int, components: int) -> DataFrame:
    """whiten() for rows (vec_id, x) whose vectors all have this size."""
    fit = rows.select("x").distinct().checkpoint()
    n = fit.count()
    fit = fit.coalesce(1 + n * size * 8 // PART_BYTES).persist()
    entry = F.col("col")
    places = fit.select(F.posexplode("x")).groupBy("pos")
    stats = places.agg(F.sum(entry.cast("decimal(19,0)")).alias("sum"), F.var_pop(entry).alias("variance"))
    stats = stats.orderBy("pos").collect()
    sums, total = [int(r["sum"]) for r in stats], sum(r["variance"] for r in stats)
    mean = np.array([s / n for s in sums])
    values, axes = np.zeros(0), np.zeros((size, 0))
    if total > 0:
        values, axes = leading_components(lambda block: covariance_times(fit, n, mean, block), size, components)
    axes = axes / np.sqrt(values)
    spread = axes.T @ covariance_times(fit, n, mean, axes) if len(values) else np.zeros((0, 0))
    error = float(np.abs(spread - np.eye(len(values))).max(initial=0))
    fit.unpersist()

    @F.pandas_udf("deviation long, whitened array<double>")
    def projected(vectors: pd.Series) -> pd.DataFrame:
        if not len(vectors):
            return pd.DataFrame({"deviation": [], "whitened": []})
        x = np.stack(vectors.to_numpy())
        return pd.DataFrame({
            "deviation": pd.array(deviations(x, n, sums), dtype="Int64"), "whitened": list((x - mean) @ axes)
        })

    explained = F.array(*(F.lit(float(v / total)) for v in values)).cast("array<double>")
    return (
        rows.select("vec_id", projected(F.col("x")).alias("p"))
        .select("vec_id", "p.deviation", F.posexplode("p.whitened").alias("place", "whitened"))
        .select(
            "vec_id",
            (F.col("place") + 1).alias("component"),
            F.lit(n).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.get(explained, F.col("place")).alias("explained"),
            F.lit(error).alias("identity_error"),
        )
    )


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Project vectors (vec_id, embedding) on their leading principal components.

    Vectors that are NULL, or hold NULL or non-finite entries, are left out.  Returns for each
    other row and each component, from 1 by falling variance: vec_id, component, n (the distinct
    vectors), deviation (the squared distance from the mean of these, in steps of 1/256 and times
    n squared; NULL if it exceeds 64 bits), whitened, explained (the component's share of the
    whole variance) and identity_error (how far the covariance of whitened is from the identity,
    at most).

    There are fewer components if the vectors vary in fewer directions, and none without any
    variation.  Vectors of different lengths can't be compared: each length is whitened on its
    own.  Other columns are ignored."""
    spark = vectors.sparkSession
    checkpoint_root(spark)
    entries = F.col("embedding").cast("array<double>")
    finite = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = vectors.where(F.coalesce(finite, F.lit(False)) & (F.size("embedding") > 0)).select(
        "vec_id", F.transform(entries, lambda c: F.floor(c * STEPS)).alias("x")
    )
    out = spark.createDataFrame([], COLUMNS)
    for r in rows.select(F.size("x").alias("size")).distinct().orderBy("size").collect():
        alike = rows.where(F.size("x") == r["size"])
        out = out.unionByName(whiten_equal_lengths(alike, r["size"], components))
    return out


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings on their four leading components."""
    return whiten(table(spark, data_dir, "embeddings"))
