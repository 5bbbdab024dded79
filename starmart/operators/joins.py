"""Dimension lookups and the star join.

Small dimensions are broadcast only after their row count has been checked against a
limit; larger ones fall back to a shuffle join (where adaptive execution can still split
skewed partitions).  Lookups are inner joins by default, matching how a fact load drops
rows that fail to resolve; ``how="left"`` keeps them so losses can be inspected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.relational import quoted

# Largest dimension (in rows) that is broadcast to every task.  Dimension rows here are a
# few short strings, so this keeps a broadcast well under a hundred megabytes.
BROADCAST_ROW_LIMIT = 1_000_000


def bounded_broadcast(df: DataFrame, rows: int | None, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``F.broadcast(df)`` when its known row count is at most ``max_rows``.

    With no known count, ``df`` is returned unchanged and the planner decides: the static
    size estimate and, with adaptive execution, the measured size of the shuffled side
    both gate a broadcast, and a sort-merge join is the way beyond them.
    """
    if rows is not None and rows <= max_rows:
        return F.broadcast(df)
    return df


def join_using(left: DataFrame, right: DataFrame, column: str, how: str = "inner") -> DataFrame:
    """Equi-join on one shared column name."""
    return left.join(right, column, how)


def lookup(
    rows: DataFrame,
    dim: DataFrame,
    equal: Sequence[tuple[str, str]],
    null_safe: Sequence[tuple[str, str]] = (),
    id_col: str = "id",
    as_col: str = "dimId",
    how: str = "inner",
    dim_rows: int | None = None,
) -> DataFrame:
    """Resolve a dimension id for each row.

    ``equal`` pairs ``(row column, dim column)`` must be equal (NULL never matches);
    ``null_safe`` pairs match NULL to NULL.  The dimension is projected to its key and id
    columns before the join.  ``dim_rows`` is the dimension's row count when known; it is then
    broadcast if small enough (see :func:`bounded_broadcast`).
    """
    dim_cols = [d for _, d in equal] + [d for _, d in null_safe]
    renamed = dim.select(
        quoted(id_col).alias(as_col), *[quoted(d).alias(f"__k{i}") for i, d in enumerate(dim_cols)]
    )
    renamed = bounded_broadcast(renamed, dim_rows)
    cond = None
    for i, (r, _) in enumerate(equal):
        part = rows[r] == renamed[f"__k{i}"]
        cond = part if cond is None else cond & part
    for j, (r, _) in enumerate(null_safe):
        part = rows[r].eqNullSafe(renamed[f"__k{len(equal) + j}"])
        cond = part if cond is None else cond & part
    out = rows.join(renamed, cond, how)
    return out.drop(*[f"__k{i}" for i in range(len(dim_cols))])


def lookup_key(rows: DataFrame, dim: DataFrame, key: str, dim_key: str | None = None, **kw) -> DataFrame:
    """Single-column dimension lookup."""
    return lookup(rows, dim, [(key, dim_key or key)], **kw)


def lookup_composite_key(rows: DataFrame, dim: DataFrame, keys: Sequence[str], **kw) -> DataFrame:
    """Lookup on several equal columns, e.g. ``(year, month)`` for the month dimension."""
    return lookup(rows, dim, [(k, k) for k in keys], **kw)


def lookup_partial_key(rows: DataFrame, dim: DataFrame, keys: Sequence[str], **kw) -> DataFrame:
    """Lookup on part of the dimension's natural key: one output row per matching member."""
    return lookup(rows, dim, [(k, k) for k in keys], **kw)


def star_join(
    fact: DataFrame, dims: Sequence[tuple[DataFrame, str, Sequence[str]]], rows: Sequence[int | None] | None = None
) -> DataFrame:
    """Attach labels to a fact: for each ``(dim, fact id column, label columns)`` join on ``id``."""
    out = fact
    for i, (dim, fk, labels) in enumerate(dims):
        proj = dim.select(quoted("id").alias(fk), *[quoted(c) for c in labels])
        out = out.join(bounded_broadcast(proj, rows[i] if rows else None), fk, "inner")
    return out
