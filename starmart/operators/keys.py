"""Dense, repeatable surrogate keys for dimensions.

Ids are zero-based, gap-free and follow the sort order of the natural key (NULLs first,
text by code point), so loading the same data twice gives the same ids whatever the
partitioning.  Members are range-partitioned, sorted and checkpointed (range bounds are sampled,
so recomputation could otherwise move rows between partitions), each partition numbers its rows,
and a per-partition offset - one number per partition, collected to the driver - turns local
positions into global ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.relational import quoted
from starmart.session import checkpoint_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33
#: So few new members are numbered by one window, which takes fewer jobs than sorted partitions.
FEW_MEMBERS = 10_000


def _ordering(order_cols: Sequence[str]):
    return [quoted(c).asc_nulls_first() for c in order_cols]


def assign_dense_ids(
    members: DataFrame,
    order_cols: Sequence[str],
    id_col: str = "id",
    start: int = 0,
) -> DataFrame:
    """Number the rows of ``members`` from ``start`` in ``order_cols`` order.

    ``members`` should already be distinct.  Output columns: ``id_col`` then the member
    columns.  The result is backed by a reliable checkpoint, so lost executors recompute
    nothing upstream.
    """
    return dense_ids_counted(members, order_cols, id_col, start)[0]


def dense_ids_counted(
    members: DataFrame, order_cols: Sequence[str], id_col: str = "id", start: int = 0
) -> tuple[DataFrame, int]:
    """:func:`assign_dense_ids` plus the number of members."""
    checkpoint_root(members.sparkSession)
    order = _ordering(order_cols)
    ranged = members.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint(eager=True)
    tagged = ranged.withColumn("_row", F.monotonically_increasing_id())
    part = F.shiftright(F.col("_row"), _LOCAL_BITS)
    counts = {int(r["p"]): int(r["n"]) for r in
              tagged.groupBy(part.alias("p")).agg(F.count(F.lit(1)).alias("n")).collect()}
    cols = [quoted(c) for c in members.columns]
    if not counts:
        return tagged.select(F.lit(None).cast("long").alias(id_col), *cols).limit(0), 0
    offsets, running = [], start
    for p in range(max(counts) + 1):
        offsets.append(running)
        running += counts.get(p, 0)
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), (part + 1).cast("int"))
    local = F.col("_row").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    return tagged.select((offset + local).alias(id_col), *cols), running - start


def assign_small_dense_ids(
    members: DataFrame, order_cols: Sequence[str], id_col: str = "id", start: int = 0
) -> DataFrame:
    """Dense ids through one global window; only for domains with a fixed small bound.

    Calendar months are such a domain (twelve per year).  Data-driven domains use
    :func:`assign_dense_ids`.
    """
    from pyspark.sql import Window

    w = Window.orderBy(*_ordering(order_cols))
    return members.select(
        (F.row_number().over(w) - 1 + F.lit(start)).cast("long").alias(id_col),
        *[quoted(c) for c in members.columns],
    )


def null_safe_condition(left: DataFrame, right: DataFrame, keys: Sequence[str]):
    """Join condition where every key matches NULL to NULL."""
    cond = None
    for k in keys:
        part = left[k].eqNullSafe(right[k])
        cond = part if cond is None else cond & part
    return cond


def new_members(
    existing: DataFrame,
    candidates: DataFrame,
    key_cols: Sequence[str],
    id_col: str = "id",
    small: bool = False,
) -> DataFrame:
    """Members of ``candidates`` not yet in ``existing``, numbered from ``max(id) + 1``.

    New members are found with a null-safe anti-join on the natural key and numbered in
    natural-key order (``small`` selects the one-window numbering for calendar-bounded
    domains; a few new members get it too).  Appending the result to the stored dimension merges
    them in place.
    """
    checkpoint_root(existing.sparkSession)
    cand = candidates.select(*[quoted(c) for c in key_cols]).distinct()
    old_keys = existing.select(*[quoted(c) for c in key_cols])
    new = cand.join(old_keys, null_safe_condition(cand, old_keys, key_cols), "left_anti").checkpoint()
    found = new.count()
    if not found:
        return existing.select(quoted(id_col), *[quoted(c) for c in key_cols]).limit(0)
    top = existing.agg(F.max(quoted(id_col)).alias("m")).first()["m"]
    start = 0 if top is None else int(top) + 1
    if small or found <= FEW_MEMBERS:
        return assign_small_dense_ids(new, key_cols, id_col=id_col, start=start)
    return assign_dense_ids(new, key_cols, id_col=id_col, start=start)


def extend_dense_ids(
    existing: DataFrame,
    candidates: DataFrame,
    key_cols: Sequence[str],
    id_col: str = "id",
) -> DataFrame:
    """Keep every existing member and id; number only new members from ``max(id) + 1``.

    Existing members are never removed.
    """
    numbered = new_members(existing, candidates, key_cols, id_col)
    return existing.select(quoted(id_col), *[quoted(c) for c in key_cols]).unionByName(numbered)
