"""Projection, filtering, set and grouping operators over plain DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class SchemaMismatch(ValueError):
    """A DataFrame lacks columns, or has unusable types, for a declared table schema."""


def quoted(name: str) -> Column:
    """Reference a column by its literal name, even when it holds dots or spaces."""
    return F.col("`" + name.replace("`", "``") + "`")


def project_rename(df: DataFrame, mapping: Mapping[str, str] | Sequence[tuple[str, str]]) -> DataFrame:
    """Select, order and rename columns in one projection; unlisted columns are dropped."""
    pairs = list(mapping.items()) if isinstance(mapping, Mapping) else list(mapping)
    return df.select(*[quoted(old).alias(new) for old, new in pairs])


def conform_schema(df: DataFrame, schema: StructType, table: str = "table") -> DataFrame:
    """Return ``df`` with exactly the schema's columns, in its order and types.

    Fails when a required column is missing (instead of silently filling NULLs) or when a
    value type cannot be converted safely.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise SchemaMismatch(f"{table}: missing columns {missing}; has {df.columns}")
    try:
        return df.to(schema)
    except Exception as exc:  # AnalysisException carries the offending column
        raise SchemaMismatch(f"{table}: columns do not fit {schema.simpleString()}: {exc}") from exc


def tag_source(df: DataFrame, source_id: int, column: str = "sourceId") -> DataFrame:
    """Add a constant feed id to every row."""
    return df.withColumn(column, F.lit(source_id).cast("long"))


def filter_not_null(df: DataFrame, column: str) -> DataFrame:
    """Keep rows whose ``column`` is not NULL."""
    return df.where(F.col(column).isNotNull())


def union_feeds(frames: Iterable[DataFrame]) -> DataFrame:
    """UNION ALL by column name; duplicates are kept."""
    frames = list(frames)
    if not frames:
        raise ValueError("union_feeds needs at least one DataFrame")
    out = frames[0]
    for other in frames[1:]:
        out = out.unionByName(other)
    return out


def union_distinct(pairs: Iterable[tuple[DataFrame, str]], name: str = "value") -> DataFrame:
    """One shared set of values from differently named columns of different feeds."""
    return union_feeds(df.select(quoted(col).alias(name)) for df, col in pairs).distinct()


def distinct_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct combinations of ``cols``; NULL counts as a value.  Projects before the shuffle."""
    return df.select(*[quoted(c) for c in cols]).distinct()


def group_mean(df: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Unweighted mean of each measure per group, ignoring NULLs."""
    return df.groupBy(*keys).agg(*[F.avg(quoted(m)).alias(m) for m in measures])


def group_count(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Rows per combination of ``keys``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def unpivot_positional(
    df: DataFrame, ids: Sequence[str], cols: Sequence[str], pos: str = "pos", value: str = "value"
) -> DataFrame:
    """Wide to long with a zero-based position per listed column; NULL values are kept."""
    return df.select(
        *[quoted(c) for c in ids],
        F.posexplode(F.array(*[quoted(c) for c in cols])).alias(pos, value),
    ).withColumn(pos, F.col(pos).cast("int"))


def preview(df: DataFrame, n: int, order_by: Sequence[str] | None = None) -> DataFrame:
    """First ``n`` rows; with ``order_by`` the choice is deterministic (a top-n sort)."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)
