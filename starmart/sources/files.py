"""Flat-file scans for feeds delivered as CSV or fixed-width text.

CSV is read as text and converted by column name with ``try_cast``: a declared CSV schema
binds by position and ignores the header, and inferred types turn ``2017-03`` into a
timestamp.  Fixed-width text is read line by line with blank lines skipped.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.relational import SchemaMismatch, quoted, union_feeds


# How CSV files hold any text unchanged: values with quotes, commas or line breaks are quoted,
# quotes are doubled, and NULL is an empty field while empty text is a quoted one.
CSV_FORMAT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
_NULL_MARK = "\u0000"


def scan_csv(
    spark: SparkSession,
    path: str | Sequence[str],
    types: Mapping[str, str] | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """A header CSV; with ``types`` ({column: spark type}) only those columns, converted safely.

    Each path is read by its own header, so files may order their columns differently.  A path
    may be a folder of part files; they must share one header, or the scan fails.
    Values may hold line breaks; ``line_breaks=False`` rules that out, and lets several tasks read
    one large file."""
    options = {**CSV_FORMAT, "multiLine": line_breaks, "nullValue": _NULL_MARK, "enforceSchema": False}
    frames = []
    for one in [path] if isinstance(path, str) else path:
        raw = spark.read.csv(one, inferSchema=types is None, **options)
        missing = [c for c in types or () if c not in raw.columns]
        if missing:
            raise SchemaMismatch(f"{one}: missing columns {missing}; has {raw.columns}")
        frames.append(raw if types is None else raw.select(*[quoted(c).try_cast(t).alias(c) for c, t in types.items()]))
    return union_feeds(frames)


def scan_lines(spark: SparkSession, path: str | Sequence[str], column: str = "line") -> DataFrame:
    """One row per non-empty line of a text file, whole (no CSV splitting on commas)."""
    paths = [path] if isinstance(path, str) else list(path)
    lines = spark.read.text(paths).withColumnRenamed("value", column)
    return lines.where(F.length(column) > 0)


def scan_header(spark: SparkSession, path: str, positions: Sequence[int]) -> DataFrame:
    """Header cells at zero-based ``positions`` as rows ``(pos, name)``, ``pos`` 0, 1, 2, ...

    Only the header line is read, by the CSV reader's schema discovery.
    """
    header = spark.read.csv(path, header=True, inferSchema=False).columns
    names = [header[p] for p in positions]
    return header_rows(spark, names)


def header_rows(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """Rows ``(pos, name)`` for the given names, ``pos`` 0, 1, 2, ..."""
    return spark.range(1).select(
        F.posexplode(F.array(*[F.lit(n) for n in names])).alias("pos", "name")
    ).select(F.col("pos").cast("long").alias("pos"), "name")


def scan_feed_variant(base: str, feed: str, small: bool = False) -> str:
    """Path of a feed file, or of its small sample variant ``<stem>1000.<ext>``."""
    base = base.rstrip("/")
    if not small:
        return f"{base}/{feed}"
    stem, dot, ext = feed.rpartition(".")
    if not dot:
        return f"{base}/{feed}1000"
    return f"{base}/{stem}1000.{ext}"
