"""Winning back outcome lines whose crime id was mistyped.

A lost id is compared only with record ids that share one of its segments in the same place.
An id with at most k changed characters keeps at least one of k + 1 segments whole, so no match
is missed and no pair of ids is compared without a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import fixed_width, head_before
from starmart.plans.staging import CRIME_ID_FIELD
from starmart.sources.catalog import Warehouse

REPAIRED_LINES = "repaired_outcome_lines"
#: Characters that may differ.
MOST_CHANGES = 2


def segments(text: str, length: int, parts: int) -> Column:
    """A text of the given length, cut into parts: an array of (part, piece)."""
    cuts = [length * k // parts for k in range(parts + 1)]
    return F.array(*[
        F.struct(F.lit(k).alias("part"), F.substring(text, a + 1, b - a).alias("piece"))
        for k, (a, b) in enumerate(zip(cuts, cuts[1:]))])


def changed_characters(a: Column, b: Column) -> Column:
    """In how many places two texts of equal length differ."""
    return F.size(F.filter(F.zip_with(F.split(a, ""), F.split(b, ""), lambda x, y: x != y), lambda d: d))


def near_matches(lost: DataFrame, known: DataFrame, length: int, most_changes: int = MOST_CHANGES) -> DataFrame:
    """Pairs of a lost and a known id that differ in at most ``most_changes`` characters.

    Both sides hold distinct ids of the given length in a column ``crimeId``.  Returns ``crimeId``
    and ``knownId``, each pair once: it counts for its first common segment."""
    parts = most_changes + 1
    cut = lambda df, name: df.select(F.col("crimeId").alias(name), F.inline(segments("crimeId", length, parts)))
    pairs = cut(lost, "crimeId").join(cut(known, "knownId"), ["part", "piece"])
    ours, theirs = segments("crimeId", length, parts), segments("knownId", length, parts)
    first = F.array_min(F.transform(
        F.filter(F.arrays_zip(ours.alias("a"), theirs.alias("b")), lambda z: z["a"] == z["b"]), lambda z: z["a"]["part"]))
    near = changed_characters(F.col("crimeId"), F.col("knownId")) <= most_changes
    return pairs.where((F.col("part") == first) & near).select("crimeId", "knownId")


def line_crime_id() -> Column:
    """The crime id on an outcome line, as the loads read it."""
    return fixed_width(head_before(F.col("line"), ":"), *CRIME_ID_FIELD)


def repair_crime_ids(records: DataFrame, lines: DataFrame) -> DataFrame:
    """For each whole crime id on the lines that no record has: ``crimeId``, the ``lines`` with it,
    the number of record ids that nearly match (``candidates``), and the one that does, if it is
    the only one (``repairedId``).  Takes the raw feeds; ids are compared case by case."""
    length = CRIME_ID_FIELD[1]
    known = records.select(F.col("crime_id").alias("crimeId")).where(F.length("crimeId") == length).distinct()
    found = lines.where(F.length("line") > 0).select(line_crime_id().alias("crimeId"))
    counted = found.where(F.length("crimeId") == length).groupBy("crimeId").agg(F.count(F.lit(1)).alias("lines"))
    lost = counted.join(known, "crimeId", "left_anti")
    matches = near_matches(lost.select("crimeId"), known, length).groupBy("crimeId").agg(
        F.count(F.lit(1)).alias("n"), F.min("knownId").alias("knownId"))
    return lost.join(matches, "crimeId", "left").select(
        "crimeId", "lines", F.coalesce("n", F.lit(0)).cast("long").alias("candidates"),
        F.when(F.col("n") == 1, F.col("knownId")).alias("repairedId"))


def with_repaired_ids(lines: DataFrame, repairs: DataFrame) -> DataFrame:
    """The raw lines, each lost id replaced by its repaired one; all else stays as it is."""
    start, length = CRIME_ID_FIELD
    new = repairs.where(F.col("repairedId").isNotNull()).select(F.col("crimeId").alias("_lost"), "repairedId")
    fixed = F.overlay("line", "repairedId", F.lit(start), F.lit(length))
    return lines.join(new, line_crime_id() == F.col("_lost"), "left").select(
        *[F.when(F.col("repairedId").isNotNull(), fixed).otherwise(F.col("line")).alias("line") if c == "line" else F.col(c)
          for c in lines.columns])


def repair_outcome_lines(records: DataFrame, lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Store the outcome lines with repaired ids, ready for the fact loads, and return the repairs."""
    repairs = warehouse.write(repair_crime_ids(records, lines), "crime_id_repairs")
    warehouse.write(with_repaired_ids(lines, repairs), REPAIRED_LINES)
    return repairs
