"""The feeds as the police forces and the air network deliver them: CSV and text files.

A delivery is a folder with these files, each of which may also be a folder of part files:

* ``records-<feed id>.csv`` and ``outcomes-<feed id>.txt`` for every police feed;
* ``air_readings.csv``, ``pollutant_norms.csv`` and ``police_forces.csv``.

CSV columns are found by the names in the header.  A small sample of a file is named
``<stem>1000.<ext>``; norms and forces have none.  A :class:`Layout` lists other names of files
and columns.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.relational import project_rename, tag_source, union_feeds
from starmart.sources.feeds import (
    AIR_READINGS,
    CRIME_RECORDS,
    FEED_SCHEMAS,
    POLICE_FORCES,
    POLLUTANT_NORMS,
    require_columns,
)
from starmart.sources.files import scan_csv, scan_feed_variant, scan_lines

RECORD_COLUMNS = {
    "Crime ID": "crime_id",
    "Month": "month",
    "Location": "location",
    "LSOA code": "lsoa_code",
    "LSOA name": "lsoa_name",
    "Crime type": "crime_type",
}


@dataclass(frozen=True)
class Layout:
    """How a publisher names its files and heads their columns, where that isn't the usual way."""

    #: Usual file name to the one delivered.
    files: Mapping[str, str] = field(default_factory=dict)
    #: For each feed, usual heading to the one delivered.  All names are matched exactly.  If air
    #: readings are listed here, the norms must name pollutants by these headings too.
    columns: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    #: Whether values may hold line breaks.  Without them, several tasks can share a large file.
    line_breaks: bool = True

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Layout:
        """The layout in a JSON file with the keys files, columns and line_breaks, all optional."""
        return cls(**json.loads(spark.read.text(path, wholetext=True).first()[0]))


def records_file(feed_id: int) -> str:
    return f"records-{feed_id}.csv"


def outcomes_file(feed_id: int) -> str:
    return f"outcomes-{feed_id}.txt"


def typed(spark: SparkSession, path: str, name: str, layout: Layout) -> DataFrame:
    """A feed's CSV, its known columns with their types: in the order of its own header, or in the
    usual order if the layout lists its headings."""
    types = {f.name: f.dataType.simpleString() for f in FEED_SCHEMAS[name].fields}
    theirs = layout.columns.get(name)
    if theirs:
        heads = {theirs.get(c, c): c for c in types}
        found = project_rename(scan_csv(spark, path, {h: types[c] for h, c in heads.items()}, layout.line_breaks), heads)
    else:
        header = spark.read.csv(path, header=True).columns
        found = scan_csv(spark, path, {c: types.get(c, "string") for c in header}, layout.line_breaks)
    require_columns(found, name)
    return found


def read_delivery(
    spark: SparkSession,
    folder: str,
    feed_ids: Sequence[int] | None = None,
    small: bool = False,
    layout: Layout = Layout(),
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame, DataFrame]:
    """The raw records, outcome lines, air readings, norms and forces of a delivery.

    The police feeds are those of ``police_forces.csv`` unless given.  Fails naming the file or
    the columns if any is missing.  Deliveries have no publication times."""
    path = lambda file, small=small: scan_feed_variant(folder, layout.files.get(file, file), small)
    forces = typed(spark, path(f"{POLICE_FORCES}.csv", False), POLICE_FORCES, layout)
    if feed_ids is None:
        feed_ids = sorted({r["id"] for r in forces.select("id").collect()})
    unknown = F.lit(None).cast("timestamp")
    theirs = layout.columns.get(CRIME_RECORDS, {})
    heads = {theirs.get(head, head): column for head, column in RECORD_COLUMNS.items()}
    records = union_feeds(
        tag_source(
            project_rename(
                scan_csv(spark, path(records_file(k)), dict.fromkeys(heads, "string"), layout.line_breaks), heads),
            k, "source_id")
        for k in feed_ids)
    lines = union_feeds(tag_source(scan_lines(spark, path(outcomes_file(k))), k, "source_id") for k in feed_ids)
    return (
        records.withColumn("published_at", unknown),
        lines.withColumn("published_at", unknown),
        typed(spark, path(f"{AIR_READINGS}.csv"), AIR_READINGS, layout),
        typed(spark, path(f"{POLLUTANT_NORMS}.csv", False), POLLUTANT_NORMS, layout),
        forces,
    )
