"""The five raw feeds, read by column name with declared types.

Each feed is one Parquet dataset named after it inside a data folder.  Readers select only
the columns a job needs, so the scan's ``ReadSchema`` is pruned to them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

CRIME_RECORDS = "crime_records"
OUTCOME_LINES = "outcome_lines"
AIR_READINGS = "air_readings"
POLLUTANT_NORMS = "pollutant_norms"
POLICE_FORCES = "police_forces"

# Pollutant columns of the air feed, in their stored order.
POLLUTANTS = (
    "nitric_oxide",
    "nitrogen_dioxide",
    "oxides_of_nitrogen",
    "ozone",
    "pm10",
    "pm25",
    "sulphur_dioxide",
)

FEED_SCHEMAS: dict[str, StructType] = {
    CRIME_RECORDS: StructType([
        StructField("crime_id", StringType()),
        StructField("month", StringType()),
        StructField("reported_by", StringType()),
        StructField("falls_within", StringType()),
        StructField("longitude", DoubleType()),
        StructField("latitude", DoubleType()),
        StructField("location", StringType()),
        StructField("lsoa_code", StringType()),
        StructField("lsoa_name", StringType()),
        StructField("crime_type", StringType()),
        StructField("context", StringType()),
        StructField("source_id", LongType()),
        StructField("published_at", TimestampType()),
    ]),
    OUTCOME_LINES: StructType([
        StructField("line", StringType()),
        StructField("source_id", LongType()),
        StructField("published_at", TimestampType()),
    ]),
    AIR_READINGS: StructType(
        [StructField("month", StringType()), StructField("station", StringType())]
        + [StructField(p, DoubleType()) for p in POLLUTANTS]
    ),
    POLLUTANT_NORMS: StructType([
        StructField("pollution_type", StringType()),
        StructField("norm", IntegerType()),
    ]),
    POLICE_FORCES: StructType([
        StructField("id", LongType()),
        StructField("source", StringType()),
    ]),
}

# Columns the loads need, with the type family each must have.
REQUIRED_COLUMNS: dict[str, list[tuple[str, str]]] = {
    CRIME_RECORDS: [
        ("crime_id", "text"), ("month", "text"), ("location", "text"), ("lsoa_code", "text"),
        ("lsoa_name", "text"), ("crime_type", "text"), ("source_id", "integer"),
    ],
    OUTCOME_LINES: [("line", "text"), ("source_id", "integer")],
    AIR_READINGS: [("month", "text"), ("nitrogen_dioxide", "numeric"), ("ozone", "numeric"), ("pm10", "numeric")],
    POLLUTANT_NORMS: [("pollution_type", "text"), ("norm", "integer")],
    POLICE_FORCES: [("id", "integer"), ("source", "text")],
}


def feed_path(data_dir: str, name: str) -> str:
    """Path of a feed's Parquet dataset inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str, declared: bool = True) -> DataFrame:
    """The feed's rows.

    By default the declared schema is given to the reader: columns bind by name and no job
    is spent inferring the schema from file footers.  ``declared=False`` reads the schema
    the files actually carry (column order and types), for checks of the files themselves.
    """
    reader = spark.read.schema(FEED_SCHEMAS[name]) if declared else spark.read
    return reader.parquet(feed_path(data_dir, name))


def stored_columns(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    """Column names of a feed in the order its files store them (reads one footer)."""
    return spark.read.parquet(feed_path(data_dir, name)).columns


class FeedMismatch(RuntimeError):
    """A feed lacks a column that the loads need, or has it with another type."""


def require_columns(df: DataFrame, name: str) -> None:
    """Fail unless the feed, read with its stored schema, has every column the loads need.

    A reader that is given the declared schema fills missing columns with NULLs, so loads
    check the files themselves first."""
    stored = {f.name: type_family(f.dataType) for f in df.schema.fields}
    wrong = [f"{c} ({family})" for c, family in REQUIRED_COLUMNS[name] if not family_fits(stored.get(c, "missing"), family)]
    if wrong:
        raise FeedMismatch(f"feed {name} needs {', '.join(wrong)}")


def read_feed(spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The feed's columns by name, cast to their declared types (only ``columns`` if given)."""
    from pyspark.sql import functions as F

    schema = FEED_SCHEMAS[name]
    fields = [f for f in schema.fields if columns is None or f.name in columns]
    if columns is not None:
        order = {c: i for i, c in enumerate(columns)}
        fields.sort(key=lambda f: order[f.name])
    raw = read_raw(spark, data_dir, name)
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in fields])


def type_family(dtype) -> str:
    """Coarse family of a Spark type: text, integer, numeric, boolean or the type name."""
    if isinstance(dtype, StringType):
        return "text"
    if isinstance(dtype, (IntegerType, LongType)) or dtype.typeName() in ("short", "byte"):
        return "integer"
    if isinstance(dtype, (DoubleType,)) or dtype.typeName() in ("float", "decimal"):
        return "numeric"
    if isinstance(dtype, BooleanType):
        return "boolean"
    return dtype.typeName()


def family_fits(actual: str, wanted: str) -> bool:
    """Whether a column of one type family can serve where another is wanted."""
    if wanted == "numeric":
        return actual in ("numeric", "integer")
    return actual == wanted
