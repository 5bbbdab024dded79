"""Staging: raw feeds to typed, cleaned rows.

* Crime records keep every row; the month text becomes ``(year, month)`` (NULL when invalid).
* Outcome lines are fixed-width text: the crime id sits at characters 18-81 and the outcome
  month at 96-102 of the text before the first colon; the label is everything after the
  first colon with surrounding spaces trimmed.  Empty lines are skipped.
* Air readings get a cleaned month and NaN readings become NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyspark.sql import SparkSession

from starmart.functions import (
    fixed_width,
    head_before,
    month_parts,
    nan_to_null,
    outcome_month_parts,
    slice_string,
    split_field,
    text_after_first,
    trim_spaces,
)
from starmart.sources.catalog import Warehouse
from starmart.sources.feeds import AIR_READINGS, CRIME_RECORDS, OUTCOME_LINES, POLLUTANTS, read_feed

# One-based fixed-width fields of an outcome line (before its first colon).
CRIME_ID_FIELD = (18, 64)
OUTCOME_MONTH_FIELD = (96, 7)


def stage_records_frame(raw: DataFrame) -> DataFrame:
    """Crime records with cleaned months; text copied unchanged, NULL ids kept."""
    year, month = month_parts("month")
    return raw.select(
        F.col("crime_id").alias("crimeId"),
        year.alias("year"),
        month.alias("month"),
        F.col("location").alias("locationType"),
        F.col("lsoa_code").alias("lsoaCode"),
        F.col("lsoa_name").alias("lsoaName"),
        F.col("crime_type").alias("crimeType"),
        F.col("source_id").cast("long").alias("sourceId"),
        F.col("published_at").alias("publishedAt"),
    )


def records_quarantine_frame(raw: DataFrame) -> DataFrame:
    """Crime records whose month is missing or invalid, with the raw month text."""
    year, _ = month_parts("month")
    return raw.where(year.isNull())


def parse_outcomes_frame(raw: DataFrame, keep_line: bool = False) -> DataFrame:
    """Parse non-empty outcome lines into ``crimeId, year, month, outcome, sourceId``."""
    line = F.col("line")
    head = head_before(line, ":")
    year, month = outcome_month_parts(fixed_width(head, *OUTCOME_MONTH_FIELD))
    cols = [
        fixed_width(head, *CRIME_ID_FIELD).alias("crimeId"),
        year.alias("year"),
        month.alias("month"),
        trim_spaces(text_after_first(line, ":")).alias("outcome"),
        F.col("source_id").cast("long").alias("sourceId"),
    ]
    if keep_line:
        cols = [line.alias("line")] + cols + [F.col("published_at").alias("publishedAt")]
    return raw.where(F.length(line) > 0).select(*cols)


def outcome_quarantine_frame(raw: DataFrame) -> DataFrame:
    """Non-empty outcome lines with no colon or no valid outcome month, with a reason."""
    line = F.col("line")
    head = head_before(line, ":")
    year, _ = outcome_month_parts(fixed_width(head, *OUTCOME_MONTH_FIELD))
    reason = F.when(F.instr(line, ":") == 0, F.lit("no_colon")).when(year.isNull(), F.lit("bad_month"))
    return (
        raw.where(F.length(line) > 0)
        .select("line", F.col("source_id").alias("sourceId"), F.col("published_at").alias("publishedAt"),
                reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def stage_air_frame(raw: DataFrame) -> DataFrame:
    """Air readings with cleaned months and NaN turned into NULL."""
    year, month = month_parts("month")
    return raw.select(
        year.alias("year"),
        month.alias("month"),
        F.col("station"),
        *[nan_to_null(p).cast("double").alias(p) for p in POLLUTANTS],
    )


# ---------------------------------------------------------------------- queries
# Each staging job writes its output (and its quarantine) once per run below a fresh
# warehouse folder and returns the stored result.


def stage_crime_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage both forces' records by column name with declared types; keep every row and
    write rows with a missing or invalid month apart, with their raw month."""
    raw = read_feed(spark, data_dir, CRIME_RECORDS)
    wh = Warehouse.fresh(spark, "stage-records")
    wh.write(records_quarantine_frame(raw), "quarantine_crime_records")
    return wh.write(stage_records_frame(raw), "stg_crime_records")


def parse_outcome_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the fixed-width outcome feed; lines with no colon or no valid month are also
    written to a quarantine table."""
    raw = read_feed(spark, data_dir, OUTCOME_LINES)
    wh = Warehouse.fresh(spark, "parse-outcomes")
    wh.write(outcome_quarantine_frame(raw), "quarantine_outcome_lines")
    return wh.write(parse_outcomes_frame(raw), "stg_outcomes")


def stage_air_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the wide air feed: cleaned month, NaN readings as missing values."""
    raw = read_feed(spark, data_dir, AIR_READINGS)
    wh = Warehouse.fresh(spark, "stage-air")
    return wh.write(stage_air_frame(raw), "stg_air_readings")


def split_outcome_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every outcome line on colons: the head and the raw label up to a second colon."""
    raw = read_feed(spark, data_dir, OUTCOME_LINES, ["line"])
    return raw.select("line", split_field("line", ":", 0).alias("head"),
                      split_field("line", ":", 1).alias("rawLabel"))


def slice_outcome_lines(spark: SparkSession, data_dir: str, lo: int = 17, hi: int = 81) -> DataFrame:
    """Zero-based, end-exclusive, clamped slice of every outcome line (the crime id field)."""
    raw = read_feed(spark, data_dir, OUTCOME_LINES, ["line"])
    return raw.select("line", slice_string("line", lo, hi).alias("piece"))


# ---------------------------------------------------------------------- reference SQL
# DuckDB SQL over the raw feeds (registered as views under their names) that states the
# staged feeds, the dimensions and the detail fact.  Queries append their final SELECT.

_VALID_RECORD_MONTH = (
    "((regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{1,2}}') "
    "AND TRY_CAST(split_part({c}, '-', 2) AS INTEGER) BETWEEN 1 AND 12) "
    "OR (regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
    "AND try_strptime({c}, '%Y-%m-%d') IS NOT NULL))"
)
_VALID_OUTCOME_MONTH = (
    "(regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{1,2}}') "
    "AND TRY_CAST(split_part({c}, '-', 2) AS INTEGER) BETWEEN 1 AND 12)"
)


def _record_year(c: str) -> str:
    return f"CASE WHEN {_VALID_RECORD_MONTH.format(c=c)} THEN TRY_CAST(substr({c}, 1, 4) AS INTEGER) END"


def _record_month(c: str) -> str:
    return f"CASE WHEN {_VALID_RECORD_MONTH.format(c=c)} THEN TRY_CAST(split_part({c}, '-', 2) AS INTEGER) END"


_HEAD = "split_part(line, ':', 1)"
_PIECE = f"substr({_HEAD}, 96, 7)"

STAGED_FEEDS_SQL = f"""
records AS (
  SELECT crime_id AS crimeId, {_record_year('month')} AS year, {_record_month('month')} AS month,
         location AS locationType, lsoa_code AS lsoaCode, lsoa_name AS lsoaName,
         crime_type AS crimeType, source_id AS sourceId, published_at AS publishedAt
  FROM crime_records
),
outcomes AS (
  SELECT line, substr({_HEAD}, 18, 64) AS crimeId,
         CASE WHEN {_VALID_OUTCOME_MONTH.format(c=_PIECE)} THEN TRY_CAST(substr({_PIECE}, 1, 4) AS INTEGER) END AS year,
         CASE WHEN {_VALID_OUTCOME_MONTH.format(c=_PIECE)} THEN TRY_CAST(split_part({_PIECE}, '-', 2) AS INTEGER) END
           AS month,
         CASE WHEN strpos(line, ':') > 0 THEN trim(substr(line, strpos(line, ':') + 1), ' ') END AS outcome,
         source_id AS sourceId, published_at AS publishedAt
  FROM outcome_lines WHERE length(line) > 0
),
air AS (
  SELECT {_record_year('month')} AS year, {_record_month('month')} AS month, station,
         CASE WHEN NOT isnan(nitric_oxide) THEN nitric_oxide END AS nitric_oxide,
         CASE WHEN NOT isnan(nitrogen_dioxide) THEN nitrogen_dioxide END AS nitrogen_dioxide,
         CASE WHEN NOT isnan(oxides_of_nitrogen) THEN oxides_of_nitrogen END AS oxides_of_nitrogen,
         CASE WHEN NOT isnan(ozone) THEN ozone END AS ozone,
         CASE WHEN NOT isnan(pm10) THEN pm10 END AS pm10,
         CASE WHEN NOT isnan(pm25) THEN pm25 END AS pm25,
         CASE WHEN NOT isnan(sulphur_dioxide) THEN sulphur_dioxide END AS sulphur_dioxide
  FROM air_readings
)"""

STAGE_CRIME_RECORDS_SQL = "WITH " + STAGED_FEEDS_SQL + """
SELECT crimeId, year, month, locationType, lsoaCode, lsoaName, crimeType, sourceId, publishedAt FROM records"""

PARSE_OUTCOME_LINES_SQL = "WITH " + STAGED_FEEDS_SQL + """
SELECT crimeId, year, month, outcome, sourceId FROM outcomes"""

STAGE_AIR_READINGS_SQL = "WITH " + STAGED_FEEDS_SQL + """
SELECT year, month, station, nitric_oxide, nitrogen_dioxide, oxides_of_nitrogen, ozone, pm10, pm25,
       sulphur_dioxide FROM air"""

SPLIT_OUTCOME_FIELDS_SQL = """
SELECT line, split_part(line, ':', 1) AS head,
       CASE WHEN strpos(line, ':') > 0 THEN split_part(line, ':', 2) END AS rawLabel
FROM outcome_lines"""

SLICE_OUTCOME_LINES_SQL = """
SELECT line, substr(line, 18, 64) AS piece FROM outcome_lines"""
