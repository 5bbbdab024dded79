"""Star-join reports over the crime fact.

Every report counts matched outcome-record pairs (rows of the detail fact).  They are
computed from the aggregate fact keyed by natural keys, which is already small, and label
it with the small dimensions; no report re-reads per-pair rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.operators.joins import bounded_broadcast
from starmart.plans.model import STAR_MODEL_SQL, StarModel


def _sources(model: StarModel) -> DataFrame:
    # The feed seed is a fixed table of a few rows; the planner broadcasts it by its size.
    return model.d_source.select(F.col("id").alias("sourceId"), "source")


def _types(model: StarModel) -> DataFrame:
    dim = model.d_crime_type.select(F.col("id").alias("crimeTypeId"), "crimeType")
    return bounded_broadcast(dim, model.rows_of("d_crime_type"))


def type_source(model: StarModel, counts: DataFrame | None = None) -> DataFrame:
    """Crimes per crime category and police feed."""
    counts = model.crime_counts if counts is None else counts
    agg = counts.groupBy("crimeType", "sourceId").agg(F.sum("count").alias("crimes"))
    return agg.join(_sources(model), "sourceId", "inner").select(
        F.col("crimes").cast("long").alias("crimes"), "crimeType", "source")


def type_outcome(model: StarModel) -> DataFrame:
    """Crimes per crime category and cleaned outcome label."""
    agg = model.crime_counts.groupBy("crimeType", "outcome").agg(F.sum("count").alias("crimes"))
    return agg.select(F.col("crimes").cast("long").alias("crimes"), "crimeType", "outcome")


def area_type(model: StarModel) -> DataFrame:
    """Crimes per census area code and crime category, places rolled up to their area."""
    agg = model.crime_counts.groupBy("lsoaCode", "crimeType").agg(F.sum("count").alias("crimes"))
    return agg.select(F.col("crimes").cast("long").alias("crimes"), "lsoaCode", "crimeType")


def area_month(model: StarModel) -> DataFrame:
    """Crimes per census area and outcome month."""
    agg = model.crime_counts.groupBy("lsoaCode", "year", "month").agg(F.sum("count").alias("crimes"))
    return agg.select("lsoaCode", "year", "month", F.col("crimes").cast("long").alias("crimes"))


def month_type(model: StarModel) -> DataFrame:
    """Crimes per outcome month and crime category."""
    agg = model.crime_counts.groupBy("year", "month", "crimeType").agg(F.sum("count").alias("crimes"))
    return agg.select("year", "month", "crimeType", F.col("crimes").cast("long").alias("crimes"))


def report_matrix(report: DataFrame, key: str, series: str, values: Iterable[str] | None = None,
                  measure: str = "crimes") -> DataFrame:
    """Pivot a report into a matrix: one row per ``key``, one column per ``series`` value.

    Pass ``values`` when the column set is known (it avoids a pass to discover it).
    """
    grouped = report.groupBy(key)
    pivoted = grouped.pivot(series, list(values)) if values is not None else grouped.pivot(series)
    return pivoted.agg(F.sum(measure))


def ranked(report: DataFrame, partition: list[str], measure: str, limit: int) -> DataFrame:
    """Rows whose rank within their ``partition`` group (1 + rows of the group with strictly
    more ``measure``) is at most ``limit``; use :func:`top_ranked` for a ranking over all rows."""
    if not partition:
        raise ValueError("ranked needs partition columns; use top_ranked for a global ranking")
    w = Window.partitionBy(*partition).orderBy(F.col(measure).desc())
    return report.withColumn("rank", F.rank().over(w).cast("int")).where(F.col("rank") <= limit)


# ---------------------------------------------------------------------- queries


def crimes_by_type_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship star-join report: crimes per crime category and police feed."""
    return type_source(StarModel.from_dir(spark, data_dir))


def crimes_by_type_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crimes per crime category and outcome label."""
    return type_outcome(StarModel.from_dir(spark, data_dir))


def crimes_by_area_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crimes per census area and crime category."""
    return area_type(StarModel.from_dir(spark, data_dir))


def crimes_by_area_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crimes per census area and outcome month (the busy-area skewed workload)."""
    return area_month(StarModel.from_dir(spark, data_dir))


def monthly_crime_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crimes per outcome month and crime category, for trend charts."""
    return month_type(StarModel.from_dir(spark, data_dir))


def crimes_rolling_12_months_by_area(spark: SparkSession, data_dir: str, months: int = 12) -> DataFrame:
    """Per census area and month with crimes: that month's crimes and the total over it and
    the ``months - 1`` calendar months before it.

    The window is partitioned by area over one row per month with crimes, so even the
    busiest area holds at most one row per calendar month.
    """
    per_month = area_month(StarModel.from_dir(spark, data_dir)).withColumn(
        "idx", F.col("year") * 12 + F.col("month"))
    w = Window.partitionBy("lsoaCode").orderBy("idx").rangeBetween(-(months - 1), 0)
    return per_month.select("lsoaCode", "year", "month", "crimes",
                            F.sum("crimes").over(w).cast("long").alias("rollingCrimes"))


def crimes_by_type_source_area_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship report over the area-match fact (each pair once per place in its area)."""
    model = StarModel.from_dir(spark, data_dir)
    fact = model.f_crime_area_match
    types = _types(model)
    agg = fact.groupBy("crimeTypeId", "sourceId").agg(F.sum("count").alias("crimes"))
    return agg.join(types, "crimeTypeId").join(_sources(model), "sourceId").select(
        F.col("crimes").cast("long").alias("crimes"), "crimeType", "source")


def _area_match_labelled(model: StarModel) -> DataFrame:
    fact = model.f_crime_area_match
    locations = model.d_location.select(F.col("id").alias("locationId"), "lsoaCode")
    outcomes = model.d_crime_outcome_type.select(F.col("id").alias("outcomeId"), "outcome")
    return (fact.join(_types(model), "crimeTypeId")
            .join(locations, "locationId")
            .join(bounded_broadcast(outcomes, model.rows_of("d_crime_outcome_type")), "outcomeId"))


def crimes_by_area_type_area_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """The area-by-type report in area-match mode: each pair counts once per place in its area,
    so an area's counts are multiplied by its number of places."""
    labelled = _area_match_labelled(StarModel.from_dir(spark, data_dir))
    return labelled.groupBy("lsoaCode", "crimeType").agg(F.sum("count").cast("long").alias("crimes")).select(
        "crimes", "lsoaCode", "crimeType")


def crimes_by_type_outcome_area_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type-by-outcome report in area-match mode (pairs counted once per place in the area)."""
    labelled = _area_match_labelled(StarModel.from_dir(spark, data_dir))
    return labelled.groupBy("crimeType", "outcome").agg(F.sum("count").cast("long").alias("crimes")).select(
        "crimes", "crimeType", "outcome")


def crimes_for_sources(spark: SparkSession, data_dir: str, ids: Iterable[int] = (0,)) -> DataFrame:
    """Detail fact rows for chosen police feeds: location id, crime category and feed name."""
    ids = [int(i) for i in ids]
    model = StarModel.from_dir(spark, data_dir)
    if not ids:
        return spark.createDataFrame([], "locationId bigint, crimeType string, source string")
    records = model.records.where(F.col("sourceId").isin(ids))
    detail = model.detail_for(records=records)
    types = _types(model)
    return detail.join(types, "crimeTypeId").join(_sources(model), "sourceId").select(
        "locationId", "crimeType", "source")


def crimes_cube_type_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crimes by category and feed with subtotals per category, per feed and a grand total."""
    model = StarModel.from_dir(spark, data_dir)
    base = type_source(model)
    cube = base.cube("crimeType", "source").agg(
        F.sum("crimes").cast("long").alias("crimes"),
        F.grouping_id("crimeType", "source").cast("int").alias("rolledUp"),
    )
    # A cube over no rows has no grand total, so that comes from an aggregate of its own.
    total = base.agg(F.coalesce(F.sum("crimes"), F.lit(0)).cast("long").alias("crimes")).select(
        F.lit(None).cast("string").alias("crimeType"), F.lit(None).cast("string").alias("source"),
        F.lit(3).alias("rolledUp"), "crimes")
    return cube.where(F.col("rolledUp") < 3).select("crimeType", "source", "rolledUp", "crimes").unionByName(total)


def crime_type_share_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each crime category within each police feed's crimes."""
    base = type_source(StarModel.from_dir(spark, data_dir))
    w = Window.partitionBy("source")
    return base.select("source", "crimeType", "crimes",
                       (F.col("crimes") / F.sum("crimes").over(w)).alias("share"))


def top_outcomes_per_crime_type(spark: SparkSession, data_dir: str, limit: int = 3) -> DataFrame:
    """Per crime category, the outcome labels ranked in its top ``limit`` (ties share a rank)."""
    base = type_outcome(StarModel.from_dir(spark, data_dir))
    return ranked(base, ["crimeType"], "crimes", limit).select("crimeType", "outcome", "crimes", "rank")


def top_areas_by_crimes(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """The census areas with the most crimes, ranked, ties at the edge included.

    An area's rank is 1 + the number of areas with strictly more crimes, so it depends only
    on its total: the distinct totals are ranked (at most ``limit`` of them can reach a rank
    of ``limit``) and the ranks are broadcast back to the areas, however many tie.
    """
    base = area_type(StarModel.from_dir(spark, data_dir))
    per_area = base.groupBy("lsoaCode").agg(F.sum("crimes").cast("long").alias("crimes"))
    return top_ranked(per_area, "crimes", limit).select("lsoaCode", "crimes", "rank")


def top_ranked(rows: DataFrame, measure: str, limit: int) -> DataFrame:
    """Rows whose rank (1 + rows with strictly more ``measure``) is at most ``limit``.

    Ranks depend only on the measure, so the distinct values are ranked (at most ``limit``
    of them can reach rank ``limit``) and broadcast back; no window spans the rows.
    """
    values = rows.groupBy(measure).agg(F.count(F.lit(1)).alias("_n"))
    top = values.orderBy(F.col(measure).desc()).limit(limit)
    # At most ``limit`` rows: the running count of rows above each value gives its rank.
    above = Window.orderBy(F.col(measure).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = top.select(measure, (F.coalesce(F.sum("_n").over(above), F.lit(0)) + 1).cast("int").alias("rank"))
    return rows.join(F.broadcast(ranks.where(F.col("rank") <= limit)), measure)


def report_matrix_type_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship report as a matrix: a row per crime category, a column per police feed."""
    model = StarModel.from_dir(spark, data_dir)
    names = [r["source"] for r in model.d_source.select("source").orderBy("id").collect()]
    return report_matrix(type_source(model), "crimeType", "source", names)


def report_matrix_type_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crimes as a matrix: a row per crime category, a column per outcome label."""
    model = StarModel.from_dir(spark, data_dir)
    base = type_outcome(model)
    return report_matrix(base, "crimeType", "outcome")


def report_matrix_area_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crimes as a matrix: a row per census area, a column per crime category."""
    model = StarModel.from_dir(spark, data_dir)
    base = area_type(model)
    return report_matrix(base, "lsoaCode", "crimeType")


# ---------------------------------------------------------------------- reference SQL

_LABELLED = """
labelled AS (
  SELECT f.*, ct.crimeType, s.source, ot.outcome, l.lsoaCode, t.year, t.month
  FROM f_crime_detail f
  JOIN d_crime_type ct ON ct.id = f.crimeTypeId
  JOIN d_source s ON s.id = f.sourceId
  JOIN d_crime_outcome_type ot ON ot.id = f.outcomeId
  JOIN d_location l ON l.id = f.locationId
  JOIN d_time t ON t.id = f.timeId
)"""

CRIMES_BY_TYPE_SOURCE_SQL = "WITH " + STAR_MODEL_SQL + "," + _LABELLED + """
SELECT CAST(count(*) AS BIGINT) AS crimes, crimeType, source FROM labelled GROUP BY crimeType, source"""

CRIMES_BY_TYPE_OUTCOME_SQL = "WITH " + STAR_MODEL_SQL + "," + _LABELLED + """
SELECT CAST(count(*) AS BIGINT) AS crimes, crimeType, outcome FROM labelled GROUP BY crimeType, outcome"""

CRIMES_BY_AREA_TYPE_SQL = "WITH " + STAR_MODEL_SQL + "," + _LABELLED + """
SELECT CAST(count(*) AS BIGINT) AS crimes, lsoaCode, crimeType FROM labelled GROUP BY lsoaCode, crimeType"""

CRIMES_BY_AREA_MONTH_SQL = "WITH " + STAR_MODEL_SQL + "," + _LABELLED + """
SELECT lsoaCode, year, month, CAST(count(*) AS BIGINT) AS crimes FROM labelled GROUP BY lsoaCode, year, month"""

MONTHLY_CRIME_TREND_SQL = "WITH " + STAR_MODEL_SQL + "," + _LABELLED + """
SELECT year, month, crimeType, CAST(count(*) AS BIGINT) AS crimes FROM labelled GROUP BY year, month, crimeType"""

CRIMES_BY_TYPE_SOURCE_AREA_MATCH_SQL = "WITH " + STAR_MODEL_SQL + """,
area_pairs AS (
  SELECT r.crimeType, s.source
  FROM outcomes o
  JOIN records r ON r.crimeId = o.crimeId
  JOIN d_time t ON t.year = o.year AND t.month = o.month
  JOIN d_location l ON l.lsoaCode = r.lsoaCode AND l.lsoaName = r.lsoaName
  JOIN d_crime_type ct ON ct.crimeType = r.crimeType
  JOIN d_crime_outcome_type ot ON ot.outcome = o.outcome
  JOIN d_source s ON s.id = r.sourceId
)
SELECT CAST(count(*) AS BIGINT) AS crimes, crimeType, source FROM area_pairs GROUP BY crimeType, source"""

CRIMES_FOR_SOURCES_SQL = "WITH " + STAR_MODEL_SQL + "," + _LABELLED + """
SELECT locationId, crimeType, source FROM labelled WHERE sourceId IN (0)"""

CRIMES_CUBE_TYPE_SOURCE_SQL = "WITH " + STAR_MODEL_SQL + "," + _LABELLED + """
SELECT crimeType, source, CAST(grouping(crimeType, source) AS INTEGER) AS rolledUp,
       CAST(count(*) AS BIGINT) AS crimes
FROM labelled GROUP BY CUBE (crimeType, source)"""

CRIME_TYPE_SHARE_BY_SOURCE_SQL = "WITH " + STAR_MODEL_SQL + "," + _LABELLED + """,
r AS (SELECT source, crimeType, CAST(count(*) AS BIGINT) AS crimes FROM labelled GROUP BY source, crimeType)
SELECT source, crimeType, crimes, crimes / sum(crimes) OVER (PARTITION BY source) AS share FROM r"""

TOP_OUTCOMES_PER_CRIME_TYPE_SQL = "WITH " + STAR_MODEL_SQL + "," + _LABELLED + """,
r AS (SELECT crimeType, outcome, CAST(count(*) AS BIGINT) AS crimes FROM labelled GROUP BY crimeType, outcome),
k AS (SELECT *, CAST(rank() OVER (PARTITION BY crimeType ORDER BY crimes DESC) AS INTEGER) AS rank FROM r)
SELECT crimeType, outcome, crimes, rank FROM k WHERE rank <= 3"""

TOP_AREAS_BY_CRIMES_SQL = "WITH " + STAR_MODEL_SQL + "," + _LABELLED + """,
r AS (SELECT lsoaCode, CAST(count(*) AS BIGINT) AS crimes FROM labelled GROUP BY lsoaCode),
k AS (SELECT *, CAST(rank() OVER (ORDER BY crimes DESC) AS INTEGER) AS rank FROM r)
SELECT lsoaCode, crimes, rank FROM k WHERE rank <= 10"""

REPORT_MATRIX_TYPE_SOURCE_SQL = "WITH " + STAR_MODEL_SQL + "," + _LABELLED + """
SELECT crimeType,
       CAST(sum(CASE WHEN source = 'City' THEN 1 END) AS BIGINT) AS City,
       CAST(sum(CASE WHEN source = 'Metropolitan' THEN 1 END) AS BIGINT) AS Metropolitan
FROM labelled GROUP BY crimeType"""

_AREA_PAIRS = """,
area_pairs AS (
  SELECT r.crimeType, o.outcome, l.lsoaCode
  FROM outcomes o
  JOIN records r ON r.crimeId = o.crimeId
  JOIN d_time t ON t.year = o.year AND t.month = o.month
  JOIN d_location l ON l.lsoaCode = r.lsoaCode AND l.lsoaName = r.lsoaName
  JOIN d_crime_type ct ON ct.crimeType = r.crimeType
  JOIN d_crime_outcome_type ot ON ot.outcome = o.outcome
)"""

CRIMES_BY_AREA_TYPE_AREA_MATCH_SQL = "WITH " + STAR_MODEL_SQL + _AREA_PAIRS + """
SELECT CAST(count(*) AS BIGINT) AS crimes, lsoaCode, crimeType FROM area_pairs GROUP BY lsoaCode, crimeType"""

CRIMES_BY_TYPE_OUTCOME_AREA_MATCH_SQL = "WITH " + STAR_MODEL_SQL + _AREA_PAIRS + """
SELECT CAST(count(*) AS BIGINT) AS crimes, crimeType, outcome FROM area_pairs GROUP BY crimeType, outcome"""

CRIMES_ROLLING_12_MONTHS_BY_AREA_SQL = "WITH " + STAR_MODEL_SQL + "," + _LABELLED + """,
m AS (SELECT lsoaCode, year, month, year * 12 + month AS idx, CAST(count(*) AS BIGINT) AS crimes
      FROM labelled GROUP BY lsoaCode, year, month)
SELECT lsoaCode, year, month, crimes,
       CAST(sum(crimes) OVER (PARTITION BY lsoaCode ORDER BY idx RANGE BETWEEN 11 PRECEDING AND CURRENT ROW) AS BIGINT)
         AS rollingCrimes
FROM m"""
