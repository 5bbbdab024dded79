"""Analyses that follow single crimes: their current record, their outcomes and their progress.

Outcome lines are first reduced to the distinct months and labels of each crime, which the
calendar and the number of labels bound, so a crime id that fills much of a feed stays small
in every later step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions import month_index, month_parts
from starmart.plans.model import STAR_MODEL_SQL, StarModel
from starmart.plans.staging import STAGED_FEEDS_SQL, _record_month, _record_year, parse_outcomes_frame
from starmart.session import utc_wall_clock
from starmart.sources.catalog import Warehouse
from starmart.sources.feeds import CRIME_RECORDS, OUTCOME_LINES, read_feed

#: Outcome labels of crimes that somebody was charged with or cautioned for.
RESOLVED_LABELS = ("Suspect charged", "Charged under related case", "Caution issued to offender")

F_CRIME_LIFECYCLE = "f_crime_lifecycle"


def outcome_steps(lines: DataFrame) -> DataFrame:
    """The distinct (crimeId, idx, outcome) of parsed outcome lines, idx being the month's index."""
    usable = lines.where(F.col("year").isNotNull() & F.col("outcome").isNotNull())
    return usable.select("crimeId", month_index("year", "month").alias("idx"), "outcome").distinct()


def year_of(idx: Column) -> Column:
    """The year of a month index."""
    return F.floor((idx - 1) / 12).cast("int")


def month_of(idx: Column) -> Column:
    """The calendar month of a month index."""
    return ((idx - 1) % 12 + 1).cast("int")


def outcome_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which outcome follows which in a crime's next outcome month, how often, and how soon."""
    steps = outcome_steps(parse_outcomes_frame(read_feed(spark, data_dir, OUTCOME_LINES)))
    months = steps.where(F.col("crimeId").isNotNull()).groupBy("crimeId", "idx").agg(
        F.collect_list("outcome").alias("labels"))
    order = Window.partitionBy("crimeId").orderBy("idx")
    moves = (
        months.select("labels", (F.lead("idx").over(order) - F.col("idx")).alias("months"),
                      F.lead("labels").over(order).alias("next"))
        .where(F.col("next").isNotNull())
        .select("months", "next", F.explode("labels").alias("fromOutcome"))
        .select("months", "fromOutcome", F.explode("next").alias("toOutcome"))
    )
    counted = moves.groupBy("fromOutcome", "toOutcome").agg(
        F.count(F.lit(1)).alias("moves"), F.avg("months").alias("meanMonths"))
    share = F.col("moves") / F.sum("moves").over(Window.partitionBy("fromOutcome"))
    return counted.select("fromOutcome", "toOutcome", "moves", share.alias("share"), "meanMonths")


def nulls_last(*columns: str) -> list[Column]:
    """Sort keys inside a struct that put NULLs after all values."""
    return [c.alias(f"k{i}") for i, name in enumerate(columns) for c in (F.col(name).isNull(), F.col(name))]


def crime_lifecycles(records: DataFrame, lines: DataFrame) -> DataFrame:
    """One row for each crime id of the raw records: its record published last, and its first
    and latest outcome of the raw lines.  Repeated records and lines change nothing."""
    newest = (-F.unix_micros("published_at")).alias("age")
    current = (
        records.where(F.col("crime_id").isNotNull())
        .withColumn("age", newest)
        .groupBy(F.col("crime_id").alias("crimeId"))
        .agg(F.min_by(F.struct("crime_type", "lsoa_code", "month", "source_id"),
                      F.struct(*nulls_last("age", "crime_type", "lsoa_code", "month", "source_id"))).alias("r"))
    )
    year, month = month_parts(F.col("r.month"))
    current = current.select(
        "crimeId", F.col("r.crime_type").alias("crimeType"), F.col("r.lsoa_code").alias("lsoaCode"),
        F.col("r.source_id").cast("long").alias("sourceId"), year.alias("recordYear"), month.alias("recordMonth"))
    ends = outcome_steps(parse_outcomes_frame(lines)).groupBy("crimeId").agg(
        F.count(F.lit(1)).alias("n"), F.min("idx").alias("first"), F.max(F.struct("idx", "outcome")).alias("last"))
    first, latest = F.col("first"), F.col("last.idx")
    return current.join(ends, "crimeId", "left").select(
        *current.columns,
        F.coalesce("n", F.lit(0)).cast("long").alias("outcomes"),
        year_of(first).alias("firstYear"), month_of(first).alias("firstMonth"),
        year_of(latest).alias("latestYear"), month_of(latest).alias("latestMonth"),
        F.col("last.outcome").alias("latestOutcome"),
        (first - month_index("recordYear", "recordMonth")).cast("int").alias("monthsToFirst"),
    )


def load_fact_crime_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the fact with one row for each crime, from its current record to its latest outcome."""
    fact = crime_lifecycles(read_feed(spark, data_dir, CRIME_RECORDS), read_feed(spark, data_dir, OUTCOME_LINES))
    return Warehouse.fresh(spark, "lifecycle").write(fact, F_CRIME_LIFECYCLE)


def outcome_resolution_rate_by_type(
    spark: SparkSession, data_dir: str, labels: Sequence[str] = RESOLVED_LABELS
) -> DataFrame:
    """Per outcome year and crime category: matched pairs, and those whose crime has one of the
    labels in its latest outcome month."""
    model = StarModel.from_dir(spark, data_dir)
    good = F.when(F.col("outcome").isin(*labels), F.col("idx"))
    latest = outcome_steps(model.outcomes).groupBy("crimeId").agg(
        F.coalesce(F.max(good) == F.max("idx"), F.lit(False)).alias("isResolved"))
    counted = model.crime_pairs().groupBy("crimeId", "year", "crimeType").agg(F.sum("count").alias("n"))
    found = counted.join(latest, "crimeId").groupBy("year", "crimeType").agg(
        F.sum("n").cast("long").alias("pairs"),
        F.sum(F.when(F.col("isResolved"), F.col("n")).otherwise(0)).cast("long").alias("resolved"))
    return found.withColumn("share", F.col("resolved") / F.col("pairs"))


def crime_month_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each outcome month's matched pairs grew with later publications.

    A pair is published when the later of its line and its record is.  Both sides are counted
    for each crime id and publication month before they are joined."""
    model = StarModel.from_dir(spark, data_dir)
    published = utc_wall_clock(F.col("published_at"), spark)
    stamp = month_index(F.year(published), F.month(published))
    lines = parse_outcomes_frame(model.raw_lines, keep_line=True).withColumnRenamed("publishedAt", "published_at")
    nl = model.usable_lines(lines).groupBy("crimeId", "year", "month", stamp.alias("lineIdx")).agg(
        F.count(F.lit(1)).alias("nl"))
    nl = nl.join(model.time_filter, ["year", "month"])
    records = model.records.withColumnRenamed("publishedAt", "published_at")
    nr = model.usable_records(records).groupBy("crimeId", stamp.alias("recordIdx")).agg(F.count(F.lit(1)).alias("nr"))
    grown = nl.join(nr, "crimeId").groupBy("year", "month", F.greatest("lineIdx", "recordIdx").alias("idx")).agg(
        F.sum(F.col("nl") * F.col("nr")).cast("long").alias("newCrimes"))
    month = Window.partitionBy("year", "month")
    total = F.sum("newCrimes").over(month.orderBy("idx")).alias("totalCrimes")
    return grown.select("year", "month", "idx", "newCrimes", total, F.sum("newCrimes").over(month).alias("all")).select(
        "year", "month", year_of(F.col("idx")).alias("publishedYear"), month_of(F.col("idx")).alias("publishedMonth"),
        "newCrimes", "totalCrimes", (F.col("totalCrimes") / F.col("all")).alias("completeness"))


def waiting_times(cases: DataFrame, end: str) -> DataFrame:
    """How long cases stay open: the Kaplan-Meier estimate for each category.

    ``cases`` are :func:`crime_lifecycles`, observed up to the month ``end`` (``yyyy-MM``).  A case
    without an outcome by then is known to be open for as long as it was observed, and counts as
    such.  Returns one row for each category and number of months after which a case ended."""
    last = int(end[:4]) * 12 + int(end[5:])
    opened, first = month_index("recordYear", "recordMonth"), month_index("firstYear", "firstMonth")
    ended = F.coalesce(first <= last, F.lit(False))
    months = F.when(ended, F.greatest(first - opened, F.lit(0))).otherwise(last - opened)
    counted = cases.where(opened <= last).groupBy("crimeType", months.cast("int").alias("months")).agg(
        F.count(F.lit(1)).alias("cases"), F.count_if(ended).alias("ended"))
    # From here on there is one row for each category and month of the calendar, at most.
    series = Window.partitionBy("crimeType")
    later = series.orderBy("months").rowsBetween(0, Window.unboundedFollowing)
    earlier = series.orderBy("months").rowsBetween(Window.unboundedPreceding, 0)
    at_risk = counted.withColumn("atRisk", F.sum("cases").over(later)).where("ended > 0")
    still_open = F.product(1 - F.col("ended") / F.col("atRisk")).over(earlier)
    return at_risk.select("crimeType", "months", "atRisk", "ended", still_open.alias("stillOpen"))


def time_to_first_outcome(spark: SparkSession, data_dir: str, end: str = "2019-12") -> DataFrame:
    """How long crimes of each category wait for a first outcome, those still open included."""
    records = read_feed(spark, data_dir, CRIME_RECORDS)
    return waiting_times(crime_lifecycles(records, read_feed(spark, data_dir, OUTCOME_LINES)), end)


# ---------------------------------------------------------------------- reference SQL
_STEPS = """,
steps AS (SELECT DISTINCT crimeId, year * 12 + month AS idx, outcome FROM outcomes
          WHERE year IS NOT NULL AND outcome IS NOT NULL)"""

OUTCOME_TRANSITIONS_SQL = "WITH " + STAGED_FEEDS_SQL + _STEPS + """,
moves AS (
  SELECT a.outcome AS fromOutcome, b.outcome AS toOutcome, b.idx - a.idx AS months
  FROM steps a JOIN steps b ON b.crimeId = a.crimeId
   AND b.idx = (SELECT min(c.idx) FROM steps c WHERE c.crimeId = a.crimeId AND c.idx > a.idx)
)
SELECT fromOutcome, toOutcome, CAST(count(*) AS BIGINT) AS moves,
       count(*) / sum(count(*)) OVER (PARTITION BY fromOutcome) AS share, avg(months) AS meanMonths
FROM moves GROUP BY fromOutcome, toOutcome"""

LOAD_FACT_CRIME_LIFECYCLE_SQL = "WITH " + STAGED_FEEDS_SQL + _STEPS + """,
cur AS (
  SELECT crime_id AS crimeId, crime_type AS crimeType, lsoa_code AS lsoaCode, CAST(source_id AS BIGINT) AS sourceId,
         """ + _record_year("month") + """ AS recordYear, """ + _record_month("month") + """ AS recordMonth
  FROM crime_records WHERE crime_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY crime_id ORDER BY published_at DESC NULLS LAST, crime_type NULLS LAST,
          lsoa_code NULLS LAST, month NULLS LAST, source_id NULLS LAST) = 1
),
e AS (SELECT crimeId, count(*) AS n, min(idx) AS f, max(idx) AS l FROM steps GROUP BY crimeId)
SELECT cur.*, CAST(coalesce(n, 0) AS BIGINT) AS outcomes,
       CAST((f - 1) // 12 AS INTEGER) AS firstYear, CAST((f - 1) % 12 + 1 AS INTEGER) AS firstMonth,
       CAST((l - 1) // 12 AS INTEGER) AS latestYear, CAST((l - 1) % 12 + 1 AS INTEGER) AS latestMonth,
       (SELECT max(outcome) FROM steps s WHERE s.crimeId = e.crimeId AND s.idx = e.l) AS latestOutcome,
       CAST(f - (recordYear * 12 + recordMonth) AS INTEGER) AS monthsToFirst
FROM cur LEFT JOIN e ON e.crimeId = cur.crimeId"""

OUTCOME_RESOLUTION_RATE_BY_TYPE_SQL = "WITH " + STAR_MODEL_SQL + _STEPS + """,
good AS (
  SELECT DISTINCT crimeId FROM steps s
  WHERE outcome IN ('Suspect charged', 'Charged under related case', 'Caution issued to offender')
    AND idx = (SELECT max(idx) FROM steps m WHERE m.crimeId = s.crimeId)
)
SELECT t.year, ct.crimeType, CAST(count(*) AS BIGINT) AS pairs, CAST(count(g.crimeId) AS BIGINT) AS resolved,
       count(g.crimeId) / count(*) AS share
FROM f_crime_detail f JOIN d_time t ON t.id = f.timeId JOIN d_crime_type ct ON ct.id = f.crimeTypeId
LEFT JOIN good g ON g.crimeId = f.crimeId
GROUP BY t.year, ct.crimeType"""

CRIME_MONTH_COMPLETENESS_SQL = "WITH " + STAR_MODEL_SQL + """,
pairs AS (
  SELECT o.year, o.month, greatest(o.publishedAt, r.publishedAt) AT TIME ZONE 'UTC' AS published
  FROM outcomes o JOIN records r ON r.crimeId = o.crimeId
  JOIN d_time t ON t.year = o.year AND t.month = o.month
  WHERE o.outcome IS NOT NULL AND r.lsoaCode IS NOT NULL AND r.lsoaName IS NOT NULL AND r.crimeType IS NOT NULL
),
g AS (SELECT year, month, CAST(year(published) AS INTEGER) AS py, CAST(month(published) AS INTEGER) AS pm, count(*) AS n
      FROM pairs GROUP BY 1, 2, 3, 4)
SELECT year, month, py AS publishedYear, pm AS publishedMonth, CAST(n AS BIGINT) AS newCrimes,
       CAST(sum(n) OVER (PARTITION BY year, month ORDER BY py, pm) AS BIGINT) AS totalCrimes,
       sum(n) OVER (PARTITION BY year, month ORDER BY py, pm) / sum(n) OVER (PARTITION BY year, month) AS completeness
FROM g"""


TIME_TO_FIRST_OUTCOME_SQL = LOAD_FACT_CRIME_LIFECYCLE_SQL.replace("SELECT cur.*, CAST(", """, life AS (
SELECT cur.*, CAST(""", 1) + """),
cases AS (
  SELECT crimeType, coalesce(firstYear * 12 + firstMonth <= 2019 * 12 + 12, false) AS done,
         CASE WHEN firstYear * 12 + firstMonth <= 2019 * 12 + 12 THEN greatest(monthsToFirst, 0)
              ELSE 2019 * 12 + 12 - (recordYear * 12 + recordMonth) END AS months
  FROM life WHERE recordYear * 12 + recordMonth <= 2019 * 12 + 12
),
ends AS (
  SELECT crimeType, months, count(*) FILTER (done) AS ended,
         sum(count(*)) OVER (PARTITION BY crimeType ORDER BY months DESC) AS atRisk
  FROM cases GROUP BY crimeType, months
)
SELECT crimeType, CAST(months AS INTEGER) AS months, CAST(atRisk AS BIGINT) AS atRisk, ended,
       (SELECT product(1 - b.ended / b.atRisk) FROM ends b WHERE b.crimeType = a.crimeType AND b.months <= a.months) AS stillOpen
FROM ends a WHERE ended > 0"""
