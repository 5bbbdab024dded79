"""Approximate and heavy-hitter statistics over the crime feeds.

Distinct counts use HyperLogLog++ (``approx_count_distinct``), which is mergeable across
partitions, so each area's estimate is built from partial sketches without shuffling ids.
Heavy hitters and medians are computed from partially aggregated counts: both shrink to
one row per key (area, or category and lag) before any shuffle, whatever the skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans.air import closest_rank_values
from starmart.plans.audits import lag_histogram
from starmart.plans.model import StarModel
from starmart.plans.staging import STAGED_FEEDS_SQL
from starmart.session import checkpoint_root
from starmart.sources.catalog import Warehouse
from starmart.sources.feeds import CRIME_RECORDS, read_feed

CRIME_SUMMARIES = "crime_summaries"
#: Sketches of 2**15 registers err by half a percent; small ones are stored as short lists.
SKETCH_BITS = 15
SPANS = (("2012-01", "2019-12"), ("2014-11", "2015-02"), ("2016-04", "2017-03"))


def approx_distinct_crimes_by_area(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per census area: records (exact) and an estimate of its distinct crime ids."""
    recs = read_feed(spark, data_dir, CRIME_RECORDS, ["crime_id", "lsoa_code"]).where(
        F.col("crime_id").isNotNull() & F.col("lsoa_code").isNotNull())
    return recs.groupBy(F.col("lsoa_code").alias("lsoaCode")).agg(
        F.count(F.lit(1)).alias("records"),
        F.greatest(F.approx_count_distinct("crime_id", rsd), F.lit(1)).cast("long").alias("distinctCrimes"),
    )


def approx_top_areas(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Census areas holding at least ``share`` of all crime records, with their row counts.

    One scan: per-area counts are combined map-side (one partial row per area and task)
    and checkpointed; the total row count is then summed from those per-area rows, so the
    areas over the threshold are found without a second pass over the records.  The counts
    are exact, which is within any error bound and never above the true count.
    """
    checkpoint_root(spark)
    recs = read_feed(spark, data_dir, CRIME_RECORDS, ["lsoa_code"])
    per_area = recs.groupBy(F.col("lsoa_code").alias("lsoaCode")).agg(
        F.count(F.lit(1)).alias("records")).checkpoint()
    total = per_area.agg(F.sum("records").alias("n")).first()["n"] or 0
    return per_area.where(F.col("lsoaCode").isNotNull() & (F.col("records") >= F.lit(total * share))).select(
        "lsoaCode", "records")


def approx_median_outcome_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crime category: outcome-record pairs and the median lag in months.

    The lag histogram has one row per category and lag value, so the cumulative sum runs
    over a few hundred rows per category; the lag whose rank is closest to half the pairs
    is chosen exactly.
    """
    hist = lag_histogram(spark, data_dir)
    picked = closest_rank_values(hist, ["crimeType"], "lag", "pairs", {"medianLag": 0.5})
    return picked.select("crimeType", F.col("total").cast("long").alias("pairs"),
                         F.col("medianLag").cast("int").alias("medianLag"))


def summarize_crimes(model: StarModel, warehouse: Warehouse) -> DataFrame:
    """Store one row for each area and month of the detail fact: its pairs, and a sketch of its crime
    ids that can be merged with others."""
    summaries = model.crime_pairs().groupBy("year", "month", "lsoaCode").agg(
        F.sum("count").cast("long").alias("pairs"), F.hll_sketch_agg("crimeId", SKETCH_BITS).alias("sketch"))
    return warehouse.write(summaries, CRIME_SUMMARIES)


def distinct_crimes(summaries: DataFrame, spans: Sequence[tuple[str, str]]) -> DataFrame:
    """The pairs and the estimated distinct crimes of each span of months (``yyyy-MM``, both ends
    included), by area and, with a NULL ``lsoaCode``, overall; from :func:`summarize_crimes` alone."""
    month = F.format_string("%04d-%02d", "year", "month")
    wanted = F.explode(F.array(*[F.struct(F.lit(a).alias("fromMonth"), F.lit(b).alias("toMonth")) for a, b in spans]))
    inside = summaries.withColumn("span", wanted).where(month.between(F.col("span.fromMonth"), F.col("span.toMonth")))
    merged = [F.sum("pairs").alias("pairs"), F.hll_union_agg("sketch").alias("sketch")]
    by_area = inside.groupBy("span", "lsoaCode").agg(*merged)
    overall = by_area.groupBy("span").agg(*merged).withColumn("lsoaCode", F.lit(None).cast("string"))
    return by_area.unionByName(overall).select(
        "span.fromMonth", "span.toMonth", "lsoaCode", "pairs", F.hll_sketch_estimate("sketch").alias("crimes"))


def distinct_crimes_any_period(
    spark: SparkSession, data_dir: str, spans: Sequence[tuple[str, str]] = SPANS
) -> DataFrame:
    """How many different crimes lie behind the fact in some spans of months.

    Monthly numbers can't be added up, as a crime can have outcomes in several months."""
    model = StarModel.from_dir(spark, data_dir)
    return distinct_crimes(summarize_crimes(model, Warehouse.fresh(spark, "summaries")), spans)


# ---------------------------------------------------------------------- reference SQL
APPROX_TOP_AREAS_SQL = """
WITH c AS (SELECT lsoa_code AS lsoaCode, count(*) AS records FROM crime_records GROUP BY lsoa_code),
t AS (SELECT count(*) AS n FROM crime_records)
SELECT lsoaCode, CAST(records AS BIGINT) AS records FROM c, t
WHERE lsoaCode IS NOT NULL AND records >= 0.01 * n"""

APPROX_MEDIAN_OUTCOME_LAG_SQL = "WITH " + STAGED_FEEDS_SQL + """,
h AS (
  SELECT r.crimeType, (o.year * 12 + o.month) - (r.year * 12 + r.month) AS lag, count(*) AS pairs
  FROM outcomes o JOIN records r ON r.crimeId = o.crimeId
  WHERE o.year IS NOT NULL AND r.year IS NOT NULL GROUP BY 1, 2
),
c AS (
  SELECT crimeType, lag, sum(pairs) OVER (PARTITION BY crimeType ORDER BY lag) AS cum,
         sum(pairs) OVER (PARTITION BY crimeType) AS total FROM h
),
r AS (SELECT *, row_number() OVER (PARTITION BY crimeType ORDER BY abs(cum - total * 0.5), lag) AS k FROM c)
SELECT crimeType, CAST(total AS BIGINT) AS pairs, CAST(lag AS INTEGER) AS medianLag FROM r WHERE k = 1"""
