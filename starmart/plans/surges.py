"""Monthly crime numbers of the records themselves, whether or not an outcome is known.

Rows that the feeds repeat verbatim count once.  Numbers are summed for each month before any
series is built, and a series has at most one value for each calendar month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions import month_index, month_parts
from starmart.plans.cases import month_of, year_of
from starmart.plans.model import STAR_MODEL_SQL, StarModel
from starmart.plans.staging import _record_month, _record_year
from starmart.sources.feeds import CRIME_RECORDS, read_feed


def distinct_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crime records without rows that equal another one in all columns, with idx, the
    index of their month (NULL if it is not valid)."""
    year, month = month_parts("month")
    return read_feed(spark, data_dir, CRIME_RECORDS).distinct().withColumn("idx", month_index(year, month))


def crime_surges_by_area(spark: SparkSession, data_dir: str, factor: float = 2.0, least: int = 5) -> DataFrame:
    """Months in which an area had at least `least` crimes of a category and more than `factor`
    times its monthly average of the twelve months before."""
    records = distinct_records(spark, data_dir).where(F.col("lsoa_code").isNotNull() & F.col("idx").isNotNull())
    counts = records.groupBy("lsoa_code", "crime_type", "idx").agg(F.count(F.lit(1)).alias("crimes"))
    first = records.agg((F.min("idx") + 12).alias("from"))
    year_before = Window.partitionBy("lsoa_code", "crime_type").orderBy("idx").rangeBetween(-12, -1)
    usual = F.coalesce(F.sum("crimes").over(year_before), F.lit(0)) / 12
    surges = counts.withColumn("usual", usual).where(
        (F.col("crimes") >= least) & (F.col("crimes") > factor * F.col("usual")))
    return surges.join(F.broadcast(first), F.col("idx") >= F.col("from")).select(
        F.col("lsoa_code").alias("lsoaCode"), F.col("crime_type").alias("crimeType"),
        year_of(F.col("idx")).alias("year"), month_of(F.col("idx")).alias("month"), "crimes", "usual")


def crime_air_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely the monthly crimes of each category follow each tracked pollutant's mean.

    A month without crimes of a category counts as zero if there is any crime in it."""
    model = StarModel.from_dir(spark, data_dir)
    names = F.array(*[F.lit(n) for n in model.tracked_pollutants])
    means = model.air_means_long.where(F.col("mean").isNotNull()).select(
        names[F.col("pos")].alias("pollutionType"), month_index("year", "month").alias("idx"), "mean")
    counts = distinct_records(spark, data_dir).groupBy("crime_type", "idx").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.checkpoint()
    # The calendar bounds the months and their means.
    points = means.join(F.broadcast(counts.select("idx").distinct()), "idx")
    types = counts.select("crime_type").distinct()
    pollutants = F.explode(names).alias("pollutionType")
    filled = (
        types.select("crime_type", pollutants)
        .join(F.broadcast(points), "pollutionType", "left")
        .join(counts, ["crime_type", "idx"], "left")
        .withColumn("n", F.coalesce("n", F.lit(0)).cast("double"))
    )
    varied = (F.min("mean") < F.max("mean")) & (F.min("n") < F.max("n"))
    spread = F.stddev_pop("n") * F.stddev_pop("mean")
    return filled.groupBy(F.col("crime_type").alias("crimeType"), "pollutionType").agg(
        F.count("mean").alias("months"), F.when(varied, F.try_divide(F.covar_pop("n", "mean"), spread)).alias("correlation"))


# ---------------------------------------------------------------------- reference SQL
_DISTINCT = """
once AS (SELECT DISTINCT * FROM crime_records),
dated AS (SELECT *, (""" + _record_year("month") + """) * 12 + (""" + _record_month("month") + """) AS idx FROM once)"""

CRIME_SURGES_BY_AREA_SQL = "WITH " + _DISTINCT + """,
c AS (SELECT lsoa_code, crime_type, idx, count(*) AS n FROM dated
      WHERE lsoa_code IS NOT NULL AND idx IS NOT NULL GROUP BY ALL),
u AS (SELECT *, coalesce((SELECT sum(n) FROM c b WHERE b.lsoa_code = c.lsoa_code AND b.crime_type = c.crime_type
                          AND b.idx BETWEEN c.idx - 12 AND c.idx - 1), 0) / 12 AS usual FROM c)
SELECT lsoa_code AS lsoaCode, crime_type AS crimeType, CAST((idx - 1) // 12 AS INTEGER) AS year,
       CAST((idx - 1) % 12 + 1 AS INTEGER) AS month, CAST(n AS BIGINT) AS crimes, usual
FROM u WHERE n >= 5 AND n > 2 * usual AND idx >= (SELECT min(idx) FROM c) + 12"""

CRIME_AIR_CORRELATION_SQL = "WITH " + STAR_MODEL_SQL + "," + _DISTINCT + """,
p AS (
  SELECT a.pos, a.year * 12 + a.month AS idx, a.mean FROM air_means_long a
  WHERE a.mean IS NOT NULL AND a.year * 12 + a.month IN (SELECT idx FROM dated WHERE idx IS NOT NULL)
),
n AS (SELECT crime_type, idx, count(*) AS n FROM dated GROUP BY ALL),
g AS (SELECT t.crime_type, k.pos, k.name, p.mean, CASE WHEN p.idx IS NOT NULL THEN coalesce(n.n, 0) END AS n
      FROM (SELECT DISTINCT crime_type FROM dated) t
      CROSS JOIN (VALUES (0, 'nitrogen_dioxide'), (1, 'ozone'), (2, 'pm10')) k(pos, name)
      LEFT JOIN p ON p.pos = k.pos LEFT JOIN n ON n.crime_type = t.crime_type AND n.idx = p.idx)
SELECT crime_type AS crimeType, name AS pollutionType, CAST(count(mean) AS BIGINT) AS months,
       CASE WHEN min(mean) < max(mean) AND min(n) < max(n) THEN corr(n, mean) END AS correlation
FROM g GROUP BY crime_type, name"""
