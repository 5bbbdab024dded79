"""Air-quality analyses over the staged readings and the monthly norm flags.

Monthly series are bounded by the calendar (twelve rows per year and pollutant), so the
per-pollutant windows below partition by pollutant over at most a few hundred rows each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions import month_index
from starmart.operators.relational import filter_not_null, group_mean, unpivot_positional
from starmart.plans.model import STAR_MODEL_SQL, StarModel
from starmart.plans.staging import STAGED_FEEDS_SQL
from starmart.sources.feeds import POLLUTANTS


def _air_fact_labelled(model: StarModel) -> DataFrame:
    """Air fact rows with their month and pollutant name."""
    fact = model.f_air_quality
    months = F.broadcast(model.d_time.select(F.col("id").alias("timeId"), "year", "month"))
    types = F.broadcast(model.d_air_pollution_type.select(F.col("id").alias("typeId"), "pollutionType", "norm"))
    return fact.join(months, "timeId").join(types, "typeId")


def air_monthly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid calendar month: number of readings and the mean of each of the seven pollutants."""
    air = StarModel.from_dir(spark, data_dir).air
    return (
        air.where(F.col("year").isNotNull())
        .groupBy("year", "month")
        .agg(F.count(F.lit(1)).alias("readings"), *[F.avg(p).alias(p) for p in POLLUTANTS])
    )


def air_means_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly means of the three tracked pollutants, one row per month and position."""
    return StarModel.from_dir(spark, data_dir).air_means_long.select("year", "month", "pos", "mean")


def months_over_norm_by_pollutant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tracked pollutant: months in the air fact and months whose mean exceeded the norm."""
    model = StarModel.from_dir(spark, data_dir)
    counts = model.f_air_quality.groupBy("typeId").agg(
        F.count(F.lit(1)).alias("months"),
        F.count(F.when(F.col("normExceeded"), 1)).alias("monthsOver"),
    )
    types = model.d_air_pollution_type.select(F.col("id").alias("typeId"), "pollutionType", "norm")
    return F.broadcast(types).join(counts, "typeId", "inner").select(
        "typeId", "pollutionType", "norm", "months", "monthsOver")


def norm_exceedance_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tracked pollutant, the longest run of consecutive calendar months over the norm.

    Gaps and islands: within a run, month index minus row number is constant.
    """
    model = StarModel.from_dir(spark, data_dir)
    over = _air_fact_labelled(model).where(F.col("normExceeded")).select(
        "typeId", month_index("year", "month").alias("idx"))
    w = Window.partitionBy("typeId").orderBy("idx")
    runs = (
        over.withColumn("island", F.col("idx") - F.row_number().over(w))
        .groupBy("typeId", "island")
        .agg(F.count(F.lit(1)).alias("length"), F.min("idx").alias("start"))
    )
    best_w = Window.partitionBy("typeId").orderBy(F.col("length").desc(), F.col("start").asc())
    best = runs.withColumn("r", F.row_number().over(best_w)).where(F.col("r") == 1)
    types = model.d_air_pollution_type.select(F.col("id").alias("typeId"))
    start = F.col("start") - 1
    return F.broadcast(types).join(best, "typeId", "left").select(
        "typeId",
        F.coalesce(F.col("length"), F.lit(0)).cast("int").alias("longestRun"),
        F.floor(start / 12).cast("int").alias("startYear"),
        (start % 12 + 1).cast("int").alias("startMonth"),
    )


def pollutant_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tracked pollutant's monthly mean and its change from the previous calendar month."""
    means = StarModel.from_dir(spark, data_dir).air_means_long.withColumn(
        "idx", month_index("year", "month"))
    prev = means.select("pos", (F.col("idx") + 1).alias("idx"), F.col("mean").alias("prevMean"))
    return means.join(prev, ["pos", "idx"], "left").select(
        "year", "month", "pos", "mean", (F.col("mean") - F.col("prevMean")).alias("change"))


def air_and_crime_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid month's crime count next to how many tracked pollutants exceeded their norm."""
    model = StarModel.from_dir(spark, data_dir)
    months = model.month_members.where(F.col("year").isNotNull())
    crimes = model.crime_counts.groupBy("year", "month").agg(F.sum("count").alias("crimes"))
    over = _air_fact_labelled(model).groupBy("year", "month").agg(
        F.count(F.when(F.col("normExceeded"), 1)).cast("int").alias("pollutantsOver"))
    return (
        months.join(crimes, ["year", "month"], "left")
        .join(over, ["year", "month"], "left")
        .select("year", "month", F.coalesce(F.col("crimes"), F.lit(0)).cast("long").alias("crimes"),
                "pollutantsOver")
    )


def exceedance_rollup_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months over the norm by year and pollutant, with yearly subtotals and a grand total."""
    labelled = _air_fact_labelled(StarModel.from_dir(spark, data_dir))
    rolled = labelled.rollup("year", "pollutionType").agg(
        F.count(F.lit(1)).alias("months"),
        F.count(F.when(F.col("normExceeded"), 1)).alias("monthsOver"),
        F.grouping_id("year", "pollutionType").alias("gid"),
    )
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).otherwise(2)
    return rolled.select("year", "pollutionType", level.cast("int").alias("level"), "months", "monthsOver")


def station_months_over_norm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and tracked pollutant: months with a station-level mean, and those over the norm."""
    model = StarModel.from_dir(spark, data_dir)
    tracked = model.tracked_pollutants
    station_month = (
        model.air.where(F.col("year").isNotNull())
        .groupBy("station", "year", "month")
        .agg(*[F.avg(c).alias(c) for c in tracked])
    )
    long = unpivot_positional(station_month, ["station", "year", "month"], tracked, value="mean")
    types = model.d_air_pollution_type.select(F.col("id").cast("int").alias("pos"), "pollutionType", "norm")
    joined = long.join(F.broadcast(types), "pos")
    return joined.groupBy("station", "pollutionType").agg(
        F.count("mean").alias("months"),
        F.count(F.when(F.col("mean") > F.col("norm"), 1)).alias("monthsOver"),
    )


def station_exceedance_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, tracked pollutant and station: months with a station-level mean, months over
    the norm, and the station's rank within the year and pollutant (1 = most months over)."""
    model = StarModel.from_dir(spark, data_dir)
    tracked = model.tracked_pollutants
    station_month = group_mean(filter_not_null(model.air, "year"), ["station", "year", "month"], tracked)
    long = unpivot_positional(station_month, ["station", "year", "month"], tracked, value="mean")
    types = model.d_air_pollution_type.select(F.col("id").cast("int").alias("pos"), "pollutionType", "norm")
    per_year = long.join(F.broadcast(types), "pos").groupBy("year", "pollutionType", "station").agg(
        F.count("mean").alias("months"),
        F.count(F.when(F.col("mean") > F.col("norm"), 1)).alias("monthsOver"),
    )
    # One row per station in each (year, pollutant) group: bounded by the number of stations.
    w = Window.partitionBy("year", "pollutionType").orderBy(F.col("monthsOver").desc())
    return per_year.withColumn("rank", F.rank().over(w).cast("int")).select(
        "year", "pollutionType", "station", "months", "monthsOver", "rank")


def closest_rank_values(hist: DataFrame, keys: list[str], value: str, weight: str,
                        quantiles: dict[str, float]) -> DataFrame:
    """Per group: the total weight and, for each quantile q, the value whose rank (weight at
    most it) is closest to q times the total, the smaller value on ties.

    ``hist`` holds one row per group and distinct value, so the ordered window runs over
    distinct values, not over the raw rows.
    """
    running = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = hist.withColumn("rank", F.sum(weight).over(running)).withColumn(
        "total", F.sum(weight).over(Window.partitionBy(*keys)))
    picks = [F.min_by(value, F.struct(F.abs(F.col("rank") - F.col("total") * q), F.col(value))).alias(name)
             for name, q in quantiles.items()]
    return ranked.groupBy(*keys).agg(F.first("total").alias("total"), *picks)


def approx_pollutant_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid month: readings, and the median and 90th percentile nitrogen dioxide reading.

    Readings are counted per distinct value first (map-side combined), and each quantile is
    the reading whose rank is closest to q times the count, so it is always an actual reading
    and as close to the requested rank as the ties in the data allow.
    """
    air = StarModel.from_dir(spark, data_dir).air
    no2 = air.where(F.col("year").isNotNull() & F.col("nitrogen_dioxide").isNotNull())
    hist = no2.groupBy("year", "month", "nitrogen_dioxide").agg(F.count(F.lit(1)).alias("c"))
    picked = closest_rank_values(hist, ["year", "month"], "nitrogen_dioxide", "c", {"p50": 0.5, "p90": 0.9})
    return picked.select("year", "month", F.col("total").cast("long").alias("n"), "p50", "p90")


# ---------------------------------------------------------------------- reference SQL
AIR_MONTHLY_MEANS_SQL = "WITH " + STAGED_FEEDS_SQL + """
SELECT year, month, CAST(count(*) AS BIGINT) AS readings, avg(nitric_oxide) AS nitric_oxide,
       avg(nitrogen_dioxide) AS nitrogen_dioxide, avg(oxides_of_nitrogen) AS oxides_of_nitrogen,
       avg(ozone) AS ozone, avg(pm10) AS pm10, avg(pm25) AS pm25, avg(sulphur_dioxide) AS sulphur_dioxide
FROM air WHERE year IS NOT NULL GROUP BY year, month"""

AIR_MEANS_LONG_SQL = "WITH " + STAR_MODEL_SQL + """
SELECT year, month, pos, mean FROM air_means_long"""

_AIR_LABELLED = """,
air_labelled AS (
  SELECT f.*, t.year, t.month, p.pollutionType, p.norm
  FROM f_air_quality f JOIN d_time t ON t.id = f.timeId JOIN d_air_pollution_type p ON p.id = f.typeId
)"""

MONTHS_OVER_NORM_BY_POLLUTANT_SQL = "WITH " + STAR_MODEL_SQL + _AIR_LABELLED + """
SELECT typeId, pollutionType, norm, CAST(count(*) AS BIGINT) AS months,
       CAST(count(*) FILTER (WHERE normExceeded) AS BIGINT) AS monthsOver
FROM air_labelled GROUP BY typeId, pollutionType, norm"""

NORM_EXCEEDANCE_STREAKS_SQL = "WITH " + STAR_MODEL_SQL + _AIR_LABELLED + """,
over AS (SELECT typeId, year * 12 + month AS idx FROM air_labelled WHERE normExceeded),
isl AS (SELECT typeId, idx, idx - row_number() OVER (PARTITION BY typeId ORDER BY idx) AS island FROM over),
runs AS (SELECT typeId, count(*) AS length, min(idx) AS start FROM isl GROUP BY typeId, island),
best AS (SELECT *, row_number() OVER (PARTITION BY typeId ORDER BY length DESC, start) AS r FROM runs)
SELECT p.id AS typeId, CAST(coalesce(b.length, 0) AS INTEGER) AS longestRun,
       CAST(floor((b.start - 1) / 12) AS INTEGER) AS startYear,
       CAST((b.start - 1) % 12 + 1 AS INTEGER) AS startMonth
FROM d_air_pollution_type p LEFT JOIN best b ON b.typeId = p.id AND b.r = 1"""

POLLUTANT_MONTH_OVER_MONTH_SQL = "WITH " + STAR_MODEL_SQL + """
SELECT a.year, a.month, a.pos, a.mean, a.mean - b.mean AS change
FROM air_means_long a LEFT JOIN air_means_long b
  ON b.pos = a.pos AND b.year * 12 + b.month = a.year * 12 + a.month - 1"""

AIR_AND_CRIME_BY_MONTH_SQL = "WITH " + STAR_MODEL_SQL + _AIR_LABELLED + """
SELECT t.year, t.month,
       CAST((SELECT count(*) FROM f_crime_detail d WHERE d.timeId = t.id) AS BIGINT) AS crimes,
       CAST((SELECT count(*) FILTER (WHERE normExceeded) FROM f_air_quality a WHERE a.timeId = t.id
             HAVING count(*) > 0) AS INTEGER) AS pollutantsOver
FROM d_time t WHERE t.year IS NOT NULL"""

EXCEEDANCE_ROLLUP_BY_YEAR_SQL = "WITH " + STAR_MODEL_SQL + _AIR_LABELLED + """
SELECT year, pollutionType,
       CAST(CASE grouping(year, pollutionType) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
       CAST(count(*) AS BIGINT) AS months, CAST(count(*) FILTER (WHERE normExceeded) AS BIGINT) AS monthsOver
FROM air_labelled GROUP BY ROLLUP (year, pollutionType)"""

STATION_MONTHS_OVER_NORM_SQL = "WITH " + STAR_MODEL_SQL + """,
sm AS (
  SELECT station, year, month, avg(nitrogen_dioxide) AS m0, avg(ozone) AS m1, avg(pm10) AS m2
  FROM air WHERE year IS NOT NULL GROUP BY station, year, month
),
l AS (SELECT station, 0 AS pos, m0 AS mean FROM sm UNION ALL SELECT station, 1, m1 FROM sm
      UNION ALL SELECT station, 2, m2 FROM sm)
SELECT station, p.pollutionType, CAST(count(mean) AS BIGINT) AS months,
       CAST(count(*) FILTER (WHERE mean > p.norm) AS BIGINT) AS monthsOver
FROM l JOIN d_air_pollution_type p ON p.id = l.pos GROUP BY station, p.pollutionType"""

APPROX_POLLUTANT_QUANTILES_SQL = "WITH " + STAGED_FEEDS_SQL + """,
h AS (SELECT year, month, nitrogen_dioxide AS v, count(*) AS c FROM air
      WHERE year IS NOT NULL AND nitrogen_dioxide IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT *, sum(c) OVER (PARTITION BY year, month ORDER BY v) AS rank,
             sum(c) OVER (PARTITION BY year, month) AS total FROM h),
p50 AS (SELECT year, month, v, row_number() OVER (PARTITION BY year, month ORDER BY abs(rank - total * 0.5), v) AS k
        FROM r),
p90 AS (SELECT year, month, v, row_number() OVER (PARTITION BY year, month ORDER BY abs(rank - total * 0.9), v) AS k
        FROM r)
SELECT t.year, t.month, CAST(t.total AS BIGINT) AS n, a.v AS p50, b.v AS p90
FROM (SELECT DISTINCT year, month, total FROM r) t
JOIN p50 a ON a.year = t.year AND a.month = t.month AND a.k = 1
JOIN p90 b ON b.year = t.year AND b.month = t.month AND b.k = 1"""

STATION_EXCEEDANCE_BY_YEAR_SQL = "WITH " + STAR_MODEL_SQL + """,
sm AS (
  SELECT station, year, month, avg(nitrogen_dioxide) AS m0, avg(ozone) AS m1, avg(pm10) AS m2
  FROM air WHERE year IS NOT NULL GROUP BY station, year, month
),
l AS (SELECT station, year, 0 AS pos, m0 AS mean FROM sm UNION ALL SELECT station, year, 1, m1 FROM sm
      UNION ALL SELECT station, year, 2, m2 FROM sm),
y AS (
  SELECT year, p.pollutionType, station, CAST(count(mean) AS BIGINT) AS months,
         CAST(count(*) FILTER (WHERE mean > p.norm) AS BIGINT) AS monthsOver
  FROM l JOIN d_air_pollution_type p ON p.id = l.pos GROUP BY year, p.pollutionType, station
)
SELECT year, pollutionType, station, months, monthsOver,
       CAST(rank() OVER (PARTITION BY year, pollutionType ORDER BY monthsOver DESC) AS INTEGER) AS rank
FROM y"""
