"""Data-quality audits of the raw feeds and of the crime fact load.

Each audit is one distributed aggregation (or a join of pre-aggregated sides): counts of
distinct values with NULL as a value are computed in two grouping steps rather than with
``countDistinct`` (which skips NULLs), and pair counts multiply per-id counts instead of
materialising every outcome-record pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import month_index, month_parts
from starmart.plans.model import STAR_MODEL_SQL, StarModel
from starmart.plans.staging import STAGED_FEEDS_SQL, _record_month, _record_year
from starmart.session import utc_wall_clock
from starmart.sources.catalog import Warehouse
from starmart.sources.feeds import AIR_READINGS, CRIME_RECORDS, FEED_SCHEMAS, OUTCOME_LINES, read_feed


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return StarModel.from_dir(spark, data_dir).records


def records_per_feed_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per feed and cleaned month (invalid months grouped as NULL), with and without ids."""
    recs = _records(spark, data_dir)
    return recs.groupBy("sourceId", "year", "month").agg(
        F.count(F.lit(1)).alias("records"),
        F.count("crimeId").alias("withId"),
        F.countDistinct("crimeId").alias("distinctIds"),
    )


def late_records_by_month(spark: SparkSession, data_dir: str, min_lag: int = 3) -> DataFrame:
    """Records published at least ``min_lag`` months after their month, per feed and month."""
    recs = _records(spark, data_dir).where(F.col("year").isNotNull())
    published = utc_wall_clock(F.col("publishedAt"), spark)
    lag = (month_index(F.year(published), F.month(published)) - month_index("year", "month")).cast("int")
    late = recs.select("sourceId", "year", "month", lag.alias("lagMonths")).where(F.col("lagMonths") >= min_lag)
    return late.groupBy("sourceId", "year", "month").agg(
        F.count(F.lit(1)).alias("late"), F.max("lagMonths").alias("maxLag"))


def month_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct month spelling of the record and air feeds, what it means, and its row count."""
    recs = read_feed(spark, data_dir, CRIME_RECORDS, ["month"]).withColumn("feed", F.lit("records"))
    air = read_feed(spark, data_dir, AIR_READINGS, ["month"]).withColumn("feed", F.lit("air"))
    counted = recs.unionByName(air).groupBy("feed", F.col("month").alias("raw")).agg(
        F.count(F.lit(1)).alias("rows"))
    year, month = month_parts("raw")
    return counted.select("feed", "raw", year.alias("year"), month.alias("month"),
                          year.isNotNull().alias("valid"), "rows")


def duplicate_crime_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crime record rows repeated verbatim (all columns equal, NULL equal to NULL), with copies."""
    raw = read_feed(spark, data_dir, CRIME_RECORDS)
    cols = [f.name for f in FEED_SCHEMAS[CRIME_RECORDS].fields]
    dup = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    return dup.select(
        F.col("crime_id").alias("crimeId"), "month", F.col("lsoa_code").alias("lsoaCode"), "location",
        F.col("crime_type").alias("crimeType"), F.col("source_id").alias("sourceId"),
        F.col("published_at").alias("publishedAt"), "copies")


def conflicting_crime_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crime ids carried by at least two different full rows."""
    raw = read_feed(spark, data_dir, CRIME_RECORDS).where(F.col("crime_id").isNotNull())
    cols = [f.name for f in FEED_SCHEMAS[CRIME_RECORDS].fields]
    variants = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    per_id = variants.groupBy(F.col("crime_id").alias("crimeId")).agg(
        F.count(F.lit(1)).alias("variants"),
        F.sum("n").cast("long").alias("rows"),
        F.min("published_at").alias("firstPublished"),
        F.max("published_at").alias("lastPublished"),
    )
    return per_id.where(F.col("variants") >= 2)


def records_outside_own_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose area belongs to another force than the reporting one, per force pair and month."""
    raw = read_feed(spark, data_dir, CRIME_RECORDS, ["reported_by", "falls_within", "month"])
    year, month = month_parts("month")
    return raw.where(F.col("falls_within") != F.col("reported_by")).groupBy(
        F.col("reported_by").alias("reportedBy"), F.col("falls_within").alias("fallsWithin"),
        year.alias("year"), month.alias("month"),
    ).agg(F.count(F.lit(1)).alias("records"))


def area_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Census area codes recorded with more than one area name spelling."""
    recs = _records(spark, data_dir).where(F.col("lsoaCode").isNotNull())
    names = recs.groupBy("lsoaCode", "lsoaName").agg(F.count(F.lit(1)).alias("n"))
    per_code = names.groupBy("lsoaCode").agg(F.count(F.lit(1)).alias("names"), F.sum("n").cast("long").alias("rows"))
    return per_code.where(F.col("names") >= 2)


def locations_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct places and records per census area: how far area-level matching fans out."""
    recs = _records(spark, data_dir).where(F.col("lsoaCode").isNotNull())
    places = recs.groupBy("lsoaCode", "lsoaName", "locationType").agg(F.count(F.lit(1)).alias("n"))
    return places.groupBy("lsoaCode").agg(F.count(F.lit(1)).alias("places"), F.sum("n").cast("long").alias("records"))


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    from starmart.plans.staging import parse_outcomes_frame

    return parse_outcomes_frame(read_feed(spark, data_dir, OUTCOME_LINES), keep_line=True)


def _record_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, CRIME_RECORDS, ["crime_id"]).where(
        F.col("crime_id").isNotNull()).select(F.col("crime_id").alias("crimeId")).distinct()


def orphan_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome lines whose crime id matches no record of either force, written to a quarantine."""
    lost = _lines(spark, data_dir).join(_record_ids(spark, data_dir), "crimeId", "left_anti")
    return Warehouse.fresh(spark, "orphans").write(
        lost.select("line", "crimeId", "sourceId", "publishedAt"), "quarantine_orphan_outcomes")


def crimes_without_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records no outcome line refers to, per feed and crime category."""
    recs = _records(spark, data_dir).where(F.col("crimeId").isNotNull())
    line_ids = _lines(spark, data_dir).select("crimeId").distinct()
    lonely = recs.join(line_ids, "crimeId", "left_anti")
    return lonely.groupBy("sourceId", "crimeType").agg(F.count(F.lit(1)).alias("records"))


def cross_force_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome lines published by one force for crimes recorded by the other (pairs counted)."""
    lines = _lines(spark, data_dir).groupBy("crimeId", F.col("sourceId").alias("lineSource")).agg(
        F.count(F.lit(1)).alias("nl"))
    recs = _records(spark, data_dir).where(F.col("crimeId").isNotNull()).groupBy(
        "crimeId", F.col("sourceId").alias("recordSource")).agg(F.count(F.lit(1)).alias("nr"))
    pairs = lines.join(recs, "crimeId").where(F.col("lineSource") != F.col("recordSource"))
    return pairs.groupBy("lineSource", "recordSource").agg(
        F.sum(F.col("nl") * F.col("nr")).cast("long").alias("pairs"))


def outcome_label_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each outcome label is spelled in the raw feed, and the cleaned label it becomes."""
    from starmart.functions import text_after_first, trim_spaces

    lines = read_feed(spark, data_dir, OUTCOME_LINES, ["line"])
    raw = lines.where((F.length("line") > 0) & (F.instr("line", ":") > 0)).select(
        text_after_first("line", ":").alias("rawText"))
    return raw.groupBy("rawText").agg(F.count(F.lit(1)).alias("lines")).select(
        "rawText", trim_spaces("rawText").alias("label"), "lines")


def lag_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs per crime category and lag in months from record month to outcome month."""
    lines = _lines(spark, data_dir).where(F.col("year").isNotNull()).groupBy(
        "crimeId", month_index("year", "month").alias("oidx")).agg(F.count(F.lit(1)).alias("nl"))
    recs = _records(spark, data_dir).where(F.col("crimeId").isNotNull() & F.col("year").isNotNull()).groupBy(
        "crimeId", "crimeType", month_index("year", "month").alias("ridx")).agg(F.count(F.lit(1)).alias("nr"))
    pairs = lines.join(recs, "crimeId")
    return pairs.groupBy("crimeType", (F.col("oidx") - F.col("ridx")).cast("int").alias("lag")).agg(
        F.sum(F.col("nl") * F.col("nr")).cast("long").alias("pairs"))


def outcome_lag_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of months between a crime's record month and each of its outcome months."""
    return lag_histogram(spark, data_dir)


def latest_outcome_per_crime(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each recorded crime, its latest outcome month, a label from that month, and its line count."""
    lines = _lines(spark, data_dir).where(F.col("year").isNotNull() & F.col("outcome").isNotNull())
    idx = month_index("year", "month")
    per_id = lines.groupBy("crimeId").agg(
        F.max(idx).alias("latest"),
        # Among labels of the latest month, the greatest one, so reruns agree.
        F.max_by("outcome", F.struct(idx, F.col("outcome"))).alias("outcome"),
        F.count(F.lit(1)).alias("outcomes"),
    ).join(_record_ids(spark, data_dir), "crimeId", "left_semi")
    latest = F.col("latest") - 1
    return per_id.select(
        "crimeId",
        F.floor(latest / 12).cast("int").alias("latestYear"),
        (latest % 12 + 1).cast("int").alias("latestMonth"),
        "outcome",
        "outcomes",
    )


def fact_crime_drop_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome lines and pairs lost at each stage of the crime fact load, in load order.

    Lines are counted per crime id and by which of their lookups fail, records likewise;
    one left join of those counts classifies every (line, record) pair by the first lookup
    that drops it, and pairs are counted as products, so a crime id shared by many lines
    and records never expands into its pairs.
    """
    model = StarModel.from_dir(spark, data_dir)
    lines = model.line_ids(how="left").groupBy(
        "crimeId", F.col("timeId").isNull().alias("noTime"), F.col("outcomeId").isNull().alias("noOutcome")
    ).agg(F.count(F.lit(1)).alias("nl"))
    recs = model.record_ids(how="left").groupBy(
        "crimeId", F.col("locationId").isNull().alias("noLocation"), F.col("crimeTypeId").isNull().alias("noType")
    ).agg(F.count(F.lit(1)).alias("nr"))
    joined = lines.join(recs, "crimeId", "left")
    stage = (
        F.when(F.col("nr").isNull(), "no_record")
        .when(F.col("noTime"), "no_time")
        .when(F.col("noLocation"), "no_location")
        .when(F.col("noOutcome"), "no_outcome")
        .when(F.col("noType"), "no_type")
        .otherwise("kept")
    )
    weight = F.col("nl") * F.coalesce(F.col("nr"), F.lit(1))
    staged = joined.groupBy(stage.alias("stage")).agg(F.sum(weight).alias("rows"))
    total = model.outcomes.agg(F.lit("lines").alias("stage"), F.count(F.lit(1)).alias("rows"))
    order = ["lines", "no_record", "no_time", "no_location", "no_outcome", "no_type", "kept"]
    stages = spark.createDataFrame([(s, i) for i, s in enumerate(order)], "stage string, ord int")
    counts = total.unionByName(staged)
    return (F.broadcast(stages).join(counts, "stage", "left")
            .select("stage", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), "ord")
            .orderBy("ord").drop("ord"))


# ---------------------------------------------------------------------- reference SQL
RECORDS_PER_FEED_MONTH_SQL = "WITH " + STAGED_FEEDS_SQL + """
SELECT sourceId, year, month, CAST(count(*) AS BIGINT) AS records, CAST(count(crimeId) AS BIGINT) AS withId,
       CAST(count(DISTINCT crimeId) AS BIGINT) AS distinctIds
FROM records GROUP BY sourceId, year, month"""

LATE_RECORDS_BY_MONTH_SQL = "WITH " + STAGED_FEEDS_SQL + """,
l AS (
  SELECT sourceId, year, month,
         CAST((year(publishedAt AT TIME ZONE 'UTC') * 12 + month(publishedAt AT TIME ZONE 'UTC'))
              - (year * 12 + month) AS INTEGER) AS lagMonths
  FROM records WHERE year IS NOT NULL
)
SELECT sourceId, year, month, CAST(count(*) AS BIGINT) AS late, max(lagMonths) AS maxLag
FROM l WHERE lagMonths > 2 GROUP BY sourceId, year, month"""

MONTH_VALUE_AUDIT_SQL = """
WITH raw AS (
  SELECT 'records' AS feed, month AS raw FROM crime_records
  UNION ALL SELECT 'air', month FROM air_readings
),
c AS (SELECT feed, raw, CAST(count(*) AS BIGINT) AS rows FROM raw GROUP BY feed, raw)
SELECT feed, raw, """ + _record_year("raw") + """ AS year, """ + _record_month("raw") + """ AS month,
       (""" + _record_year("raw") + """) IS NOT NULL AS valid, rows FROM c"""

DUPLICATE_CRIME_RECORDS_SQL = """
SELECT crime_id AS crimeId, month, lsoa_code AS lsoaCode, location, crime_type AS crimeType,
       source_id AS sourceId, published_at AS publishedAt, CAST(count(*) AS BIGINT) AS copies
FROM crime_records
GROUP BY crime_id, month, reported_by, falls_within, longitude, latitude, location, lsoa_code, lsoa_name,
         crime_type, context, source_id, published_at
HAVING count(*) > 1"""

CONFLICTING_CRIME_IDS_SQL = """
WITH v AS (
  SELECT crime_id, min(published_at) AS fp, max(published_at) AS lp, count(*) AS n FROM crime_records
  WHERE crime_id IS NOT NULL
  GROUP BY crime_id, month, reported_by, falls_within, longitude, latitude, location, lsoa_code, lsoa_name,
           crime_type, context, source_id, published_at
)
SELECT crime_id AS crimeId, CAST(count(*) AS BIGINT) AS variants, CAST(sum(n) AS BIGINT) AS rows,
       min(fp) AS firstPublished, max(lp) AS lastPublished
FROM v GROUP BY crime_id HAVING count(*) >= 2"""

RECORDS_OUTSIDE_OWN_FORCE_SQL = """
SELECT reported_by AS reportedBy, falls_within AS fallsWithin, """ + _record_year("month") + """ AS year,
       """ + _record_month("month") + """ AS month, CAST(count(*) AS BIGINT) AS records
FROM crime_records WHERE falls_within <> reported_by GROUP BY 1, 2, 3, 4"""

AREA_NAME_CONFLICTS_SQL = """
SELECT lsoa_code AS lsoaCode, CAST(count(DISTINCT coalesce(lsoa_name, chr(0) || 'null')) AS BIGINT) AS names,
       CAST(count(*) AS BIGINT) AS rows
FROM crime_records WHERE lsoa_code IS NOT NULL GROUP BY lsoa_code
HAVING count(DISTINCT coalesce(lsoa_name, chr(0) || 'null')) >= 2"""

LOCATIONS_PER_AREA_SQL = """
SELECT lsoaCode, CAST(count(*) AS BIGINT) AS places, CAST(sum(n) AS BIGINT) AS records FROM (
  SELECT lsoa_code AS lsoaCode, count(*) AS n FROM crime_records WHERE lsoa_code IS NOT NULL
  GROUP BY lsoa_code, lsoa_name, location
) GROUP BY lsoaCode"""

ORPHAN_OUTCOMES_SQL = "WITH " + STAGED_FEEDS_SQL + """
SELECT line, crimeId, sourceId, publishedAt FROM outcomes o
WHERE NOT EXISTS (SELECT 1 FROM crime_records r WHERE r.crime_id = o.crimeId)"""

CRIMES_WITHOUT_OUTCOME_SQL = "WITH " + STAGED_FEEDS_SQL + """
SELECT sourceId, crimeType, CAST(count(*) AS BIGINT) AS records FROM records r
WHERE r.crimeId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM outcomes o WHERE o.crimeId = r.crimeId)
GROUP BY sourceId, crimeType"""

CROSS_FORCE_OUTCOMES_SQL = "WITH " + STAGED_FEEDS_SQL + """
SELECT o.sourceId AS lineSource, r.sourceId AS recordSource, CAST(count(*) AS BIGINT) AS pairs
FROM outcomes o JOIN records r ON r.crimeId = o.crimeId
WHERE o.sourceId <> r.sourceId GROUP BY o.sourceId, r.sourceId"""

OUTCOME_LABEL_SPELLINGS_SQL = """
SELECT substr(line, strpos(line, ':') + 1) AS rawText, trim(substr(line, strpos(line, ':') + 1), ' ') AS label,
       CAST(count(*) AS BIGINT) AS lines
FROM outcome_lines WHERE length(line) > 0 AND strpos(line, ':') > 0 GROUP BY 1, 2"""

OUTCOME_LAG_MONTHS_SQL = "WITH " + STAGED_FEEDS_SQL + """
SELECT r.crimeType, CAST((o.year * 12 + o.month) - (r.year * 12 + r.month) AS INTEGER) AS lag,
       CAST(count(*) AS BIGINT) AS pairs
FROM outcomes o JOIN records r ON r.crimeId = o.crimeId
WHERE o.year IS NOT NULL AND r.year IS NOT NULL GROUP BY 1, 2"""

LATEST_OUTCOME_PER_CRIME_SQL = "WITH " + STAGED_FEEDS_SQL + """,
ok AS (SELECT crimeId, year * 12 + month AS idx, outcome FROM outcomes WHERE year IS NOT NULL AND outcome IS NOT NULL),
m AS (SELECT crimeId, max(idx) AS latest, count(*) AS n FROM ok GROUP BY crimeId)
SELECT m.crimeId, CAST(floor((m.latest - 1) / 12) AS INTEGER) AS latestYear,
       CAST((m.latest - 1) % 12 + 1 AS INTEGER) AS latestMonth,
       (SELECT max(outcome) FROM ok WHERE ok.crimeId = m.crimeId AND ok.idx = m.latest) AS outcome,
       CAST(m.n AS BIGINT) AS outcomes
FROM m WHERE m.crimeId IN (SELECT crime_id FROM crime_records WHERE crime_id IS NOT NULL)"""

FACT_CRIME_DROP_ACCOUNTING_SQL = "WITH " + STAR_MODEL_SQL + """,
lr AS (
  SELECT o.crimeId, t.id AS timeId, ot.id AS outcomeId FROM outcomes o
  LEFT JOIN d_time t ON t.year = o.year AND t.month = o.month
  LEFT JOIN d_crime_outcome_type ot ON ot.outcome = o.outcome
),
rr AS (
  SELECT r.crimeId, l.id AS locationId, ct.id AS crimeTypeId FROM records r
  LEFT JOIN d_location l ON l.lsoaCode = r.lsoaCode AND l.lsoaName = r.lsoaName
                        AND l.locationType IS NOT DISTINCT FROM r.locationType
  LEFT JOIN d_crime_type ct ON ct.crimeType = r.crimeType
  WHERE r.crimeId IS NOT NULL
),
j AS (
  SELECT CASE WHEN rr.crimeId IS NULL THEN 'no_record' WHEN lr.timeId IS NULL THEN 'no_time'
              WHEN rr.locationId IS NULL THEN 'no_location' WHEN lr.outcomeId IS NULL THEN 'no_outcome'
              WHEN rr.crimeTypeId IS NULL THEN 'no_type' ELSE 'kept' END AS stage
  FROM lr LEFT JOIN rr ON rr.crimeId = lr.crimeId
),
s(stage, ord) AS (VALUES ('lines', 0), ('no_record', 1), ('no_time', 2), ('no_location', 3),
                         ('no_outcome', 4), ('no_type', 5), ('kept', 6)),
c AS (SELECT 'lines' AS stage, count(*) AS rows FROM outcomes
      UNION ALL SELECT stage, count(*) FROM j GROUP BY stage)
SELECT s.stage, CAST(coalesce(c.rows, 0) AS BIGINT) AS rows FROM s LEFT JOIN c ON c.stage = s.stage"""
