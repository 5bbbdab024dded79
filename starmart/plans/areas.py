"""Census areas over time and on the map: the history of their names, and areas for records
that have a position but no area.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.plans.staging import STAGED_FEEDS_SQL, parse_outcomes_frame
from starmart.session import checkpoint_root
from starmart.sources.catalog import Warehouse
from starmart.sources.feeds import CRIME_RECORDS, OUTCOME_LINES, read_feed

LOCATION_HISTORY = "location_history"

EARTH_METRES = 6_371_000.0
#: Side of the first cells that are searched for a neighbour, and how much larger the next are.
#: In small steps a position meets few points before its nearest, however densely they lie.
FIRST_METRES, WIDER = 4.0, 4
#: So few positions go to all points, rather than the points to them.
FEW_POSITIONS = 10_000


# ---------------------------------------------------------------------- names over time


def name_periods(records: DataFrame) -> DataFrame:
    """The periods in which an area's name stays the same: ``lsoaCode, lsoaName, validFrom, validTo``.

    The name is that of the record published last; of several published at once, the first by code
    point.  Changes are first found within calendar months and then across them, so an area with a
    large share of all records is not sorted by one task."""
    code = F.col("lsoa_code").alias("lsoaCode")
    named = records.where(F.col("lsoa_code").isNotNull() & F.col("lsoa_name").isNotNull())
    names = named.groupBy(code, F.col("published_at").alias("validFrom")).agg(F.min("lsoa_name").alias("lsoaName"))
    names = names.withColumn("block", F.date_format("validFrom", "yyyy-MM"))
    for keys in (["lsoaCode", "block"], ["lsoaCode"]):
        order = Window.partitionBy(*keys).orderBy("validFrom")
        before = F.lag("lsoaName").over(order)
        names = names.withColumn("before", before).where(F.col("before").isNull() | (F.col("before") != F.col("lsoaName")))
    return names.select("lsoaCode", "lsoaName", "validFrom", F.lead("validFrom").over(order).alias("validTo"))


def names_at(rows: DataFrame, at: str, history: DataFrame) -> DataFrame:
    """The rows with ``lsoaName``, the name that their area (``lsoaCode``) had at the instant in
    column ``at``; NULL before an area's first record."""
    periods = history.select("lsoaCode", "lsoaName", "validFrom", "validTo")
    p, r = periods.alias("p"), rows.alias("r")
    inside = (F.col("p.validFrom") <= F.col(f"r.{at}")) & (F.col("p.validTo").isNull() | (F.col(f"r.{at}") < F.col("p.validTo")))
    return r.join(p, (F.col("r.lsoaCode") == F.col("p.lsoaCode")) & inside, "left").select("r.*", "p.lsoaName")


def location_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the periods of all area names, with the outcome lines published in each for crimes of
    the area."""
    records = read_feed(spark, data_dir, CRIME_RECORDS, ["crime_id", "lsoa_code", "lsoa_name", "published_at"])
    warehouse = Warehouse.fresh(spark, "areas")
    history = warehouse.write(name_periods(records), "area_names")
    lines = parse_outcomes_frame(read_feed(spark, data_dir, OUTCOME_LINES), keep_line=True)
    lines = lines.where(F.col("crimeId").isNotNull()).groupBy("crimeId", "publishedAt").agg(F.count(F.lit(1)).alias("n"))
    crimes = records.where("crime_id IS NOT NULL AND lsoa_code IS NOT NULL AND lsoa_name IS NOT NULL").select(
        F.col("crime_id").alias("crimeId"), F.col("lsoa_code").alias("lsoaCode")).distinct()
    counted = lines.join(crimes, "crimeId").groupBy("lsoaCode", "publishedAt").agg(F.sum("n").alias("n"))
    p, c = history.alias("p"), counted.alias("c")
    inside = (F.col("c.publishedAt") >= F.col("validFrom")) & (F.col("validTo").isNull() | (F.col("c.publishedAt") < F.col("validTo")))
    found = p.join(c, (F.col("p.lsoaCode") == F.col("c.lsoaCode")) & inside, "left")
    keys = [F.col(f"p.{k}") for k in history.columns]
    return warehouse.write(
        found.groupBy(*keys).agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("outcomes")), LOCATION_HISTORY)


# ---------------------------------------------------------------------- areas by position


def on_the_map() -> Column:
    """Whether longitude and latitude are possible."""
    return F.coalesce(F.col("longitude").between(-180, 180) & F.col("latitude").between(-90, 90), F.lit(False))


def in_space(longitude: str, latitude: str) -> Column:
    """A position as a point on the globe, in metres from its centre."""
    lon, lat = F.radians(longitude), F.radians(latitude)
    return F.array(*[c * F.lit(EARTH_METRES) for c in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))])


def cell_of(point: Column, side: float) -> list[Column]:
    """The cube of the given side that a point lies in."""
    return [F.floor(point[k] / side) for k in range(3)]


def straight_distance(a: Column, b: Column) -> Column:
    """The length of the straight line between two points."""
    return F.sqrt(sum((a[k] - b[k]) * (a[k] - b[k]) for k in range(3)))


def along_surface(straight: Column) -> Column:
    """The distance on the globe of two points with this straight distance."""
    return F.asin(F.least(straight / (2 * EARTH_METRES), F.lit(1.0))) * 2 * EARTH_METRES


def nearest(wanted: DataFrame, points: DataFrame) -> DataFrame:
    """For each position of ``wanted`` (longitude, latitude): ``lsoaCode`` of the nearest of
    ``points`` (longitude, latitude, lsoaCode) and ``metres``, its distance.

    Cells around a position are searched first.  A neighbour no farther than a cell's side is the
    nearest of all; positions without one are searched for again in larger cells."""
    checkpoint_root(wanted.sparkSession)
    left = wanted.select("longitude", "latitude", in_space("longitude", "latitude").alias("at")).distinct().checkpoint()
    # Of the areas at one position, the first is as near as any.
    points = points.groupBy("longitude", "latitude").agg(F.min("lsoaCode").alias("lsoaCode")).select(
        "lsoaCode", in_space("longitude", "latitude").alias("there")).checkpoint()
    found, side = [], FIRST_METRES
    steps = F.array(*[F.lit(k) for k in (-1, 0, 1)])
    while (wanting := left.count()) and not points.isEmpty():
        x, y, z = cell_of(F.col("there"), side)
        placed = points.select("*", x.alias("x"), y.alias("y"), z.alias("z"))
        around = left
        for name, cell in zip("xyz", cell_of(F.col("at"), side)):
            around = around.withColumn(name, cell).withColumn("_step", F.explode(steps)).withColumn(name, F.col(name) + F.col("_step"))
        if wanting <= FEW_POSITIONS:
            around = F.broadcast(around)
        distance = straight_distance(F.col("at"), F.col("there"))
        best = around.join(placed, ["x", "y", "z"]).groupBy("longitude", "latitude").agg(
            F.min(F.struct(distance.alias("d"), F.col("lsoaCode"))).alias("best")).where(F.col("best.d") <= side).checkpoint()
        found.append(best)
        left = left.join(best, ["longitude", "latitude"], "left_anti").checkpoint()
        side *= WIDER
    out = wanted.select("longitude", "latitude", F.lit(None).cast("string").alias("lsoaCode"), F.lit(None).cast("double").alias("metres"))
    out = out.limit(0)
    for best in found:
        out = out.unionByName(best.select(
            "longitude", "latitude", F.col("best.lsoaCode").alias("lsoaCode"), along_surface(F.col("best.d")).alias("metres")))
    return out


def assign_missing_areas(records: DataFrame) -> DataFrame:
    """The raw records without an area code, each with that of the nearest record that has one.

    Returns ``crimeId, longitude, latitude, crimeType, lsoaCode`` and ``metres``, the distance; both
    are NULL for a record without a possible position, or if no other record has one."""
    missing = records.where(F.col("lsoa_code").isNull()).select(
        F.col("crime_id").alias("crimeId"), "longitude", "latitude", F.col("crime_type").alias("crimeType"))
    known = records.where(F.col("lsoa_code").isNotNull() & on_the_map()).select(
        "longitude", "latitude", F.col("lsoa_code").alias("lsoaCode"))
    found = nearest(missing.where(on_the_map()), known)
    return missing.join(found, ["longitude", "latitude"], "left").select(
        "crimeId", "longitude", "latitude", "crimeType", "lsoaCode", "metres")


# ---------------------------------------------------------------------- reference SQL
LOCATION_HISTORY_SQL = "WITH " + STAGED_FEEDS_SQL + """,
names AS (
  SELECT lsoa_code, published_at, min(lsoa_name) AS name FROM crime_records
  WHERE lsoa_code IS NOT NULL AND lsoa_name IS NOT NULL GROUP BY ALL
),
runs AS (
  SELECT *, lag(name) OVER (PARTITION BY lsoa_code ORDER BY published_at) AS before FROM names
  QUALIFY before IS DISTINCT FROM name
),
periods AS (
  SELECT lsoa_code AS lsoaCode, name AS lsoaName, published_at AS validFrom,
         lead(published_at) OVER (PARTITION BY lsoa_code ORDER BY published_at) AS validTo FROM runs
),
crimes AS (
  SELECT DISTINCT crime_id AS crimeId, lsoa_code AS lsoaCode FROM crime_records
  WHERE crime_id IS NOT NULL AND lsoa_code IS NOT NULL AND lsoa_name IS NOT NULL
),
told AS (SELECT c.lsoaCode, o.publishedAt FROM outcomes o JOIN crimes c USING (crimeId))
SELECT p.*, count(t.lsoaCode) AS outcomes FROM periods p LEFT JOIN told t ON t.lsoaCode = p.lsoaCode
  AND t.publishedAt >= p.validFrom AND (p.validTo IS NULL OR t.publishedAt < p.validTo)
GROUP BY ALL"""
