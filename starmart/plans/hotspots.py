"""Where crimes of a category cluster on the map.

Crimes are clustered by density, whatever area borders run through a cluster: a crime is dense
when enough others lie within a radius, and dense crimes within the radius of each other belong
together.  The globe is cut into cubes small enough that everything in one cube lies within the
radius.  A cube with enough crimes therefore needs no distances of its own, all dense crimes of a
cube are one node of the graph of clusters, and only crimes of nearby cubes are compared.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.components import components
from starmart.plans.areas import EARTH_METRES, cell_of, in_space, on_the_map, straight_distance
from starmart.session import checkpoint_root
from starmart.sources.feeds import CRIME_RECORDS, read_feed

RADIUS_METRES, CROWD = 200.0, 5
CELL = ["crimeType", "x", "y", "z"]
#: Metres by which rounding may move a cube or a point at the most.
SLACK = 0.001


def around(rows: DataFrame, straight: float, side: float) -> DataFrame:
    """Each row once for every cube that can hold a point of the globe within a straight distance of it.

    Most cubes around a place lie above or below the ground, or too far away."""
    far, low, high = F.lit(0.0), F.lit(0.0), F.lit(0.0)
    for k, axis in enumerate("xyz"):
        step = F.explode(F.array(*[F.lit(k) for k in range(-2, 3)]))
        rows = rows.withColumn("_step", step).withColumn(axis, F.col(axis) + F.col("_step")).drop("_step")
        start, at = F.col(axis) * F.lit(side), F.col("at")[k]
        gap = F.greatest(start - at, at - start - F.lit(side), F.lit(0.0))
        far = far + gap * gap
        # The ends of the cube nearest to the globe's centre and farthest from it.
        near = F.greatest(start, -start - F.lit(side), F.lit(0.0))
        outer = F.greatest(F.abs(start), F.abs(start + F.lit(side)))
        low, high = low + near * near, high + outer * outer
        # What is too far along one axis needs no further cubes.
        rows = rows.where(far <= (straight + SLACK) ** 2)
    return rows.where((low <= (EARTH_METRES + SLACK) ** 2) & (high >= (EARTH_METRES - SLACK) ** 2))


def hotspots(records: DataFrame, radius: float = RADIUS_METRES, crowd: int = CROWD) -> DataFrame:
    """The clusters of each category: ``crimeType``, its dense ``crimes``, those ``nearby`` that are
    within the radius of a dense one but not dense, and the mean position of the dense ones.

    Rows repeated word for word count once; rows without a possible position don't count.  Crimes
    at one position are compared as one.  Work grows with the positions in neighbouring cubes."""
    checkpoint_root(records.sparkSession)
    straight = 2 * EARTH_METRES * math.sin(radius / (2 * EARTH_METRES))
    # A little smaller, so that rounding can't put two points farther apart than the radius.
    side = straight / math.sqrt(3) * (1 - 1e-9)
    reach = lambda rows: around(rows, straight, side)
    placed = records.where(on_the_map()).distinct().groupBy(
        F.col("crime_type").alias("crimeType"), "longitude", "latitude").agg(F.count(F.lit(1)).alias("n"))
    placed = placed.withColumn("at", in_space("longitude", "latitude"))
    placed = placed.withColumns(dict(zip("xyz", cell_of(F.col("at"), side)))).withColumn("spot", F.monotonically_increasing_id())
    placed = placed.checkpoint()
    cells = placed.groupBy(*CELL).agg(F.sum("n").alias("inCell"), F.min("spot").alias("cell")).checkpoint()
    spots = placed.join(cells, CELL)
    crowded = spots.where(F.col("inCell") >= crowd)
    # The others are few in each cube, whatever its neighbours hold.
    lone = spots.where(F.col("inCell") < crowd)
    theirs = placed.select(*CELL, F.col("at").alias("there"), F.col("n").alias("m"))
    close = straight_distance(F.col("at"), F.col("there")) <= straight
    reached = reach(lone.select("spot", "at", *CELL)).join(theirs, CELL).where(close).groupBy("spot").agg(F.sum("m").alias("m"))
    dense = lone.join(reached.where(F.col("m") >= crowd).select("spot"), "spot", "left_semi")
    dense = dense.unionByName(crowded).select("spot", "cell", "at", "n", "longitude", "latitude", *CELL).checkpoint()
    theirs = dense.select(*CELL, F.col("at").alias("there"), F.col("cell").alias("other"))
    links = reach(dense.select("cell", "at", *CELL)).join(theirs, CELL).where((F.col("cell") < F.col("other")) & close)
    together = components(links.select(F.col("cell").alias("a"), F.col("other").alias("b")).distinct())
    named = dense.select("cell").distinct().join(together.withColumnRenamed("node", "cell"), "cell", "left").select(
        "cell", F.coalesce("component", "cell").alias("hotspot")).checkpoint()
    edge = reach(lone.join(dense, "spot", "left_anti").select("spot", "at", "n", *CELL)).join(theirs, CELL).where(close)
    edge = edge.select("spot", "n", F.col("other").alias("cell")).join(named, "cell").select("spot", "n", "hotspot").distinct()
    nearby = edge.groupBy("hotspot").agg(F.sum("n").alias("nearby"))
    mean = lambda c: (F.sum(F.col(c) * F.col("n")) / F.sum("n")).alias(c)
    found = dense.join(named, "cell").groupBy("crimeType", "hotspot").agg(
        F.sum("n").cast("long").alias("crimes"), mean("longitude"), mean("latitude"))
    return found.join(nearby, "hotspot", "left").select(
        "crimeType", "crimes", F.coalesce("nearby", F.lit(0)).cast("long").alias("nearby"), "longitude", "latitude")


def crime_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The places where crimes of each category cluster."""
    return hotspots(read_feed(spark, data_dir, CRIME_RECORDS))
