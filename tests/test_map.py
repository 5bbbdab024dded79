"""Analyses by position and over time, against brute force on made-up records."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from starmart.operators.components import components
from starmart.plans import areas, hotspots, repairs

RECORD = (
    "crime_id string, longitude double, latitude double, lsoa_code string, lsoa_name string, crime_type string, "
    "published_at timestamp"
)


def metres(a, b):
    (lon, lat), (lon2, lat2) = [[math.radians(x) for x in p] for p in (a, b)]
    h = math.sin((lat2 - lat) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon2 - lon) / 2) ** 2
    return 2 * 6_371_000 * math.asin(min(1, math.sqrt(h)))


def test_components_of_long_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(1, i) for i in range(2, 60)] + [(7, None)]
    found = dict(components(spark.createDataFrame(chain + star, "a long, b long")).collect())
    assert found == {i: 100 for i in range(100, 161)} | {i: 1 for i in range(1, 60)}


def test_nearest_areas_equal_brute_force(spark):
    draw = random.Random(3)
    near = [(draw.gauss(-0.1, 0.05), draw.gauss(51.5, 0.05)) for _ in range(150)]
    far = [(draw.uniform(-180, 180), draw.uniform(-90, 90)) for _ in range(30)] + [(179.99, 0.0), (-179.99, 0.0), (10.0, 90.0)]
    known = [(*p, f"E{k % 40}") for k, p in enumerate(near[:100] + far[:20])] + [(*near[0], "A1"), (*near[0], "A2"), (179.995, 0.0, "D")]
    wanted = near[90:] + far + [near[0]] * 3
    rows = [("k", *k[:2], k[2], None, "t", None) for k in known] + [("w", *p, None, None, "t", None) for p in wanted]
    rows += [("n", None, None, None, None, "t", None), ("n", 500.0, 2.0, None, None, "t", None), ("n", None, 3.0, "X", None, "t", None)]
    records = spark.createDataFrame(rows, RECORD)
    found = areas.assign_missing_areas(records).collect()
    assert len(found) == len(wanted) + 2
    for r in found:
        if r["crimeId"] == "n":
            assert r["lsoaCode"] is None and r["metres"] is None
        else:
            at = (r["longitude"], r["latitude"])
            least = min(metres(at, k) for *k, _ in known)
            assert r["metres"] == pytest.approx(least, abs=1e-3)
            assert r["lsoaCode"] == min(code for *k, code in known if metres(at, k) <= least + 1e-6)
    assert {r["lsoaCode"] for r in areas.assign_missing_areas(records.where("crime_id <> 'k'")).collect()} == {None}


def test_dense_positions_meet_few_others(spark, monkeypatch):
    draw, met, distance = random.Random(5), spark.sparkContext.accumulator(0), areas.straight_distance

    def counted(d):
        met.add(1)
        return d

    monkeypatch.setattr(areas, "straight_distance", lambda a, b: F.udf(counted, "double")(distance(a, b)))
    rows = [("c", draw.uniform(0, 0.004), draw.uniform(51.5, 51.503), code, None, "t", None) for code in ("E1", None) for _ in range(1500)]
    found = areas.assign_missing_areas(spark.createDataFrame(rows, RECORD))
    assert found.where("lsoaCode = 'E1'").count() == 1500
    assert met.value < 100 * 1500


def clusters(points, radius, crowd):
    """Crimes, nearby crimes and mean position of each cluster, by comparing all with all."""
    close = [[j for j, q in enumerate(points) if metres(p, q) <= radius] for p in points]
    dense, seen = {i for i, c in enumerate(close) if len(c) >= crowd}, set()
    for i in sorted(dense):
        if i in seen:
            continue
        group, left = set(), [i]
        while left:
            k = left.pop()
            if k not in group:
                group.add(k)
                left += [j for j in close[k] if j in dense]
        seen |= group
        nearby = {j for k in group for j in close[k]} - dense
        yield len(group), len(nearby), *(round(sum(points[k][x] for k in group) / len(group), 9) for x in (0, 1))


def test_hotspots_equal_brute_force(spark):
    draw, points = random.Random(8), {}
    for kind in ("Arson", "Theft"):
        spots = [(draw.uniform(-0.02, 0.02), draw.uniform(51.48, 51.52)) for _ in range(12)]
        points[kind] = [(draw.gauss(x, 0.0012), draw.gauss(y, 0.0008)) for x, y in spots for _ in range(draw.choice([2, 6, 30]))]
        # A chain of pairs, and several crimes at one place.
        points[kind] += [(0.05 + k * 0.002, 51.5) for k in range(9) for _ in range(2)]
    rows = [(f"{kind}{k}", *p, None, None, kind, None) for kind, all_ in points.items() for k, p in enumerate(all_)]
    odd = [("x", None, 1.0, None, None, "Theft", None), ("x", 1.0, 91.0, None, None, "Theft", None)]
    records = spark.createDataFrame(rows + rows[:5] + odd, RECORD)
    found = Counter((r[0], r[1], r[2], round(r[3], 9), round(r[4], 9)) for r in hotspots.hotspots(records).collect())
    wanted = Counter((kind, *c) for kind, all_ in points.items() for c in clusters(all_, 200, 5))
    assert len(wanted) > 6 and found == wanted
    assert hotspots.hotspots(records.limit(0)).count() == 0


def test_few_cubes_hold_all_that_is_near(spark):
    draw, radius, rows = random.Random(4), 200.0, []
    for k in range(60):
        lon, lat = draw.uniform(-179, 179), draw.choice([0.0, draw.uniform(-89, 89)])
        turn, far = draw.uniform(0, 2 * math.pi), math.degrees(draw.uniform(0, radius) / 6_371_000)
        rows.append((k, lon, lat, lon + far * math.sin(turn) / math.cos(math.radians(lat)), lat + far * math.cos(turn)))
    side = radius / math.sqrt(3)
    frame = spark.createDataFrame(rows, "k int, lon double, lat double, lon2 double, lat2 double")
    placed = frame.withColumns({"at": areas.in_space("lon", "lat"), "there": areas.in_space("lon2", "lat2")}).where(
        areas.straight_distance(F.col("at"), F.col("there")) <= radius).checkpoint()
    cubes = hotspots.around(placed.withColumns(dict(zip("xyz", areas.cell_of(F.col("at"), side)))), radius, side)
    cubes = cubes.withColumn("same", F.array("x", "y", "z") == F.array(*areas.cell_of(F.col("there"), side)))
    found = cubes.groupBy("k").agg(F.count(F.lit(1)).alias("n"), F.count_if("same").alias("hit")).collect()
    assert len(found) == placed.count() > 50
    assert all(r["n"] < 60 and r["hit"] == 1 for r in found)


def test_ids_with_two_changes_are_found(spark):
    draw = random.Random(2)
    known = ["".join(draw.choices("0123", k=12)) for _ in range(300)]
    lost = ["".join(draw.choices("0123", k=12)) for _ in range(100)]
    for k in range(200):
        changed = list(draw.choice(known))
        for at in draw.sample(range(12), k % 4):
            changed[at] = "x"
        lost.append("".join(changed))
    frame = lambda ids: spark.createDataFrame([(i,) for i in sorted(set(ids))], "crimeId string")
    found = Counter(map(tuple, repairs.near_matches(frame(lost), frame(known), 12).collect()))
    assert found == Counter((a, b) for a in set(lost) for b in set(known) if sum(x != y for x, y in zip(a, b)) <= 2)


def test_repaired_lines_keep_the_rest(spark):
    known, wrong = "a" * 60 + "1234", "a" * 59 + "b1234"
    line = "-" * 17 + "{}" + "-" * 14 + "2019-01 text: Charged"
    lines = [line.format(known), line.format(wrong), line.format("c" * 64), "", "short: x"]
    records = spark.createDataFrame([(known,), (known,), (None,), ("short",)], "crime_id string")
    frame = spark.createDataFrame([(k, t, 1) for k, t in enumerate(lines)], "k int, line string, source_id long")
    found = repairs.repair_crime_ids(records, frame)
    assert {r["crimeId"]: tuple(r)[1:] for r in found.collect()} == {wrong: (1, 1, known), "c" * 64: (1, 0, None)}
    rows = repairs.with_repaired_ids(frame, found).orderBy("k").collect()
    assert [r["line"] for r in rows] == [lines[0], lines[0], *lines[2:]]


def test_names_of_past_dates(spark):
    day = lambda d: datetime(2019, 1 + d // 28, 1 + d % 28)
    told = [("E1", "Old", 0), ("E1", "Old", 3), ("E1", "New", 40), ("E1", "Other", 40), ("E1", "New", 50), ("E1", "Old", 90),
            ("E2", "Two", 9), ("E2", None, 10), (None, "None", 11)]
    records = spark.createDataFrame([(None, None, None, code, name, "t", day(d)) for code, name, d in told], RECORD)
    periods = areas.name_periods(records)
    assert sorted(map(tuple, periods.where("lsoaCode = 'E1'").collect()), key=lambda r: r[2]) == [
        ("E1", "Old", day(0), day(40)), ("E1", "New", day(40), day(90)), ("E1", "Old", day(90), None)]
    asked = spark.createDataFrame([("E1", day(39)), ("E1", day(40)), ("E1", day(300)), ("E2", day(8)), ("E3", day(1))],
                                  "lsoaCode string, seen timestamp")
    found = {(r["lsoaCode"], r["seen"]): r["lsoaName"] for r in areas.names_at(asked, "seen", periods).collect()}
    assert list(map(found.get, [("E1", day(39)), ("E1", day(40)), ("E1", day(300)), ("E2", day(8)), ("E3", day(1))])) == [
        "Old", "New", "Old", None, None]
