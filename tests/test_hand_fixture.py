"""End-to-end on a hand-sized fixture whose every output is known, from rows and from files."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from starmart.plans import reports
from starmart.plans import schemas as S
from starmart.plans.loads import Loader
from starmart.plans.model import StarModel
from starmart.sources.catalog import MissingTable, Warehouse
from starmart.sources.feeds import FEED_SCHEMAS
from starmart.sources.files import scan_csv, scan_feed_variant, scan_header, scan_lines

# Made-up crime ids for the test: a letter repeated 64 times.
A, B, C, D, E = ("a" * 64, "b" * 64, "c" * 64, "d" * 64, "e" * 64)
TS = "2019-03-01 00:00:00"

RECORDS = [
    (0, A, "2019-01", "Mill Lane", "E1", "Area 1", "Burglary"),
    (0, B, "2019-01", "Dock Road", "E1", "Area 1", "Drugs"),
    (0, None, "2019-02", "Park Row", "E1", "Area 1", "Nuisance"),
    (1, C, "2019-02", "High Street", "E2", "Area 2", "Burglary"),
    (1, D, "2019-02", "No location", None, None, "Drugs"),
]
OUTCOMES = [
    (0, A, "2019-01", "Charged"), (0, A, "2019-02", "Fined"), (1, B, "2019-01", "Charged"),
    (1, C, "2019-02", "Charged"), (1, C, "2019-02", "Charged"), (1, C, "2019-09", "Fined"),
    (1, D, "2019-02", "Fined"), (1, E, "2019-01", "Cautioned"),
]
AIR = [("2019-01", 190.0, 100.0, 60.0), ("2019-01", 210.0, 150.0, None), ("2019-03", 201.0, None, 50.0)]
NORMS = [("nitrogen_dioxide", 200), ("ozone", 120), ("pm10", 50)]
SOURCES = [(0, "Northshire"), (1, "Southshire")]


def outcome_line(crime_id: str, month: str, label: str) -> str:
    # Made-up filler around the fixed-width fields: id at characters 18-81, month at 96-102.
    return f"Outcome for case {crime_id} was recorded {month}: {label}"


def feeds(spark):
    rec_rows = [(cid, m, "x", "x", None, None, loc, code, name, ctype, None, src, TS)
                for src, cid, m, loc, code, name, ctype in RECORDS]
    records = spark.createDataFrame(rec_rows, FEED_SCHEMAS["crime_records"].simpleString().replace(
        "published_at:timestamp", "published_at:string")).withColumn("published_at", F.to_timestamp("published_at"))
    line_rows = [(outcome_line(cid, m, lab), src, TS) for src, cid, m, lab in OUTCOMES] + [("garbage", 0, TS)]
    lines = spark.createDataFrame(line_rows, "line string, source_id bigint, published_at string").withColumn(
        "published_at", F.to_timestamp("published_at"))
    air = spark.createDataFrame(
        [(m, "RS01", None, no2, None, oz, pm, None, None) for m, no2, oz, pm in AIR], FEED_SCHEMAS["air_readings"])
    norms = spark.createDataFrame(NORMS, "pollution_type string, norm int")
    forces = spark.createDataFrame(SOURCES, "id bigint, source string")
    return records, lines, air, norms, forces


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def check_model(model: StarModel):
    assert rows(model.d_time) == [(0, 1, 2019), (1, 2, 2019), (2, 3, 2019)]
    assert [tuple(r) for r in model.d_location.orderBy("id").collect()] == [
        (0, None, None, "No location"), (1, "E1", "Area 1", "Dock Road"), (2, "E1", "Area 1", "Mill Lane"),
        (3, "E1", "Area 1", "Park Row"), (4, "E2", "Area 2", "High Street")]
    assert rows(model.d_crime_type) == [(0, "Burglary"), (1, "Drugs"), (2, "Nuisance")]
    assert [tuple(r) for r in model.d_crime_outcome_type.orderBy("id").collect()] == [
        (0, None), (1, "Cautioned"), (2, "Charged"), (3, "Fined")]
    assert rows(model.f_air_quality) == [(0, 0, False), (0, 1, True), (0, 2, True), (2, 0, True),
                                         (2, 1, False), (2, 2, False)]
    assert rows(model.f_crime) == [(1, 0, 1, 1, 0, 2), (1, 0, 2, 0, 0, 2), (1, 1, 2, 0, 0, 3), (2, 1, 4, 0, 1, 2)]
    area = model.f_crime_area_match.collect()
    assert len(area) == 10 and sum(r["count"] for r in area) == 11
    assert model.f_crime_detail.count() == 5
    assert rows(reports.type_source(model)) == [
        (1, "Drugs", "Northshire"), (2, "Burglary", "Northshire"), (2, "Burglary", "Southshire")]
    assert rows(reports.type_outcome(model)) == [
        (1, "Burglary", "Fined"), (1, "Drugs", "Charged"), (3, "Burglary", "Charged")]
    assert rows(reports.area_type(model)) == [(1, "E1", "Drugs"), (2, "E1", "Burglary"), (2, "E2", "Burglary")]


def test_hand_fixture_from_rows(spark):
    check_model(StarModel(spark, *feeds(spark)))


def test_area_match_report_on_hand_fixture(spark):
    model = StarModel(spark, *feeds(spark))
    fact = model.f_crime_area_match
    types = model.d_crime_type.select(F.col("id").alias("crimeTypeId"), "crimeType")
    sources = model.d_source.select(F.col("id").alias("sourceId"), "source")
    got = fact.join(types, "crimeTypeId").join(sources, "sourceId").groupBy("crimeType", "source").agg(
        F.sum("count").alias("crimes")).select("crimes", "crimeType", "source")
    assert rows(got) == [(2, "Burglary", "Southshire"), (3, "Drugs", "Northshire"), (6, "Burglary", "Northshire")]


def test_hand_fixture_from_files_and_warehouse(spark):
    records, lines, air, norms, forces = feeds(spark)
    base = tempfile.mkdtemp(prefix="fixture-")
    rec_csv = os.path.join(base, "records")
    records.select(
        F.col("crime_id").alias("Crime ID"), F.col("month").alias("Month"), F.col("location").alias("Location"),
        F.col("lsoa_code").alias("LSOA code"), F.col("lsoa_name").alias("LSOA name"),
        F.col("crime_type").alias("Crime type"), F.col("source_id").alias("source"),
    ).coalesce(1).write.csv(rec_csv, header=True)
    lines.select("line").coalesce(1).write.text(os.path.join(base, "outcomes"))
    air.coalesce(1).write.csv(os.path.join(base, "air"), header=True)

    scanned = scan_csv(spark, rec_csv, {"Crime ID": "string", "Month": "string", "Location": "string",
                                        "LSOA code": "string", "LSOA name": "string", "Crime type": "string",
                                        "source": "bigint"})
    raw_records = scanned.select(
        F.col("Crime ID").alias("crime_id"), F.col("Month").alias("month"), F.lit("x").alias("reported_by"),
        F.lit("x").alias("falls_within"), F.lit(None).cast("double").alias("longitude"),
        F.lit(None).cast("double").alias("latitude"), F.col("Location").alias("location"),
        F.col("LSOA code").alias("lsoa_code"), F.col("LSOA name").alias("lsoa_name"),
        F.col("Crime type").alias("crime_type"), F.lit(None).cast("string").alias("context"),
        F.col("source").alias("source_id"), F.to_timestamp(F.lit(TS)).alias("published_at"))
    raw_lines = scan_lines(spark, os.path.join(base, "outcomes")).select(
        "line", F.lit(0).cast("long").alias("source_id"), F.to_timestamp(F.lit(TS)).alias("published_at"))
    air_path = os.path.join(base, "air")
    header = [tuple(r) for r in scan_header(spark, air_path, [3, 5, 6]).collect()]
    assert header == [(0, "nitrogen_dioxide"), (1, "ozone"), (2, "pm10")]
    raw_air = scan_csv(spark, air_path, {f.name: f.dataType.simpleString() for f in FEED_SCHEMAS["air_readings"]})
    model = StarModel(spark, raw_records, raw_lines, raw_air, norms, forces)
    check_model(model)

    wh = Warehouse.fresh(spark, "fixture")
    loader = Loader(model, wh)
    with pytest.raises(MissingTable):
        loader.load(S.F_CRIME)
    first = {r["tableName"]: r["rows"] for r in loader.load_all(recreate=True).collect()}
    again = {r["tableName"]: r["rows"] for r in Loader(StarModel(spark, raw_records, raw_lines, raw_air, norms,
                                                                 forces), wh).load_all().collect()}
    assert first == again
    assert first[S.F_CRIME_DETAIL] == 5 and first[S.D_LOCATION] == 5
    wh.append(wh.read(S.D_SOURCE), S.D_SOURCE)
    assert wh.row_count(S.D_SOURCE) == 4
    wh.drop_tables([S.D_SOURCE])
    assert not wh.exists(S.D_SOURCE)


def test_sample_variant_paths():
    assert scan_feed_variant("/in", "AirQuality.csv") == "/in/AirQuality.csv"
    assert scan_feed_variant("/in/", "AirQuality.csv", small=True) == "/in/AirQuality1000.csv"
    assert scan_feed_variant("/in", "Outcomes", small=True) == "/in/Outcomes1000"


def test_outcome_months_can_join_the_month_dimension(spark):
    model = StarModel(spark, *feeds(spark), include_outcome_months=True)
    # The malformed line's missing month adds the NULL member, as invalid record months do.
    assert [tuple(r) for r in model.d_time.orderBy("id").collect()] == [
        (0, None, None), (1, 1, 2019), (2, 2, 2019), (3, 3, 2019), (4, 9, 2019)]
    assert model.f_crime_detail.count() == 6
    assert rows(reports.type_outcome(model)) == [
        (1, "Drugs", "Charged"), (2, "Burglary", "Fined"), (3, "Burglary", "Charged")]
