"""Merges, loads and streams that are stopped, repeated or fed with incomplete files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart.functions.months import month_parts
from starmart.plans import reports
from starmart.plans import schemas as S
from starmart.plans.loads import  Loader
from starmart.plans.model import StarModel
from starmart.session import scratch_dir
from starmart.sources.catalog import MissingTable, Warehouse
from starmart.sources.feeds import CRIME_RECORDS, FEED_SCHEMAS, FeedMismatch
from starmart.streaming.common import StreamPaths
from starmart.streaming.dedup import stream_records_dedup_job
from support import data_dir

A, B = "a" * 64, "b" * 64


def record(crime_id, month, published):
    # Made-up record; the columns that the fact does not need stay empty.
    return (crime_id, month, None, None, None, None, "On or near Mill Lane", "E01000001", "Ashholt 001A", "Theft",
            None, 0, published)


def line(crime_id, month, label, published):
    return (" " * 17 + crime_id + " " * 14 + month + ": " + label, 0, published)


@pytest.fixture
def feeds(spark):
    stamp = lambda c: F.to_timestamp(c)
    records = spark.createDataFrame(
        [record(A, "2019-01", "2019-02-03 00:00:00"), record(B, "2019-02", "2019-03-03 00:00:00")],
        "crime_id string, month string, reported_by string, falls_within string, longitude double, latitude double, "
        "location string, lsoa_code string, lsoa_name string, crime_type string, context string, source_id bigint, "
        "published_at string").withColumn("published_at", stamp("published_at"))
    lines = spark.createDataFrame(
        [line(A, "2019-01", "Charged", "2019-02-03 00:00:00"), line(A, "2019-02", "Fined", "2019-02-04 00:00:00"),
         line(B, "2019-02", "Fined", "2019-02-05 00:00:00")],
        "line string, source_id bigint, published_at string").withColumn("published_at", stamp("published_at"))
    air = spark.createDataFrame([], "year int, month int")
    return records, lines, air


# February brings a record's own month only; March makes 2019-02 a month and adds the record of
# the third line.
AFTER_FEBRUARY = {(2019, 1, "Charged", 1)}
AFTER_MARCH = AFTER_FEBRUARY | {(2019, 2, "Fined", 2)}


def fact(merger):
    merger.refresh_fact()
    rows = merger.natural_fact().groupBy("year", "month", "outcome").agg(F.sum("count").alias("n")).collect()
    return {tuple(r) for r in rows}


def test_stream_keeps_rows_a_microsecond_apart(spark, feeds):
    records, _, _ = feeds
    one = records.limit(1)
    twice = one.unionByName(one).unionByName(one.withColumn("published_at", F.expr("published_at + INTERVAL '0.000001' SECOND")))
    root = scratch_dir(spark, "dedup-test")
    twice.write.parquet(f"{root}/landing")
    assert stream_records_dedup_job(spark, f"{root}/landing", StreamPaths(f"{root}/state")).count() == 2


def test_loads_fail_without_a_needed_column(spark):
    root = scratch_dir(spark, "feeds-test")
    for name in FEED_SCHEMAS:
        df = spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet")
        (df.drop("source") if name == "police_forces" else df).write.parquet(f"{root}/{name}.parquet")
    with pytest.raises(FeedMismatch, match="source"):
        Loader(StarModel.from_dir(spark, root), Warehouse.fresh(spark, "broken")).load(S.D_SOURCE)


def test_a_fact_fails_after_its_dimension_is_dropped(spark):
    loader = Loader(StarModel.from_dir(spark, data_dir("sf0.001")), Warehouse.fresh(spark, "dropped"))
    for name in S.FACT_DEPENDENCIES[S.F_CRIME]:
        loader.load(name)
    loader.warehouse.drop_tables([S.D_SOURCE])
    later = Loader(loader.model, Warehouse(spark, loader.warehouse.root, loader.warehouse.database + "_later"))
    with pytest.raises(MissingTable):
        later.load(S.F_CRIME)


def test_months_with_a_line_break_are_invalid(spark):
    year, month = month_parts("m")
    rows = spark.createDataFrame([("2015-03\n",), ("2015-03-01\n",), ("2015-03",)], "m string").select(year, month)
    assert [tuple(r) for r in rows.collect()] == [(None, None), (None, None), (2015, 3)]


def test_cube_over_no_crimes_has_a_grand_total(spark, monkeypatch):
    none = spark.createDataFrame([], "crimes bigint, crimeType string, source string")
    monkeypatch.setattr(reports, "type_source", lambda model: none)
    rows = reports.crimes_cube_type_source(spark, data_dir("sf0.001")).collect()
    assert [tuple(r) for r in rows] == [(None, None, 3, 0)]
