"""Alerts for crimes without an outcome, over several runs of the stream, on made-up feeds."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from starmart.session import path_exists, scratch_dir
from starmart.sources.feeds import FEED_SCHEMAS
from starmart.streaming import open_crimes
from starmart.streaming.common import StreamPaths
from starmart.streaming.open_crimes import stream_open_crimes_job

START = datetime(2019, 1, 1)
DAY = timedelta(days=1)


def land_rows(spark, root, feed, rows):
    columns = {f.name: F.lit(None).cast(f.dataType) for f in FEED_SCHEMAS[feed].fields}
    spark.createDataFrame(rows, "value string, at timestamp").select(
        *[F.col("value" if c in ("crime_id", "line") else "at").alias(c) if c in ("crime_id", "line", "published_at") else v.alias(c)
          for c, v in columns.items()]).write.mode("append").parquet(f"{root}/{feed}")


def test_a_stopped_batch_of_many_crimes_is_reported_once(spark, monkeypatch):
    root = scratch_dir(spark, "open-crimes")
    land_rows(spark, root, "crime_records", [(f"{k:064d}", START) for k in range(3000)])
    # An empty line has no crime, but its publication still shows that time has passed.
    land_rows(spark, root, "outcome_lines", [("", START + 11 * DAY)])
    run = lambda: stream_open_crimes_job(
        spark, f"{root}/crime_records", f"{root}/outcome_lines", StreamPaths(f"{root}/state"), wait_days=10)
    with monkeypatch.context() as stopped:
        stopped.setattr(open_crimes, "overdue", lambda *_: 1 / 0)
        with pytest.raises(Exception, match="ZeroDivisionError"):
            run()
    for _ in range(2):
        found = run()
        assert found.count() == found.select("crimeId").distinct().count() == 3000
    # Crimes are counted together, not one by one in a state of their own.
    assert not path_exists(spark, f"{root}/state/checkpoints/open_crimes/state")


def test_reports_come_once_and_in_time(spark):
    root = scratch_dir(spark, "open-crimes")
    ids = {name: name * 64 for name in "abcdefg"}
    land = lambda feed, rows: land_rows(spark, root, feed, rows)

    def run():
        rows = stream_open_crimes_job(
            spark, f"{root}/crime_records", f"{root}/outcome_lines", StreamPaths(f"{root}/state"), wait_days=10).collect()
        assert all(r["dueAt"] - r["openedAt"] == 10 * DAY for r in rows)
        return sorted((r["crimeId"][0], (r["openedAt"] - START).days) for r in rows)

    line = lambda name: "-" * 17 + ids[name] + "-" * 14 + "no month: Any"
    day = lambda *pairs: [(v, START + d * DAY) for v, d in pairs]
    # c has an outcome before its record, d one on its last day, e one too late.
    land("crime_records", day((ids["a"], 0), (ids["b"], 1), (ids["c"], 2), (ids["d"], 2), (ids["e"], 2), (None, 2)))
    land("outcome_lines", day((line("c"), 0), (line("b"), 5), ("", 9), (line("f"), 10)))
    # Nothing is newer than the due date of a yet.
    assert run() == []
    land("crime_records", day((ids["a"], 10), (ids["f"], 10), (ids["g"], 12)))
    land("outcome_lines", day((line("d"), 12), (line("e"), 13), (line("a"), 14)))
    assert run() == [("a", 0), ("e", 2)]
    land("crime_records", day((ids["a"], 20), (ids["e"], 21), (ids["g"], 22)))
    land("outcome_lines", day((line("a"), 30)))
    assert run() == [("a", 0), ("e", 2), ("g", 12)]
    assert run() == [("a", 0), ("e", 2), ("g", 12)]
