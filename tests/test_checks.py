"""Checks that must fail a run, and the pre-aggregated fact under a hot crime id."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from starmart.plans import reports
from starmart.plans.model import FACT_KEYS, StarModel
from support import FEEDS, data_dir


def _copy_feeds(spark, src: str, change: dict) -> str:
    out = tempfile.mkdtemp(prefix="feeds-")
    for name in FEEDS:
        df = spark.read.parquet(os.path.join(src, f"{name}.parquet"))
        if name in change:
            df = change[name](df)
        df.write.parquet(os.path.join(out, f"{name}.parquet"))
    return out


def test_empty_feed_set_gives_no_rows(spark):
    assert reports.crimes_for_sources(spark, data_dir("sf0.001"), ids=()).count() == 0
    assert reports.crimes_for_sources(spark, data_dir("sf0.001"), ids=(42,)).count() == 0


def test_hot_crime_id_counts_equal_detail_pairs(spark):
    # Made-up hot crime id: many outcome lines and many records share it.
    hot = "f" * 64

    def add_hot(records):
        base = records.where(F.col("lsoa_code").isNotNull() & F.col("month").rlike("^[0-9]{4}-[0-9]{2}$")).limit(1)
        copies = base.withColumn("crime_id", F.lit(hot)).withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(40))))
        return records.unionByName(copies.drop("n"))

    def add_lines(lines):
        line = f"Outcome for case {hot} was recorded 2015-06: Investigation complete"
        extra = spark.range(50).select(F.lit(line).alias("line"), F.lit(1).cast("long").alias("source_id"),
                                       F.current_timestamp().alias("published_at"))
        return lines.unionByName(extra)

    d = _copy_feeds(spark, data_dir("sf0.001"), {"crime_records": add_hot, "outcome_lines": add_lines})
    model = StarModel.from_dir(spark, d)
    from_detail = model.f_crime_detail.groupBy(*FACT_KEYS).agg(F.count(F.lit(1)).alias("count"))
    got = sorted(map(tuple, model.f_crime.select(*FACT_KEYS, "count").collect()))
    assert got == sorted(map(tuple, from_detail.select(*FACT_KEYS, "count").collect()))
    assert max(r[-1] for r in got) >= 2000
