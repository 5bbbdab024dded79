"""Approximate queries against brute-force exact answers, within their error bounds."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from starmart.plans import air, approx
from support import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_crimes_estimate_within_five_percent(spark, folder):
    d = data_dir(folder)
    got = {r["lsoaCode"]: (r["records"], r["distinctCrimes"])
           for r in approx.approx_distinct_crimes_by_area(spark, d).collect()}
    recs = spark.read.parquet(f"{d}/crime_records.parquet").where("crime_id IS NOT NULL AND lsoa_code IS NOT NULL")
    exact = {r["lsoa_code"]: (r["n"], r["d"]) for r in recs.groupBy("lsoa_code").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("crime_id").alias("d")).collect()}
    assert set(got) == set(exact)
    close = 0
    for code, (n, d_true) in exact.items():
        records, est = got[code]
        assert records == n and est >= 1
        close += abs(est - d_true) <= 0.05 * d_true
    assert close >= 0.95 * len(exact)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_are_readings_with_rank_within_one_percent(spark, folder):
    d = data_dir(folder)
    got = {(r["year"], r["month"]): r for r in air.approx_pollutant_quantiles(spark, d).collect()}
    staged = air.StarModel.from_dir(spark, d).air.where("year IS NOT NULL AND nitrogen_dioxide IS NOT NULL")
    by_month: dict = {}
    for r in staged.select("year", "month", "nitrogen_dioxide").collect():
        by_month.setdefault((r["year"], r["month"]), []).append(r["nitrogen_dioxide"])
    assert set(got) == set(by_month)
    for key, values in by_month.items():
        row, n = got[key], len(values)
        assert row["n"] == n
        tol = math.ceil(0.01 * n)
        for q, v in ((0.5, row["p50"]), (0.9, row["p90"])):
            assert v in values
            rank = sum(1 for x in values if x <= v)
            assert abs(rank - q * n) <= tol, (key, q, rank, n)
