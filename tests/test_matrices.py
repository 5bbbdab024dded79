"""Matrices reproduce their reports; the legacy outcome dimension keeps raw spellings apart."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart.plans import loads, reports
from support import data_dir, duckdb_rows


def _row_totals(matrix, key):
    series = [c for c in matrix.columns if c != key]
    total = sum((F.coalesce(F.col(f"`{c}`"), F.lit(0)) for c in series), F.lit(0))
    return {r[0]: r[1] for r in matrix.select(key, total.alias("t")).collect()}


@pytest.mark.parametrize("matrix_fn,report_fn,key", [
    (reports.report_matrix_type_source, reports.crimes_by_type_source, "crimeType"),
    (reports.report_matrix_type_outcome, reports.crimes_by_type_outcome, "crimeType"),
    (reports.report_matrix_area_type, reports.crimes_by_area_type, "lsoaCode"),
])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matrix_rows_sum_to_report(spark, matrix_fn, report_fn, key, folder):
    d = data_dir(folder)
    matrix = matrix_fn(spark, d)
    report = report_fn(spark, d)
    expected = {r[0]: r[1] for r in report.groupBy(key).agg(F.sum("crimes")).collect()}
    assert _row_totals(matrix, key) == expected


def test_type_source_matrix_has_one_column_per_feed(spark):
    matrix = reports.report_matrix_type_source(spark, data_dir("sf0.001"))
    assert matrix.columns == ["crimeType", "City", "Metropolitan"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_legacy_outcome_dimension(spark, folder):
    d = data_dir(folder)
    dim = loads.load_dim_outcome_type_reference_mode(spark, d)
    rows = dim.collect()
    assert len({r["id"] for r in rows}) == len(rows)
    _, expected = duckdb_rows("""
        SELECT trim(raw, ' ') FROM (SELECT DISTINCT CASE WHEN strpos(line, ':') > 0 THEN split_part(line, ':', 2) END
                                    AS raw FROM outcome_lines WHERE length(line) > 0)""", d)
    assert sorted((r["outcome"] or "") for r in rows) == sorted((r[0] or "") for r in expected)


def test_top_ranked_keeps_ties_at_the_edge(spark):
    # Made-up area totals: three tie for first, two for fourth, many tie below the edge.
    totals = [("a", 9), ("b", 9), ("c", 9), ("d", 7), ("e", 7), ("f", 5)] + [(f"z{i}", 1) for i in range(50)]
    df = spark.createDataFrame(totals, "lsoaCode string, crimes bigint")
    got = sorted(tuple(r) for r in reports.top_ranked(df, "crimes", 4).select("lsoaCode", "crimes", "rank").collect())
    assert got == [("a", 9, 1), ("b", 9, 1), ("c", 9, 1), ("d", 7, 4), ("e", 7, 4)]
    got6 = reports.top_ranked(df, "crimes", 6).collect()
    assert {r["lsoaCode"] for r in got6} == {"a", "b", "c", "d", "e", "f"}
    got7 = reports.top_ranked(df, "crimes", 7).collect()
    assert len(got7) == 56 and {r["rank"] for r in got7 if r["crimes"] == 1} == {7}
