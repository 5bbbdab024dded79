"""Waiting times, corrections, merged summaries and level shifts."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest

from starmart.plans import approx, shifts
from starmart.plans.cases import waiting_times
from starmart.plans.model import STAR_MODEL_SQL, StarModel
from support import data_dir, duckdb_rows


def test_waiting_times_by_hand(spark):
    """Made-up cases observed up to June: ended after 1, 1, 3 and (earlier than recorded) 0 months."""
    rows = [("a", 2019, 1, 2019, 2), ("a", 2019, 2, 2019, 3), ("a", 2019, 1, 2019, 4), ("a", 2019, 3, 2019, 1),
            ("a", 2019, 4, None, None), ("a", 2019, 1, 2019, 9), ("a", 2019, 7, 2019, 8), ("a", None, None, 2019, 1), ("b", 2019, 1, None, None)]
    cases = spark.createDataFrame(rows, "crimeType string, recordYear int, recordMonth int, firstYear int, firstMonth int")
    found = waiting_times(cases, "2019-06").orderBy("months").collect()
    assert [tuple(r)[:4] for r in found] == [("a", 0, 6, 1), ("a", 1, 5, 2), ("a", 3, 2, 1)]
    assert [r["stillOpen"] for r in found] == pytest.approx([5 / 6, 5 / 6 * 3 / 5, 5 / 6 * 3 / 5 / 2])


def test_summaries_answer_any_span(spark):
    folder, spans = data_dir("odd"), [("2012-01", "2019-12"), ("2015-03", "2015-03"), ("1999-01", "1999-02")]
    found = {tuple(r)[:3]: tuple(r)[3:] for r in approx.distinct_crimes_any_period(spark, folder, spans).collect()}
    for first, last in spans:
        for area in ("l.lsoaCode", "NULL"):
            sql = "WITH " + STAR_MODEL_SQL + f"""
                SELECT {area}, count(*), count(DISTINCT f.crimeId) FROM f_crime_detail f JOIN d_time t ON t.id = f.timeId
                JOIN d_location l ON l.id = f.locationId
                WHERE format('{{:04d}}-{{:02d}}', t.year, t.month) BETWEEN '{first}' AND '{last}' GROUP BY ALL HAVING count(*) > 0"""
            for code, pairs, crimes in duckdb_rows(sql, folder)[1]:
                told, estimate = found.pop((first, last, code))
                assert told == pairs and abs(estimate - crimes) <= math.ceil(0.02 * crimes)
    assert not found


def cost(values, starts):
    parts = np.split(values, starts[1:])
    return sum(((p - p.mean()) ** 2).sum() for p in parts) + 3 * values.var() * math.log(len(values)) * (len(parts) - 1)


def test_cuts_are_the_best_of_all():
    draw = np.random.default_rng(4)
    for n in (1, 2, 5, 11):
        for _ in range(5):
            values = draw.normal(size=n) + 6 * (np.arange(n) > n // 2) + 40
            ways = [[0, *c] for k in range(n) for c in itertools.combinations(range(1, n), k)]
            assert cost(values, shifts.best_cuts(values)) == pytest.approx(min(cost(values, w) for w in ways))
    assert shifts.best_cuts(np.full(50, 0.1)) == [0]
    assert shifts.best_cuts(np.array([0.0] * 30 + [1.0] * 30)) == [0, 30]


def test_planted_shift_is_found(spark):
    """Made-up readings of one station: one pollutant falls for good in 2016, one stays flat."""
    draw = np.random.default_rng(1)
    rows = [(2013 + k // 12, k % 12 + 1, "S", 50.0 - 20 * (k >= 36) + draw.normal(), 7.0, None, float("inf"), None, None, None) for k in range(72)]
    rows += [(None, None, "S", 900.0, 1.0, *[None] * 5)]
    columns = "year int, month int, station string, " + ", ".join(f"{p} double" for p in shifts.POLLUTANTS)
    found = shifts.level_shifts(spark.createDataFrame(rows, columns)).orderBy("pollutionType", "firstYear").collect()
    assert [tuple(r)[1:7] for r in found] == [
        (shifts.POLLUTANTS[0], 2013, 1, 2015, 12, 36), (shifts.POLLUTANTS[0], 2016, 1, 2018, 12, 36),
        (shifts.POLLUTANTS[1], 2013, 1, 2018, 12, 72)]
    assert found[0]["level"] == pytest.approx(50, abs=1) and found[2]["level"] == 7
