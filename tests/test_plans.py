"""Physical plans: no Python evaluation, no Cartesian products, pruned scans."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from starmart.plans import air, audits, reports
from starmart.plans.model import StarModel
from support import data_dir

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("build", [
    lambda spark, d: reports.crimes_by_type_source(spark, d),
    lambda spark, d: reports.crimes_by_area_type(spark, d),
    lambda spark, d: StarModel.from_dir(spark, d).f_crime_detail,
    lambda spark, d: StarModel.from_dir(spark, d).f_crime,
    lambda spark, d: StarModel.from_dir(spark, d).f_crime_area_match,
    lambda spark, d: air.norm_exceedance_streaks(spark, d),
    lambda spark, d: audits.fact_crime_drop_accounting(spark, d),
])
def test_no_python_or_cartesian_in_plans(spark, build):
    text = plan_text(build(spark, data_dir("sf0.001")))
    for op in FORBIDDEN:
        assert op not in text, op


def test_flagship_reads_only_needed_columns_and_pushes_filters(spark):
    text = plan_text(reports.crimes_by_type_source(spark, data_dir("sf0.001")))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    record_scans = [s for s in schemas if "crime_type" in s]
    assert record_scans, text
    for s in record_scans:
        cols = {c.split(":")[0] for c in s.split(",")}
        assert cols <= {"crime_id", "lsoa_code", "lsoa_name", "location", "crime_type", "source_id"}
    assert "PushedFilters: [IsNotNull(crime_id)" in text or "IsNotNull(crime_id)" in text
    line_scans = [s for s in schemas if s.startswith("line:")]
    assert line_scans and all(s == "line:string" for s in line_scans)
