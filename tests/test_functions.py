"""Column functions on small rows built here, including odd ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from starmart.functions import (
    flag_exceeds,
    month_parts,
    nan_to_null,
    outcome_month_parts,
    slice_string,
    split_field,
    text_after_first,
    trim_spaces,
)


def test_month_parts_accepts_three_spellings_and_rejects_junk(spark):
    cases = [
        ("2015-3", 2015, 3), ("2015-03", 2015, 3), ("2015-03-09", 2015, 3), ("2015-12", 2015, 12),
        ("2015-13", None, None), ("2015-00", None, None), ("2015-02-30", None, None), ("2015-3-09", None, None),
        ("n/a", None, None), ("TBC", None, None), ("", None, None), (None, None, None), (" 2015-03", None, None),
        ("2016-02-29", 2016, 2), ("2015-02-29", None, None), ("2015-003", None, None),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "m string")
    y, m = month_parts("m")
    got = {r["m"]: (r["y"], r["mo"]) for r in df.select("m", y.alias("y"), m.alias("mo")).collect()}
    for raw, year, month in cases:
        assert got[raw] == (year, month), raw


def test_outcome_month_parts_is_strict(spark):
    df = spark.createDataFrame([("2019-06",), ("2019-6",), ("2019-6 ",), ("XXXX-XX",), ("2019-13",), ("",)], "p string")
    y, m = outcome_month_parts("p")
    got = [tuple(r) for r in df.select(y, m).collect()]
    assert got == [(2019, 6), (2019, 6), (None, None), (None, None), (None, None), (None, None)]


def test_text_helpers(spark):
    # Made-up outcome lines for the test.
    rows = [("abc: Label one",), ("abc:  spaced  ",), ("abc:tab\t",), ("no colon here",), ("a:b:c, d",), ("",)]
    df = spark.createDataFrame(rows, "line string")
    out = df.select(
        split_field("line", ":", 0).alias("head"),
        split_field("line", ":", 1).alias("raw"),
        text_after_first("line", ":").alias("after"),
        trim_spaces(text_after_first("line", ":")).alias("label"),
    ).collect()
    assert [tuple(r) for r in out] == [
        ("abc", " Label one", " Label one", "Label one"),
        ("abc", "  spaced  ", "  spaced  ", "spaced"),
        ("abc", "tab\t", "tab\t", "tab\t"),
        ("no colon here", None, None, None),
        ("a", "b", "b:c, d", "b:c, d"),
        ("", None, None, None),
    ]


def test_slice_string_clamps_bounds(spark):
    df = spark.createDataFrame([("abcdef",), ("ab",), ("",), ("éàü漢字x",)], "s string")
    def sl(lo, hi):
        return [r[0] for r in df.select(slice_string("s", lo, hi)).collect()]
    assert sl(1, 3) == ["bc", "b", "", "àü"]
    assert sl(-5, 2) == ["ab", "ab", "", "éà"]
    assert sl(4, 2) == ["", "", "", ""]
    assert sl(2, 100) == ["cdef", "", "", "ü漢字x"]
    col_lo, col_hi = F.lit(1), F.lit(3)
    assert [r[0] for r in df.select(slice_string("s", col_lo, col_hi)).collect()] == sl(1, 3)


def test_flag_exceeds_and_nan(spark):
    df = spark.createDataFrame([(201.0,), (200.0,), (None,), (float("nan"),), (10.0,)], "v double")
    out = [r[0] for r in df.select(flag_exceeds(nan_to_null("v"), F.lit(200))).collect()]
    assert out == [True, False, False, False, False]
