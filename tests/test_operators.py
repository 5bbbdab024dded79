"""Operators: dense keys, id extension, schema conformance, unpivot and union."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart.operators.keys import assign_dense_ids, assign_small_dense_ids, dense_ids_counted, extend_dense_ids
from starmart.operators.relational import (
    SchemaMismatch,
    conform_schema,
    project_rename,
    union_distinct,
    unpivot_positional,
)
from starmart.plans.schemas import TABLE_SCHEMAS


def _members(spark):
    rows = [("b", "x"), ("a", None), (None, "z"), ("a", "y"), ("c", "c"), ("b ", "x"), ("B", "x"), ("é", "e")]
    return spark.createDataFrame(rows, "k1 string, k2 string")


def test_dense_ids_follow_key_order_nulls_first(spark):
    got = [tuple(r) for r in assign_dense_ids(_members(spark), ["k1", "k2"]).orderBy("id").collect()]
    expected_keys = sorted([(r[1], r[2]) for r in got],
                           key=lambda kv: tuple((v is not None, v or "") for v in kv))
    assert [r[0] for r in got] == list(range(len(got)))
    assert [(r[1], r[2]) for r in got] == expected_keys
    assert got[0][1] is None


@pytest.mark.parametrize("parts", [1, 3, 16])
def test_dense_ids_do_not_depend_on_partitioning(spark, parts):
    base = spark.range(0, 500).select(F.format_string("k%05d", (F.col("id") * 7919) % 500).alias("k"))
    base = base.unionByName(spark.createDataFrame([(None,)], "k string"))
    ranged, rows = dense_ids_counted(base.repartition(parts), ["k"])
    small = assign_small_dense_ids(base, ["k"])
    assert rows == 501
    assert sorted(map(tuple, ranged.collect()), key=str) == sorted(map(tuple, small.collect()), key=str)
    assert ranged.where("k IS NULL").first()["id"] == 0
    shifted, _ = dense_ids_counted(base, ["k"], start=10)
    assert shifted.agg(F.min("id"), F.max("id")).first() == (10, 510)


def test_extend_dense_ids_keeps_old_ids(spark):
    old = spark.createDataFrame([(0, "b"), (1, "d"), (7, None)], "id long, k string")
    new = spark.createDataFrame([("a",), ("b",), (None,), ("e",), ("c",)], "k string")
    merged = {r["k"]: r["id"] for r in extend_dense_ids(old, new, ["k"]).collect()}
    assert merged == {"b": 0, "d": 1, None: 7, "a": 8, "c": 9, "e": 10}
    again = extend_dense_ids(extend_dense_ids(old, new, ["k"]), new, ["k"]).collect()
    assert len(again) == 6


def test_conform_schema_rejects_missing_and_orders(spark):
    df = spark.createDataFrame([("Metropolitan", 1)], "source string, id int")
    out = conform_schema(df, TABLE_SCHEMAS["d_source"])
    assert out.columns == ["id", "source"] and out.schema["id"].dataType.simpleString() == "bigint"
    with pytest.raises(SchemaMismatch):
        conform_schema(df.drop("source"), TABLE_SCHEMAS["d_source"])


def test_unpivot_keeps_nulls_and_union_distinct(spark):
    wide = spark.createDataFrame([("m1", 1.0, None, 3.0)], "m string, a double, b double, c double")
    long = [tuple(r) for r in unpivot_positional(wide, ["m"], ["a", "b", "c"]).collect()]
    assert long == [("m1", 0, 1.0), ("m1", 1, None), ("m1", 2, 3.0)]
    a = spark.createDataFrame([("2019-01",), ("2019-02",)], "Month string")
    b = spark.createDataFrame([("2019-02",), (None,)], "`Month (text)` string")
    vals = sorted(r[0] or "" for r in union_distinct([(a, "Month"), (b, "Month (text)")]).collect())
    assert vals == ["", "2019-01", "2019-02"]
    renamed = project_rename(b, {"Month (text)": "month"})
    assert renamed.columns == ["month"]
