"""Loader behaviour: unknown tables and missing dimensions fail clearly; reloads replace."""

from __future__ import annotations

import pytest

from starmart.plans import loads
from starmart.plans import schemas as S
from starmart.plans.loads import Loader
from starmart.plans.model import StarModel
from starmart.sources.catalog import MissingTable, Warehouse
from support import data_dir


def test_unknown_table_is_rejected(spark):
    loader = Loader(StarModel.from_dir(spark, data_dir("sf0.001")), Warehouse.fresh(spark, "unknown"))
    with pytest.raises(ValueError, match="unknown table"):
        loader.load("f_crimes")


def test_fact_with_empty_dimension_fails_naming_it(spark):
    wh = Warehouse.fresh(spark, "empty")
    loader = Loader(StarModel.from_dir(spark, data_dir("sf0.001")), wh)
    for dim in S.FACT_DEPENDENCIES[S.F_CRIME]:
        if dim != S.D_CRIME_TYPE:
            loader.load(dim)
    wh.create_table(S.D_CRIME_TYPE, S.TABLE_SCHEMAS[S.D_CRIME_TYPE])
    with pytest.raises(MissingTable, match="d_crime_type"):
        Loader(StarModel.from_dir(spark, data_dir("sf0.001")), wh).load(S.F_CRIME)


def test_reloading_a_table_replaces_it(spark):
    wh = Warehouse.fresh(spark, "reload")
    loader = Loader(StarModel.from_dir(spark, data_dir("sf0.001")), wh)
    first = loader.load(S.D_CRIME_TYPE).count()
    second = Loader(StarModel.from_dir(spark, data_dir("sf0.001")), wh).load(S.D_CRIME_TYPE).count()
    assert first == second > 0


def test_stored_tables_are_found_by_a_new_catalog(spark):
    d = data_dir("sf0.001")
    first = Warehouse.fresh(spark, "persist")
    Loader(StarModel.from_dir(spark, d), first).load_all()
    expected = first.read(S.F_CRIME).count()
    # Another database name over the same root stands for a later session with an empty catalog.
    later = Warehouse(spark, first.root, first.database + "_later")
    fact = Loader(StarModel.from_dir(spark, d), later).load(S.F_CRIME)
    assert fact.count() == expected > 0
    assert not later.exists("no_such_table")


def test_merging_a_dimension_keeps_ids_and_adds_new_members(spark):
    from pyspark.sql import functions as F

    d = data_dir("sf0.001")
    full = StarModel.from_dir(spark, d)
    # Only some categories at first: the first load sees records of two categories.
    first_types = [r[0] for r in full.records.select("crimeType").distinct().orderBy("crimeType").limit(2).collect()]
    partial = full.restricted(full.raw_records.where(F.col("crime_type").isin(first_types)), full.raw_lines)
    wh = Warehouse.fresh(spark, "merge_dim")
    before = {r["crimeType"]: r["id"] for r in Loader(partial, wh).load(S.D_CRIME_TYPE).collect()}
    after = {r["crimeType"]: r["id"] for r in
             Loader(StarModel.from_dir(spark, d), wh).merge_dimension(S.D_CRIME_TYPE).collect()}
    assert all(after[k] == v for k, v in before.items())
    assert set(after) == {r[0] for r in full.records.select("crimeType").distinct().collect()}
    assert sorted(after.values()) == list(range(len(after)))
    with pytest.raises(ValueError):
        Loader(full, wh).merge_dimension(S.F_CRIME)


def test_legacy_counts_are_added_up_before_text_is_attached(spark, monkeypatch):
    given, labelled = [], loads.labelled_crime_fact
    monkeypatch.setattr(loads, "labelled_crime_fact", lambda wh, *fact: given.append((wh, *fact)) or labelled(wh, *fact))
    found = loads.load_legacy_warehouse(spark, data_dir("sf0.001"))
    (wh, fact), = given
    stored = wh.read(S.F_CRIME)
    assert stored.count() == stored.drop("count").distinct().count()
    assert found.count() == found.drop("count").distinct().count() == fact.count() < stored.count()
