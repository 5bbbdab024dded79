"""Previews of the stored tables."""

from __future__ import annotations

from starmart.plans import loads
from starmart.plans import schemas as S
from support import data_dir


def test_previews_show_the_first_rows_of_every_table(spark):
    rows = loads.preview_all_tables(spark, data_dir("sf0.001")).collect()
    cells = {(r["tableName"], r["pos"], r["columnName"]): r["value"] for r in rows}
    assert len(cells) == len(rows)
    assert {t for t, _, _ in cells} == set(S.LOAD_ORDER) - {S.F_CRIME_DETAIL}
    assert [cells[S.D_LOCATION, pos, "id"] for pos in range(5)] == list("01234")
    assert {cells[S.F_AIR_QUALITY, pos, "normExceeded"] for pos in range(5)} <= {"true", "false"}
