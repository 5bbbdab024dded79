"""Loading CSV and text files as they are delivered."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException

from starmart.operators.relational import SchemaMismatch
from starmart.plans.model import StarModel
from starmart.plans.loads import main
from starmart.session import path_exists
from starmart.sources.catalog import MissingTable, Warehouse
from starmart.sources.delivery import Layout, read_delivery
from starmart.sources.feeds import POLLUTANTS
from starmart.sources.files import CSV_FORMAT, scan_csv

# Made-up values that a CSV file must carry unchanged.
ODD_TEXTS = [None, "", " outer spaces ", 'a "quoted", word', "two\nlines", "car\r\nriage", "\\", '\\"', '"', ",", "NULL"]


def write(folder, name, text):
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as out:
        out.write(text)


@pytest.fixture
def delivery(tmp_path):
    folder = str(tmp_path)
    for small in ("", "1000"):
        write(folder, f"records-0{small}.csv", "Month,Crime ID,Location,LSOA name,LSOA code,Crime type,Context\n"
              "2019-01,a,Mill Lane,Area 1,E1,Drugs,\n" + ("2019-02,b,Mill Lane,Area 1,E1,Drugs,\n" if not small else ""))
        write(folder, f"records-1{small}.csv", 'Crime ID,Month,Location,LSOA code,LSOA name,Crime type\nc,2019-01,"Park, Row",E2,,Drugs\n')
        write(folder, f"outcomes-0{small}.txt", "first: x, y\r\n\nsecond\n")
        write(folder, f"outcomes-1{small}.txt", "")
        write(folder, f"air_readings{small}.csv",
              "month,station,nitric_oxide,ozone,pm10,nitrogen_dioxide,pm25\n2019-01,S,1.5,NaN,,4,5\n")
        write(folder, f"pollutant_norms{small}.csv", "norm,pollution_type\n50,pm25\n")
        write(folder, f"police_forces{small}.csv", "id,source\n0,North\n1,South\n")
    return folder


def test_files_are_read_by_their_headers(spark, delivery):
    records, lines, air, norms, forces = read_delivery(spark, delivery)
    found = records.select("source_id", "crime_id", "month", "location", "lsoa_code", "lsoa_name", "crime_type")
    assert sorted(map(tuple, found.collect())) == [
        (0, "a", "2019-01", "Mill Lane", "E1", "Area 1", "Drugs"), (0, "b", "2019-02", "Mill Lane", "E1", "Area 1", "Drugs"),
        (1, "c", "2019-01", "Park, Row", "E2", None, "Drugs")]
    assert sorted(map(tuple, lines.select("source_id", "line").collect())) == [(0, "first: x, y"), (0, "second")]
    assert norms.select("pollution_type", "norm").collect() == [("pm25", 50)]
    assert forces.count() == 2 and air.first()["nitrogen_dioxide"] == 4.0 and air.first()["pm10"] is None
    # The tracked pollutants are taken by position from the header of the file itself.
    assert StarModel.from_files(spark, delivery).tracked_pollutants == ["ozone", "nitrogen_dioxide", "pm25"]
    assert read_delivery(spark, delivery, small=True)[0].count() == 2


def test_missing_files_and_columns_fail(spark, delivery):
    with pytest.raises(AnalysisException, match="records-7"):
        read_delivery(spark, delivery, [7])
    write(delivery, "records-1.csv", "Crime ID,Month,Location,LSOA code,LSOA name\nc,2019-01,Park Row,E2,Area 2\n")
    with pytest.raises(SchemaMismatch, match="Crime type"):
        read_delivery(spark, delivery)


def test_csv_keeps_any_text(spark, tmp_path):
    rows = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "id long, text string")
    rows.repartition(3).write.csv(f"{tmp_path}/texts", **CSV_FORMAT)
    found = scan_csv(spark, f"{tmp_path}/texts", {"text": "string", "id": "long"})
    assert {r["id"]: r["text"] for r in found.collect()} == dict(enumerate(ODD_TEXTS))


def test_files_and_columns_by_other_names(spark, delivery):
    """Made-up names, some with characters that mean something to Spark."""
    write(delivery, "City 1.csv", "Where,Month,Ref (id),LSOA code,LSOA name,Crime type\nMill Lane,2019-01,a,E1,Area 1,Drugs\n")
    write(delivery, "Air.csv", "Ozone (ug/m3),PM2.5,station,Month (text),n,o,d,q,s\n8,1,S,2019-01,2,3,4,5,6\n")
    write(delivery, "Norms.csv", "pollutionType,norm\nOzone (ug/m3),5\n")
    write(delivery, "layout.json", """{"files": {"records-0.csv": "City 1.csv", "air_readings.csv": "Air.csv",
        "pollutant_norms.csv": "Norms.csv"}, "line_breaks": false, "columns": {
        "crime_records": {"Crime ID": "Ref (id)", "Location": "Where"}, "pollutant_norms": {"pollution_type": "pollutionType"},
        "air_readings": {"month": "Month (text)", "ozone": "Ozone (ug/m3)", "pm25": "PM2.5", "nitric_oxide": "n",
        "nitrogen_dioxide": "d", "oxides_of_nitrogen": "o", "pm10": "q", "sulphur_dioxide": "s"}}}""")
    layout = Layout.read(spark, f"{delivery}/layout.json")
    model = StarModel.from_files(spark, delivery, [0], layout=layout)
    assert model.raw_records.select("crime_id", "location").collect() == [("a", "Mill Lane")]
    assert model.tracked_pollutants == ["nitrogen_dioxide", "ozone", "pm10"] and model.raw_air.first()["ozone"] == 8
    assert model.d_air_pollution_type.collect() == [(1, "Ozone (ug/m3)", 5)]
    with pytest.raises(SchemaMismatch, match="No such heading"):
        read_delivery(spark, delivery, layout=Layout(columns={"crime_records": {"Month": "No such heading"}}))
    with pytest.raises(AnalysisException, match="Gone.csv"):
        read_delivery(spark, delivery, layout=Layout({"air_readings.csv": "Gone.csv"}))


def test_samples_share_the_full_norms_and_forces(spark, delivery):
    for name in ("pollutant_norms1000.csv", "police_forces1000.csv"):
        write(delivery, name, "nothing\n")
    assert [df.count() for df in read_delivery(spark, delivery, small=True)] == [2, 2, 1, 1, 2]


def test_command_line_loads_a_legacy_warehouse(spark, delivery, tmp_path, capsys):
    write(delivery, "air_readings.csv", ",".join(["month", "station", *POLLUTANTS]) + "\n2019-01,S,1,2,3,4,5,6,7\n")
    write(delivery, "pollutant_norms.csv", "norm,pollution_type\n50,pm10\n")
    main(["all", delivery, f"{tmp_path}/warehouse", "--files", "--legacy", "--database", "legacy_by_command"])
    assert "f_crime: 0 rows" in capsys.readouterr().out
    assert Warehouse(spark, f"{tmp_path}/warehouse", "legacy_by_command").row_count("d_location") == 2


def test_only_scratch_warehouses_lose_their_rows(spark, tmp_path):
    kept, scratch = Warehouse(spark, f"{tmp_path}/kept", "kept_rows"), Warehouse.fresh(spark, "removed")
    for warehouse in (kept, scratch):
        warehouse.write(spark.range(3), "numbers")
        warehouse.remove()
        assert not spark.catalog.databaseExists(warehouse.database)
    assert spark.read.parquet(kept.location("numbers")).count() == 3
    assert not path_exists(spark, scratch.root)


def test_readers_keep_old_tables_until_all_are_new(spark):
    warehouse = Warehouse.fresh(spark, "replaced")
    rows = lambda n: spark.range(n)

    def replace(sizes):
        with warehouse.replacement(["one", "two"]) as new:
            for name, n in sizes.items():
                new.write(rows(n), name)
                assert not warehouse.exists(name) or warehouse.row_count(name) == before[name]
            running.append(warehouse.read("one") if warehouse.exists("one") else rows(1))

    before, running = {}, []
    with pytest.raises(MissingTable, match="two"):
        replace({"one": 1})
    assert not warehouse.exists("one")
    for n in (3, 5, 4):
        replace({"one": n, "two": n + 1})
        before = {"one": n, "two": n + 1}
        assert {name: warehouse.row_count(name) for name in before} == before
        # A query that was planned before still finds the old rows.
        assert running[-1].count() in (1, 3, 5)
    with pytest.raises(MissingTable):
        replace({"one": 9})
    assert {name: warehouse.row_count(name) for name in before} == before
