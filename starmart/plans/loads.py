"""Table loads and warehouse entry points.

A :class:`Loader` writes the nine tables of the warehouse.  Dimensions are built from the
staged feeds; facts read the dimensions back from the warehouse, so their ids are the
stored ones, and fail clearly when a dimension is missing or empty.  Every load replaces
the table's contents (a rerun never duplicates rows); :meth:`Warehouse.append` remains for
callers that want to append.

Staged feeds are written once per run below the warehouse root and read back, which cuts
their lineage: a lost executor recomputes from the staged files, not from the raw feeds.
"""

from __future__ import annotations

import argparse
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions import split_field, trim_spaces
from starmart.operators.keys import assign_dense_ids, new_members
from starmart.operators.relational import preview, union_feeds
from starmart.plans import schemas as S
from starmart.plans.model import FACT_KEYS, STAR_MODEL_SQL, StarModel, labelled_crime_fact
from starmart.plans.staging import (
    outcome_quarantine_frame,
    parse_outcomes_frame,
    records_quarantine_frame,
    stage_air_frame,
    stage_records_frame,
)
from starmart.sources.catalog import MissingTable, Warehouse
from starmart.sources.delivery import Layout
from starmart.sources.feeds import (
    AIR_READINGS,
    CRIME_RECORDS,
    OUTCOME_LINES,
    POLICE_FORCES,
    POLLUTANT_NORMS,
    read_raw,
    require_columns,
)

# Natural keys of the dimensions that can be merged in place.
MERGE_KEYS = {
    S.D_TIME: ["year", "month"],
    S.D_LOCATION: ["lsoaCode", "lsoaName", "locationType"],
    S.D_CRIME_TYPE: ["crimeType"],
    S.D_CRIME_OUTCOME_TYPE: ["outcome"],
}

#: The feeds that each table is built from, besides the tables that it depends on.
TABLE_FEEDS = {
    S.D_TIME: (CRIME_RECORDS, AIR_READINGS),
    S.D_LOCATION: (CRIME_RECORDS,),
    S.D_CRIME_TYPE: (CRIME_RECORDS,),
    S.D_AIR_POLLUTION_TYPE: (AIR_READINGS, POLLUTANT_NORMS),
    S.D_CRIME_OUTCOME_TYPE: (OUTCOME_LINES,),
    S.D_SOURCE: (POLICE_FORCES,),
    S.F_AIR_QUALITY: (AIR_READINGS,),
    S.F_CRIME: (CRIME_RECORDS, OUTCOME_LINES),
    S.F_CRIME_DETAIL: (CRIME_RECORDS, OUTCOME_LINES),
}

STAGED_RECORDS = "stg_crime_records"
STAGED_OUTCOMES = "stg_outcomes"
STAGED_AIR = "stg_air_readings"
RECORDS_QUARANTINE = "quarantine_crime_records"
OUTCOMES_QUARANTINE = "quarantine_outcome_lines"

# A substring length beyond that of any text.
MAX_LABEL = 2**31 - 1


class Loader:
    """Loads warehouse tables from a model's feeds into a :class:`Warehouse`."""

    def __init__(self, model: StarModel, warehouse: Warehouse):
        self.model = model
        self.warehouse = warehouse
        # Row counts of tables this loader wrote, when known without another job.
        self.written_rows: dict[str, int] = {}
        self.feeds_checked: set[str] = set()

    # -------------------------------------------------------------- staging
    def stage_feeds(self) -> None:
        """Write the staged feeds and their quarantines once, then read them back."""
        m, wh = self.model, self.warehouse
        m.__dict__["records"] = wh.write(stage_records_frame(m.raw_records), STAGED_RECORDS)
        m.__dict__["outcomes"] = wh.write(parse_outcomes_frame(m.raw_lines), STAGED_OUTCOMES)
        m.__dict__["air"] = wh.write(stage_air_frame(m.raw_air), STAGED_AIR)
        wh.write(records_quarantine_frame(m.raw_records), RECORDS_QUARANTINE)
        wh.write(outcome_quarantine_frame(m.raw_lines), OUTCOMES_QUARANTINE)

    # -------------------------------------------------------------- dimensions
    def use_stored_dimensions(self, names: Iterable[str]) -> None:
        """Make the model resolve ids through the stored dimensions."""
        for name in names:
            if not self.warehouse.attach(name):
                raise MissingTable(f"dimension {name} is not loaded")
            df = self.warehouse.read(name)
            rows = self.written_rows.get(name)
            if rows is None:
                rows = df.count()
            if rows == 0:
                raise MissingTable(f"dimension {name} is empty; load it first")
            self.model.__dict__[name] = df
            self.model.dim_rows[name] = rows

    def build(self, table: str) -> DataFrame:
        m = self.model
        if table in S.FACT_DEPENDENCIES:
            self.use_stored_dimensions(S.FACT_DEPENDENCIES[table])
        if table == S.F_CRIME_DETAIL:
            return m.f_crime_detail
        if table == S.F_CRIME:
            return m.f_crime
        if table == S.F_AIR_QUALITY:
            return m.f_air_quality
        if table in S.DIMENSIONS:
            return m.dimension(table)
        raise ValueError(f"unknown table {table!r}; expected one of {', '.join(S.LOAD_ORDER)}")

    def check_feeds(self, table: str) -> None:
        """Fail if a stored feed lacks a column that a table needs (each feed once for a loader)."""
        if self.model.air_source:
            data_dir, _ = self.model.air_source
            for name in TABLE_FEEDS[table]:
                if name not in self.feeds_checked:
                    require_columns(read_raw(self.model.spark, data_dir, name, declared=False), name)
                    self.feeds_checked.add(name)

    def load(self, table: str, mode: str = "overwrite") -> DataFrame:
        """Build one table and write it (replacing its rows by default)."""
        if table not in S.TABLE_SCHEMAS:
            raise ValueError(f"unknown table {table!r}; expected one of {', '.join(S.LOAD_ORDER)}")
        self.check_feeds(table)
        df = self.build(table)
        stored = self.warehouse.write(df, table, mode=mode, schema=S.TABLE_SCHEMAS[table])
        known = self.model.dim_rows.get(table)
        if mode == "overwrite" and known is not None:
            self.written_rows[table] = known
        else:
            self.written_rows.pop(table, None)
        return stored

    def load_dimensions(self, tables: Iterable[str]) -> None:
        """Load several dimensions at the same time, as none of them needs another."""
        with ThreadPoolExecutor(len(S.DIMENSIONS)) as pool:
            list(pool.map(self.load, tables))

    def merge_dimension(self, table: str) -> DataFrame:
        """Add this run's new members to a stored dimension, keeping every existing id.

        New members (a NULL-safe anti-join on the natural key) are numbered from the largest
        stored id plus one and appended; members are never removed, so facts loaded earlier
        stay valid.  A dimension not stored yet is loaded in full.
        """
        if table not in MERGE_KEYS:
            raise ValueError(f"{table} cannot be merged; expected one of {', '.join(MERGE_KEYS)}")
        if not self.warehouse.attach(table):
            return self.load(table)
        m = self.model
        candidates = {
            S.D_TIME: lambda: m.month_members,
            S.D_LOCATION: lambda: m.records,
            S.D_CRIME_TYPE: lambda: m.records,
            S.D_CRIME_OUTCOME_TYPE: lambda: m.outcomes,
        }[table]()
        keys = MERGE_KEYS[table]
        added = new_members(self.warehouse.read(table), candidates.select(*keys), keys, small=(table == S.D_TIME))
        self.written_rows.pop(table, None)
        return self.warehouse.append(added, table)

    def load_all(self, recreate: bool = False, stage: bool = True) -> DataFrame:
        """Rebuild every table: dimensions first, then facts; one row count per table."""
        wh = self.warehouse
        if recreate:
            wh.drop_tables(S.LOAD_ORDER)
        wh.create_tables(S.TABLE_SCHEMAS, S.LOAD_ORDER)
        if stage:
            self.stage_feeds()
        self.load_dimensions(S.DIMENSIONS)
        counts = []
        for table in S.LOAD_ORDER:
            stored = wh.read(table) if table in S.DIMENSIONS else self.load(table)
            known = self.written_rows.get(table)
            counts.append((table, known if known is not None else stored.count()))
        return wh.spark.createDataFrame(counts, "tableName string, rows bigint")


def _fresh(spark: SparkSession, data_dir: str, label: str) -> Loader:
    return Loader(StarModel.from_dir(spark, data_dir), Warehouse.fresh(spark, label))


def _load_with_dependencies(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    loader = _fresh(spark, data_dir, table)
    loader.load_dimensions(S.FACT_DEPENDENCIES.get(table, ()))
    return loader.load(table)


# ---------------------------------------------------------------------- queries


def load_dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month dimension from months of the crime records and air readings, dense ids."""
    return _load_with_dependencies(spark, data_dir, S.D_TIME)


def load_dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location dimension: distinct area code, area name and place text of the records."""
    return _load_with_dependencies(spark, data_dir, S.D_LOCATION)


def load_dim_crime_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crime category dimension."""
    return _load_with_dependencies(spark, data_dir, S.D_CRIME_TYPE)


def load_dim_outcome_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome label dimension from every non-empty outcome line, matched or not."""
    return _load_with_dependencies(spark, data_dir, S.D_CRIME_OUTCOME_TYPE)


def load_dim_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Police feed dimension copied from the seed table, checked against its schema."""
    return _load_with_dependencies(spark, data_dir, S.D_SOURCE)


def load_dim_pollution_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracked pollutants (three air feed columns by position) with their norms."""
    return _load_with_dependencies(spark, data_dir, S.D_AIR_POLLUTION_TYPE)


def load_fact_air_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly norm-exceedance flags per tracked pollutant."""
    return _load_with_dependencies(spark, data_dir, S.F_AIR_QUALITY)


def load_fact_crime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate crime fact: matched outcome-record pairs per five dimension ids."""
    return _load_with_dependencies(spark, data_dir, S.F_CRIME)


def load_fact_crime_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detail crime fact: one row per matched outcome-record pair with five ids."""
    return _load_with_dependencies(spark, data_dir, S.F_CRIME_DETAIL)


def load_fact_crime_area_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crime fact matching locations on area code and name only (one row per place)."""
    return StarModel.from_dir(spark, data_dir).f_crime_area_match


def load_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the whole warehouse (dropping and recreating tables) and report row counts."""
    return _fresh(spark, data_dir, "all").load_all(recreate=True)


def load_one_table(spark: SparkSession, data_dir: str, table: str = S.F_CRIME) -> DataFrame:
    """Load one named table into a warehouse whose needed dimensions are already loaded."""
    loader = _fresh(spark, data_dir, "one")
    loader.load_dimensions(S.FACT_DEPENDENCIES.get(table, ()))
    stored = loader.load(table)
    return spark.createDataFrame([(table, stored.count())], "tableName string, rows bigint")


def time_dimension_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoke totals over the month dimension: members and sums of month and year."""
    d_time = StarModel.from_dir(spark, data_dir).d_time
    return d_time.agg(
        F.count(F.lit(1)).alias("members"),
        F.sum("month").cast("long").alias("monthSum"),
        F.sum("year").cast("long").alias("yearSum"),
    )


def preview_location_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first rows of the location dimension in id order (a top-n, not a full sort)."""
    return preview(StarModel.from_dir(spark, data_dir).d_location, n, order_by=["id"])


def legacy_outcome_members(lines: DataFrame) -> DataFrame:
    """Outcome dimension built the legacy way: raw text between the first two colons is
    deduplicated before trimming, so spacing variants become separate members."""
    raw = lines.where(F.length("line") > 0).select(split_field("line", ":", 1).alias("raw")).distinct()
    return assign_dense_ids(raw, ["raw"]).select("id", trim_spaces("raw").alias("outcome"))


def load_dim_outcome_type_reference_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outcome dimension with legacy members."""
    return legacy_outcome_members(read_raw(spark, data_dir, OUTCOME_LINES))


#: The tables of a legacy warehouse, in load order.
LEGACY_TABLES = tuple(t for t in S.LOAD_ORDER if t != S.F_CRIME_DETAIL)


def load_legacy_tables(model: StarModel, warehouse: Warehouse) -> None:
    """Store the tables as legacy reports expect them, replacing earlier contents.

    Outcome members are raw labels.  A line's label is its text between the first two colons
    without the first character; it counts for every member that equals it.  A record counts for
    every place in its area."""
    label = F.substring(split_field("line", ":", 1), 2, MAX_LABEL)
    legacy = model.restricted(model.raw_records, model.raw_lines)
    legacy.__dict__["outcomes"] = parse_outcomes_frame(model.raw_lines, keep_line=True).withColumn("outcome", label)
    legacy.__dict__[S.D_CRIME_OUTCOME_TYPE] = legacy_outcome_members(model.raw_lines)
    loader = Loader(legacy, warehouse)
    for table in LEGACY_TABLES:
        if table == S.F_CRIME:
            loader.use_stored_dimensions(S.FACT_DEPENDENCIES[table])
            # Counts are summed by area before they go to its places, so no ids come twice.
            warehouse.write(legacy.f_crime_area_match, table, schema=S.TABLE_SCHEMAS[table])
        else:
            loader.load(table)


def load_legacy_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a legacy warehouse and return its crime counts by natural keys."""
    wh = Warehouse.fresh(spark, "legacy")
    load_legacy_tables(StarModel.from_dir(spark, data_dir), wh)
    # Only outcome members can share their text.  Such ids are added up before any text is attached.
    outcomes = wh.read(S.D_CRIME_OUTCOME_TYPE)
    first = outcomes.join(outcomes.groupBy("outcome").agg(F.min("id").alias("first")), "outcome")
    fact = wh.read(S.F_CRIME).join(first.select(F.col("id").alias("outcomeId"), "first"), "outcomeId")
    fact = fact.withColumn("outcomeId", F.col("first")).groupBy(*FACT_KEYS).agg(F.sum("count").cast("long").alias("count"))
    return labelled_crime_fact(wh, fact)


#: The order in which a preview shows each table's rows.
PREVIEW_ORDER = {t: ["id"] for t in S.DIMENSIONS} | {
    S.F_AIR_QUALITY: ["timeId", "typeId"],
    S.F_CRIME: ["timeId", "locationId", "crimeTypeId", "sourceId", "outcomeId"],
}


def preview_all_tables(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Load the warehouse and show the first rows of each table, one row for each value."""
    loader = _fresh(spark, data_dir, "preview")
    loader.load_all()
    shown = []
    for table, order in PREVIEW_ORDER.items():
        first = preview(loader.warehouse.read(table), n, order_by=order)
        cells = F.array(*[F.struct(F.lit(c).alias("columnName"), F.col(c).cast("string").alias("value"))
                          for c in first.columns])
        pos = (F.row_number().over(Window.orderBy(*order)) - 1).cast("int").alias("pos")
        shown.append(first.select(F.lit(table).alias("tableName"), pos, cells.alias("cells")).select(
            "tableName", "pos", F.inline("cells")))
    return union_feeds(shown)


# ---------------------------------------------------------------------- command line


def main(argv: list[str] | None = None) -> None:
    """Load one table, or all of them, from a folder of raw feeds into a warehouse."""
    parser = argparse.ArgumentParser(description="Load starmart warehouse tables")
    parser.add_argument("table", help="table name, or 'all'")
    parser.add_argument("input", help="folder holding the raw feeds")
    parser.add_argument("warehouse", help="warehouse root folder (shared storage)")
    parser.add_argument("--database", default="starmart")
    parser.add_argument("--recreate", action="store_true", help="drop and recreate all tables first")
    parser.add_argument("--files", action="store_true", help="the input is a delivery of CSV and text files")
    parser.add_argument("--small", action="store_true", help="with --files: load the small sample files")
    parser.add_argument("--layout", help="with --files: a JSON file that lists the delivery's own file and column names")
    parser.add_argument("--legacy", action="store_true",
                        help="with 'all': store the tables as legacy reports expect them")
    parser.add_argument("--keep-ids", action="store_true",
                        help="for a dimension: add new members only, keeping stored ids")
    args = parser.parse_args(argv)
    if args.legacy and args.table != "all":
        parser.error("--legacy loads all tables")
    spark = SparkSession.builder.appName(f"starmart-load-{args.table}").getOrCreate()
    if args.files:
        layout = Layout.read(spark, args.layout) if args.layout else Layout()
        model = StarModel.from_files(spark, args.input, small=args.small, layout=layout)
    else:
        model = StarModel.from_dir(spark, args.input)
    warehouse = Warehouse(spark, args.warehouse, args.database)
    loader = Loader(model, warehouse)
    if args.legacy:
        if args.recreate:
            warehouse.drop_tables(S.LOAD_ORDER)
        load_legacy_tables(model, warehouse)
        print(f"{S.F_CRIME}: {warehouse.row_count(S.F_CRIME)} rows")
    elif args.table == "all":
        loader.load_all(recreate=args.recreate).show(truncate=False)
    else:
        stored = loader.merge_dimension(args.table) if args.keep_ids else loader.load(args.table)
        print(f"{args.table}: {stored.count()} rows")


if __name__ == "__main__":
    main()


# ---------------------------------------------------------------------- reference SQL

LOAD_DIM_TIME_SQL = "WITH " + STAR_MODEL_SQL + "\nSELECT id, month, year FROM d_time"
LOAD_DIM_LOCATION_SQL = "WITH " + STAR_MODEL_SQL + "\nSELECT id, lsoaCode, lsoaName, locationType FROM d_location"
LOAD_DIM_CRIME_TYPE_SQL = "WITH " + STAR_MODEL_SQL + "\nSELECT id, crimeType FROM d_crime_type"
LOAD_DIM_OUTCOME_TYPE_SQL = "WITH " + STAR_MODEL_SQL + "\nSELECT id, outcome FROM d_crime_outcome_type"
LOAD_DIM_SOURCE_SQL = "WITH " + STAR_MODEL_SQL + "\nSELECT id, source FROM d_source"
LOAD_DIM_POLLUTION_TYPE_SQL = "WITH " + STAR_MODEL_SQL + "\nSELECT id, pollutionType, norm FROM d_air_pollution_type"
LOAD_FACT_AIR_QUALITY_SQL = "WITH " + STAR_MODEL_SQL + "\nSELECT timeId, typeId, normExceeded FROM f_air_quality"
LOAD_FACT_CRIME_SQL = "WITH " + STAR_MODEL_SQL + \
    "\nSELECT count, timeId, locationId, crimeTypeId, sourceId, outcomeId FROM f_crime"
LOAD_FACT_CRIME_DETAIL_SQL = "WITH " + STAR_MODEL_SQL + \
    "\nSELECT crimeId, timeId, locationId, crimeTypeId, sourceId, outcomeId FROM f_crime_detail"
LOAD_FACT_CRIME_AREA_MATCH_SQL = "WITH " + STAR_MODEL_SQL + """
SELECT CAST(count(*) AS BIGINT) AS count, t.id AS timeId, l.id AS locationId, ct.id AS crimeTypeId,
       r.sourceId, ot.id AS outcomeId
FROM outcomes o
JOIN records r ON r.crimeId = o.crimeId
JOIN d_time t ON t.year = o.year AND t.month = o.month
JOIN d_location l ON l.lsoaCode = r.lsoaCode AND l.lsoaName = r.lsoaName
JOIN d_crime_type ct ON ct.crimeType = r.crimeType
JOIN d_crime_outcome_type ot ON ot.outcome = o.outcome
GROUP BY t.id, l.id, ct.id, r.sourceId, ot.id"""
TIME_DIMENSION_TOTALS_SQL = "WITH " + STAR_MODEL_SQL + """
SELECT CAST(count(*) AS BIGINT) AS members, CAST(sum(month) AS BIGINT) AS monthSum,
       CAST(sum(year) AS BIGINT) AS yearSum FROM d_time"""
PREVIEW_LOCATION_ROWS_SQL = "WITH " + STAR_MODEL_SQL + """
SELECT id, lsoaCode, lsoaName, locationType FROM d_location ORDER BY id LIMIT 5"""
LOAD_ALL_TABLES_SQL = "WITH " + STAR_MODEL_SQL + """
SELECT 'd_time' AS tableName, CAST(count(*) AS BIGINT) AS rows FROM d_time
UNION ALL SELECT 'd_location', count(*) FROM d_location
UNION ALL SELECT 'd_crime_type', count(*) FROM d_crime_type
UNION ALL SELECT 'd_air_pollution_type', count(*) FROM d_air_pollution_type
UNION ALL SELECT 'd_crime_outcome_type', count(*) FROM d_crime_outcome_type
UNION ALL SELECT 'd_source', count(*) FROM d_source
UNION ALL SELECT 'f_air_quality', count(*) FROM f_air_quality
UNION ALL SELECT 'f_crime', count(*) FROM f_crime
UNION ALL SELECT 'f_crime_detail', count(*) FROM f_crime_detail"""
LOAD_LEGACY_WAREHOUSE_SQL = "WITH " + STAR_MODEL_SQL + """,
members AS (
  SELECT trim(raw, ' ') AS outcome FROM (
    SELECT DISTINCT CASE WHEN strpos(line, ':') > 0 THEN split_part(line, ':', 2) END AS raw FROM outcomes)
),
labelled AS (
  SELECT crimeId, year, month, substr(split_part(line, ':', 2), 2) AS label FROM outcomes WHERE strpos(line, ':') > 0
)
SELECT o.year, o.month, l.lsoaCode, l.lsoaName, l.locationType, r.crimeType, r.sourceId, m.outcome,
       CAST(count(*) AS BIGINT) AS count
FROM labelled o JOIN records r ON r.crimeId = o.crimeId
JOIN d_time t ON t.year = o.year AND t.month = o.month
JOIN d_location l ON l.lsoaCode = r.lsoaCode AND l.lsoaName = r.lsoaName
JOIN members m ON m.outcome = o.label
WHERE r.crimeType IS NOT NULL
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8"""
LOAD_ONE_TABLE_SQL = "WITH " + STAR_MODEL_SQL + """
SELECT 'f_crime' AS tableName, CAST(count(*) AS BIGINT) AS rows FROM f_crime"""

RELOAD_CUTOFF = "2018-01-01 00:00:00"


def reload_dimension_keep_ids(spark: SparkSession, data_dir: str, cutoff: str = RELOAD_CUTOFF) -> DataFrame:
    """Load the location dimension from records published before ``cutoff``, then reload it
    from all records: old members keep their ids, new ones are numbered after the largest."""
    from starmart.session import utc_instant

    model = StarModel.from_dir(spark, data_dir)
    early = model.restricted(model.raw_records.where(F.col("published_at") < utc_instant(cutoff)), model.raw_lines)
    wh = Warehouse.fresh(spark, "reload")
    Loader(early, wh).load(S.D_LOCATION)
    Loader(model, wh).merge_dimension(S.D_LOCATION)
    # Merging the same data again adds nothing.
    return Loader(StarModel.from_dir(spark, data_dir), wh).merge_dimension(S.D_LOCATION)


RELOAD_DIMENSION_KEEP_IDS_SQL = "WITH " + STAR_MODEL_SQL.replace(
    "d_location AS (", "d_location_all AS (", 1) + """,
early AS (
  SELECT CAST(row_number() OVER (ORDER BY lsoaCode NULLS FIRST, lsoaName NULLS FIRST, locationType NULLS FIRST) - 1
         AS BIGINT) AS id, lsoaCode, lsoaName, locationType
  FROM (SELECT DISTINCT lsoa_code AS lsoaCode, lsoa_name AS lsoaName, location AS locationType FROM crime_records
        WHERE published_at < TIMESTAMPTZ '2018-01-01 00:00:00+00')
),
late AS (
  SELECT lsoaCode, lsoaName, locationType FROM d_location_all a
  WHERE NOT EXISTS (SELECT 1 FROM early e WHERE e.lsoaCode IS NOT DISTINCT FROM a.lsoaCode
    AND e.lsoaName IS NOT DISTINCT FROM a.lsoaName AND e.locationType IS NOT DISTINCT FROM a.locationType)
)
SELECT id, lsoaCode, lsoaName, locationType FROM early
UNION ALL
SELECT CAST((SELECT coalesce(max(id), -1) FROM early) + row_number() OVER (
         ORDER BY lsoaCode NULLS FIRST, lsoaName NULLS FIRST, locationType NULLS FIRST) AS BIGINT),
       lsoaCode, lsoaName, locationType FROM late"""
