"""The star model: dimensions and facts built from the raw feeds.

:class:`StarModel` builds each piece at most once per run and shares it between the loads
and reports that need it.  Facts are resolved Spark-first:

* The aggregate crime fact is counted by natural keys *before* any dimension id is looked
  up, and both sides of the outcome-record join are pre-aggregated per crime id, so a hot
  crime id or a busy area never multiplies rows on the way to the counts.
* The detail fact resolves line-side ids (month, outcome) and record-side ids (location,
  crime type) before the join, so the large join carries only the crime id and five longs.
* Small dimensions are broadcast after a size check; for the location dimension Spark chooses
  the join by its size in bytes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import flag_exceeds
from starmart.operators.joins import join_using, lookup_composite_key, lookup_key, lookup_partial_key, star_join
from starmart.operators.keys import assign_small_dense_ids, dense_ids_counted
from starmart.operators.relational import (
    SchemaMismatch,
    conform_schema,
    distinct_keys,
    filter_not_null,
    group_count,
    group_mean,
    union_feeds,
    unpivot_positional,
)
from starmart.plans import schemas as S
from starmart.plans.staging import STAGED_FEEDS_SQL, parse_outcomes_frame, stage_air_frame, stage_records_frame
from starmart.sources.catalog import Warehouse
from starmart.sources.delivery import Layout, read_delivery
from starmart.sources.feeds import (
    AIR_READINGS,
    CRIME_RECORDS,
    OUTCOME_LINES,
    POLICE_FORCES,
    POLLUTANT_NORMS,
    read_raw,
    stored_columns,
)
from starmart.session import checkpoint_root
from starmart.sources.files import header_rows

# Zero-based positions of the tracked pollutants among the air feed's columns; their ids
# are 0, 1 and 2 in this order.
TRACKED_POLLUTANT_POSITIONS = (3, 5, 6)

# Upper bound on month members: four-digit years times twelve months, plus the NULL member.
MONTH_MEMBERS_BOUND = 10_000 * 12 + 1

NATURAL_KEYS = ["year", "month", "lsoaCode", "lsoaName", "locationType", "crimeType", "sourceId", "outcome"]
FACT_KEYS = ["timeId", "locationId", "crimeTypeId", "sourceId", "outcomeId"]


class StarModel:
    """Dimensions and facts over one set of raw feeds (DataFrames in their stored layout)."""

    def __init__(
        self,
        spark: SparkSession,
        records: DataFrame,
        lines: DataFrame,
        air: DataFrame,
        norms: DataFrame,
        forces: DataFrame,
        include_outcome_months: bool = False,
    ):
        self.spark = spark
        # By default months come from records and air readings only, so outcomes in other
        # months are dropped; with this flag outcome months join the month dimension too.
        self.include_outcome_months = include_outcome_months
        checkpoint_root(spark)  # dimensions and facts may checkpoint to the shared folder
        self.raw_records = records
        self.raw_lines = lines
        self.raw_air = air
        self.raw_norms = norms
        self.raw_forces = forces
        # Where the air feed's files are, when known: its stored column order decides the
        # tracked pollutants, so it is read from the files rather than from a schema.
        self.air_source: tuple[str, str] | None = None
        # What pollutants are called in the norms and in reports, where that isn't the column's name.
        self.pollutant_names: Mapping[str, str] = {}
        # Row counts of the dimensions numbered so far (known without extra jobs); they
        # decide which lookups broadcast the dimension.
        self.dim_rows: dict[str, int] = {}

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str) -> StarModel:
        """Read the five feeds from a folder holding one Parquet dataset per feed."""
        model = cls(
            spark,
            read_raw(spark, data_dir, CRIME_RECORDS),
            read_raw(spark, data_dir, OUTCOME_LINES),
            read_raw(spark, data_dir, AIR_READINGS),
            read_raw(spark, data_dir, POLLUTANT_NORMS),
            read_raw(spark, data_dir, POLICE_FORCES),
        )
        model.air_source = (data_dir, AIR_READINGS)
        return model

    @classmethod
    def from_files(
        cls, spark: SparkSession, folder: str, feed_ids: Sequence[int] | None = None, small: bool = False,
        layout: Layout = Layout(),
    ) -> StarModel:
        """Read the CSV and text files of a delivery (see :mod:`starmart.sources.delivery`)."""
        model = cls(spark, *read_delivery(spark, folder, feed_ids, small, layout))
        model.pollutant_names = layout.columns.get(AIR_READINGS, {})
        return model

    def restricted(self, records: DataFrame, lines: DataFrame) -> StarModel:
        """The same model over other record and outcome feeds (e.g. rows published by a date)."""
        model = StarModel(self.spark, records, lines, self.raw_air, self.raw_norms, self.raw_forces,
                          self.include_outcome_months)
        model.air_source, model.pollutant_names = self.air_source, self.pollutant_names
        return model

    # ------------------------------------------------------------------ staged feeds
    @cached_property
    def records(self) -> DataFrame:
        return stage_records_frame(self.raw_records)

    @cached_property
    def outcomes(self) -> DataFrame:
        return parse_outcomes_frame(self.raw_lines)

    @cached_property
    def air(self) -> DataFrame:
        return stage_air_frame(self.raw_air)

    # ------------------------------------------------------------------ dimensions
    @cached_property
    def month_members(self) -> DataFrame:
        """Distinct ``(year, month)`` of records and air (and outcomes when asked); invalid
        months form one NULL member."""
        feeds = [self.records.select("year", "month"), self.air.select("year", "month")]
        if self.include_outcome_months:
            feeds.append(self.outcomes.select("year", "month"))
        return distinct_keys(union_feeds(feeds), ["year", "month"])

    @cached_property
    def d_time(self) -> DataFrame:
        # Calendar months have a fixed small bound, so one ordered window is safe here.
        ids = assign_small_dense_ids(self.month_members, ["year", "month"])
        return ids.select("id", "month", "year")

    def _numbered(self, name: str, members: DataFrame, order: list[str]) -> DataFrame:
        df, rows = dense_ids_counted(members, order)
        self.dim_rows[name] = rows
        return df

    @cached_property
    def d_location(self) -> DataFrame:
        members = distinct_keys(self.records, ["lsoaCode", "lsoaName", "locationType"])
        return self._numbered("d_location", members, ["lsoaCode", "lsoaName", "locationType"])

    @cached_property
    def d_crime_type(self) -> DataFrame:
        members = distinct_keys(self.records, ["crimeType"])
        return self._numbered("d_crime_type", members, ["crimeType"])

    @cached_property
    def d_crime_outcome_type(self) -> DataFrame:
        members = distinct_keys(self.outcomes, ["outcome"])
        return self._numbered("d_crime_outcome_type", members, ["outcome"])

    def rows_of(self, name: str) -> int | None:
        """Known row count, or bound, of a dimension; ``None`` when unknown."""
        if name == S.D_TIME:
            return MONTH_MEMBERS_BOUND
        return self.dim_rows.get(name)

    @cached_property
    def d_source(self) -> DataFrame:
        return conform_schema(self.raw_forces.select("id", "source"), S.TABLE_SCHEMAS[S.D_SOURCE], S.D_SOURCE)

    @cached_property
    def tracked_pollutants(self) -> list[str]:
        """Names of the air feed columns at the tracked positions (ids 0, 1, 2)."""
        if self.air_source is not None:
            cols = stored_columns(self.spark, *self.air_source)
        else:
            cols = self.raw_air.columns
        if len(cols) <= max(TRACKED_POLLUTANT_POSITIONS):
            raise SchemaMismatch(
                f"air feed has {len(cols)} columns; tracked pollutants sit at positions {TRACKED_POLLUTANT_POSITIONS}")
        return [cols[p] for p in TRACKED_POLLUTANT_POSITIONS]

    @cached_property
    def d_air_pollution_type(self) -> DataFrame:
        header = header_rows(self.spark, [self.pollutant_names.get(p, p) for p in self.tracked_pollutants])
        norms = self.raw_norms.select(F.col("pollution_type").alias("name"), F.col("norm").cast("int"))
        # The three tracked names are the small side; the norm seed is joined to them.
        joined = join_using(norms, F.broadcast(header), "name")
        return joined.select(
            F.col("pos").cast("long").alias("id"), F.col("name").alias("pollutionType"), "norm"
        )

    def dimension(self, name: str) -> DataFrame:
        return getattr(self, name)

    # ------------------------------------------------------------------ crime facts
    @cached_property
    def time_filter(self) -> DataFrame:
        """Valid months of the month dimension (bounded by the calendar, so broadcast).

        When the month dimension is already at hand (e.g. read from the warehouse) its
        members are used; otherwise they are derived from the feeds without numbering.
        """
        if "d_time" in self.__dict__:
            months = self.d_time.select("year", "month")
        else:
            months = self.month_members
        return F.broadcast(months.where(F.col("year").isNotNull()))

    @staticmethod
    def usable_lines(lines: DataFrame) -> DataFrame:
        """Outcome lines whose month and label can resolve."""
        return lines.where(F.col("outcome").isNotNull() & F.col("year").isNotNull())

    @staticmethod
    def usable_records(records: DataFrame) -> DataFrame:
        """Records whose location and type can resolve."""
        needed = ["crimeId", "lsoaCode", "lsoaName", "crimeType"]
        return records.dropna(subset=needed)

    def _line_counts(self, lines: DataFrame | None = None) -> DataFrame:
        """Usable outcome lines of known months, counted per crime id and outcome."""
        usable = self.usable_lines(self.outcomes if lines is None else lines)
        counted = group_count(usable, ["crimeId", "year", "month", "outcome"], "nl")
        # The month members are distinct, so this inner join keeps the counted rows of known
        # months; applied after the aggregation, the line scan need not wait for the months.
        return counted.join(self.time_filter, ["year", "month"], "inner")

    def _record_counts(self, records: DataFrame | None = None) -> DataFrame:
        """Usable records, counted per crime id and attributes."""
        usable = self.usable_records(self.records if records is None else records)
        return group_count(usable, ["crimeId", "lsoaCode", "lsoaName", "locationType", "crimeType", "sourceId"], "nr")

    def crime_pairs(self, lines: DataFrame | None = None, records: DataFrame | None = None) -> DataFrame:
        """Matched outcome-record pairs by crime id and natural key, each row weighted by ``count``.

        Both sides are pre-aggregated per crime id, so ``count`` = lines x records of one
        combination; summing ``count`` at any grain gives the number of detail rows.
        """
        pairs = self._line_counts(lines).join(self._record_counts(records), "crimeId", "inner")
        return pairs.select("crimeId", *NATURAL_KEYS, (F.col("nl") * F.col("nr")).alias("count"))

    def weighted_pairs(self, lines: DataFrame | None = None, records: DataFrame | None = None) -> DataFrame:
        """:meth:`crime_pairs` without the crime ids."""
        return self.crime_pairs(lines, records).drop("crimeId")

    def natural_fact(self, lines: DataFrame | None = None, records: DataFrame | None = None) -> DataFrame:
        """The aggregate fact keyed by natural keys instead of dimension ids."""
        return self.weighted_pairs(lines, records).groupBy(*NATURAL_KEYS).agg(F.sum("count").alias("count"))

    @cached_property
    def crime_counts(self) -> DataFrame:
        """:meth:`weighted_pairs` over the whole feeds (aggregate it at the grain you need)."""
        return self.weighted_pairs()

    def _time_id(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        return lookup_composite_key(rows, self.d_time, ["year", "month"], as_col="timeId", how=how,
                                    dim_rows=self.rows_of("d_time"))

    def _location_id(self, rows: DataFrame, how: str = "inner", exact: bool = True) -> DataFrame:
        area = ["lsoaCode", "lsoaName"]
        if not exact:
            return lookup_partial_key(rows, self.d_location, area, as_col="locationId", how=how)
        return lookup_composite_key(rows, self.d_location, area, null_safe=[("locationType", "locationType")],
                                    as_col="locationId", how=how)

    def _type_id(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        dim = self.d_crime_type
        return lookup_key(rows, dim, "crimeType", as_col="crimeTypeId", how=how, dim_rows=self.rows_of("d_crime_type"))

    def _outcome_id(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        dim = self.d_crime_outcome_type
        return lookup_key(rows, dim, "outcome", as_col="outcomeId", how=how,
                          dim_rows=self.rows_of("d_crime_outcome_type"))

    def resolve_ids(self, natural: DataFrame, exact: bool = True) -> DataFrame:
        """Natural keys to dimension ids (inner lookups) on already aggregated rows."""
        out = self._time_id(natural)
        out = self._location_id(out, exact=exact)
        out = self._type_id(out)
        return self._outcome_id(out)

    @cached_property
    def f_crime(self) -> DataFrame:
        resolved = self.resolve_ids(self.natural_fact())
        return resolved.select(F.col("count").cast("long").alias("count"), *FACT_KEYS)

    @cached_property
    def f_crime_area_match(self) -> DataFrame:
        """Area-match fact: each pair counts once per location member of its area.

        Pairs are summed per area before the lookup fans them out to the area's places,
        so the fan-out multiplies aggregated rows, never individual pairs.
        """
        by_area = self.crime_counts.groupBy(
            "year", "month", "lsoaCode", "lsoaName", "crimeType", "sourceId", "outcome"
        ).agg(F.sum("count").alias("count"))
        out = self.resolve_ids(by_area, exact=False)
        return out.select(F.col("count").cast("long").alias("count"), *FACT_KEYS)

    def line_ids(self, lines: DataFrame | None = None, how: str = "inner") -> DataFrame:
        """Outcome lines with ``timeId`` and ``outcomeId`` resolved."""
        lines = self.outcomes if lines is None else lines
        out = self._time_id(lines.select("crimeId", "year", "month", "outcome"), how=how)
        out = self._outcome_id(out, how=how)
        return out.select("crimeId", "timeId", "outcomeId")

    def record_ids(self, records: DataFrame | None = None, how: str = "inner") -> DataFrame:
        """Records with an id, with ``locationId`` and ``crimeTypeId`` resolved."""
        records = self.records if records is None else records
        base = filter_not_null(records, "crimeId").select(
            "crimeId", "lsoaCode", "lsoaName", "locationType", "crimeType", "sourceId"
        )
        out = self._location_id(base, how=how)
        out = self._type_id(out, how=how)
        return out.select("crimeId", "locationId", "crimeTypeId", "sourceId")

    def detail_for(self, records: DataFrame | None = None, lines: DataFrame | None = None) -> DataFrame:
        pairs = self.line_ids(lines).join(self.record_ids(records), "crimeId", "inner")
        return pairs.select("crimeId", *FACT_KEYS)

    @cached_property
    def f_crime_detail(self) -> DataFrame:
        """One row per matched (outcome line, record) pair with its five ids."""
        return self.detail_for()

    # ------------------------------------------------------------------ air fact
    @cached_property
    def air_monthly_means(self) -> DataFrame:
        """Unweighted monthly means of the tracked pollutants over valid months."""
        return group_mean(filter_not_null(self.air, "year"), ["year", "month"], self.tracked_pollutants)

    @cached_property
    def air_means_long(self) -> DataFrame:
        """One row per valid month and tracked position 0, 1, 2 with its mean (NULL kept)."""
        return unpivot_positional(self.air_monthly_means, ["year", "month"], self.tracked_pollutants,
                                  pos="pos", value="mean")

    @cached_property
    def f_air_quality(self) -> DataFrame:
        types = F.broadcast(self.d_air_pollution_type.select(
            F.col("id").cast("int").alias("pos"), F.col("id").alias("typeId"), "norm"))
        flagged = self.air_means_long.join(types, "pos", "inner")
        out = self._time_id(flagged)
        return out.select("timeId", "typeId", flag_exceeds("mean", "norm").alias("normExceeded"))


def labelled_crime_fact(wh: Warehouse, fact: DataFrame | None = None) -> DataFrame:
    """The stored aggregate crime fact, or another with its ids, translated back through the stored dimensions."""
    named = star_join(wh.read(S.F_CRIME) if fact is None else fact, [
        (wh.read(S.D_TIME), "timeId", ["year", "month"]),
        (wh.read(S.D_LOCATION), "locationId", ["lsoaCode", "lsoaName", "locationType"]),
        (wh.read(S.D_CRIME_TYPE), "crimeTypeId", ["crimeType"]),
        (wh.read(S.D_CRIME_OUTCOME_TYPE), "outcomeId", ["outcome"]),
    ])
    return named.select(*NATURAL_KEYS, "count")


def labelled_air_fact(wh: Warehouse) -> DataFrame:
    """The stored air fact with its months, and its pollutants with their norms."""
    return star_join(wh.read(S.F_AIR_QUALITY), [
        (wh.read(S.D_TIME), "timeId", ["year", "month"]),
        (wh.read(S.D_AIR_POLLUTION_TYPE), "typeId", ["pollutionType", "norm"]),
    ]).select("year", "month", "pollutionType", "norm", "normExceeded")


# ---------------------------------------------------------------------- reference SQL
# DuckDB SQL stating the dimensions, the detail fact and the air fact over the staged feeds.

STAR_MODEL_SQL = STAGED_FEEDS_SQL + """,
d_time AS (
  SELECT CAST(row_number() OVER (ORDER BY year NULLS FIRST, month NULLS FIRST) - 1 AS BIGINT) AS id, month, year
  FROM (SELECT DISTINCT year, month FROM (SELECT year, month FROM records UNION ALL SELECT year, month FROM air))
),
d_location AS (
  SELECT CAST(row_number() OVER (ORDER BY lsoaCode NULLS FIRST, lsoaName NULLS FIRST, locationType NULLS FIRST) - 1
         AS BIGINT) AS id, lsoaCode, lsoaName, locationType
  FROM (SELECT DISTINCT lsoaCode, lsoaName, locationType FROM records)
),
d_crime_type AS (
  SELECT CAST(row_number() OVER (ORDER BY crimeType NULLS FIRST) - 1 AS BIGINT) AS id, crimeType
  FROM (SELECT DISTINCT crimeType FROM records)
),
d_crime_outcome_type AS (
  SELECT CAST(row_number() OVER (ORDER BY outcome NULLS FIRST) - 1 AS BIGINT) AS id, outcome
  FROM (SELECT DISTINCT outcome FROM outcomes)
),
d_source AS (SELECT CAST(id AS BIGINT) AS id, source FROM police_forces),
d_air_pollution_type AS (
  SELECT CAST(t.id AS BIGINT) AS id, t.pollutionType, CAST(n.norm AS INTEGER) AS norm
  FROM (VALUES (0, 'nitrogen_dioxide'), (1, 'ozone'), (2, 'pm10')) AS t(id, pollutionType)
  JOIN pollutant_norms n ON n.pollution_type = t.pollutionType
),
f_crime_detail AS (
  SELECT o.crimeId, t.id AS timeId, l.id AS locationId, ct.id AS crimeTypeId, r.sourceId, ot.id AS outcomeId
  FROM outcomes o
  JOIN records r ON r.crimeId = o.crimeId
  JOIN d_time t ON t.year = o.year AND t.month = o.month
  JOIN d_location l ON l.lsoaCode = r.lsoaCode AND l.lsoaName = r.lsoaName
                   AND l.locationType IS NOT DISTINCT FROM r.locationType
  JOIN d_crime_type ct ON ct.crimeType = r.crimeType
  JOIN d_crime_outcome_type ot ON ot.outcome = o.outcome
),
f_crime AS (
  SELECT CAST(count(*) AS BIGINT) AS count, timeId, locationId, crimeTypeId, sourceId, outcomeId
  FROM f_crime_detail GROUP BY timeId, locationId, crimeTypeId, sourceId, outcomeId
),
air_monthly AS (
  SELECT year, month, avg(nitrogen_dioxide) AS m0, avg(ozone) AS m1, avg(pm10) AS m2
  FROM air WHERE year IS NOT NULL GROUP BY year, month
),
air_means_long AS (
  SELECT year, month, 0 AS pos, m0 AS mean FROM air_monthly
  UNION ALL SELECT year, month, 1, m1 FROM air_monthly
  UNION ALL SELECT year, month, 2, m2 FROM air_monthly
),
f_air_quality AS (
  SELECT t.id AS timeId, p.id AS typeId, coalesce(a.mean > p.norm, false) AS normExceeded
  FROM air_means_long a JOIN d_air_pollution_type p ON p.id = a.pos
  JOIN d_time t ON t.year = a.year AND t.month = a.month
)"""
