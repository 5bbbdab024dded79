"""Declared schemas of the nine warehouse tables, in stored column order."""

from __future__ import annotations

from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType

D_TIME = "d_time"
D_LOCATION = "d_location"
D_CRIME_TYPE = "d_crime_type"
D_AIR_POLLUTION_TYPE = "d_air_pollution_type"
D_CRIME_OUTCOME_TYPE = "d_crime_outcome_type"
D_SOURCE = "d_source"
F_AIR_QUALITY = "f_air_quality"
F_CRIME = "f_crime"
F_CRIME_DETAIL = "f_crime_detail"


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t) for n, t in fields])


TABLE_SCHEMAS: dict[str, StructType] = {
    D_TIME: _s(("id", LongType()), ("month", IntegerType()), ("year", IntegerType())),
    D_LOCATION: _s(("id", LongType()), ("lsoaCode", StringType()), ("lsoaName", StringType()),
                   ("locationType", StringType())),
    D_CRIME_TYPE: _s(("id", LongType()), ("crimeType", StringType())),
    D_AIR_POLLUTION_TYPE: _s(("id", LongType()), ("pollutionType", StringType()), ("norm", IntegerType())),
    D_CRIME_OUTCOME_TYPE: _s(("id", LongType()), ("outcome", StringType())),
    D_SOURCE: _s(("id", LongType()), ("source", StringType())),
    F_AIR_QUALITY: _s(("timeId", LongType()), ("typeId", LongType()), ("normExceeded", BooleanType())),
    F_CRIME: _s(("count", LongType()), ("timeId", LongType()), ("locationId", LongType()),
                ("crimeTypeId", LongType()), ("sourceId", LongType()), ("outcomeId", LongType())),
    F_CRIME_DETAIL: _s(("crimeId", StringType()), ("timeId", LongType()), ("locationId", LongType()),
                       ("crimeTypeId", LongType()), ("sourceId", LongType()), ("outcomeId", LongType())),
}

DIMENSIONS = (D_TIME, D_LOCATION, D_CRIME_TYPE, D_AIR_POLLUTION_TYPE, D_CRIME_OUTCOME_TYPE, D_SOURCE)
FACTS = (F_AIR_QUALITY, F_CRIME, F_CRIME_DETAIL)
LOAD_ORDER = DIMENSIONS + FACTS

# Dimensions each fact resolves its keys against.
FACT_DEPENDENCIES: dict[str, tuple[str, ...]] = {
    F_AIR_QUALITY: (D_TIME, D_AIR_POLLUTION_TYPE),
    F_CRIME: (D_TIME, D_LOCATION, D_CRIME_TYPE, D_CRIME_OUTCOME_TYPE, D_SOURCE),
    F_CRIME_DETAIL: (D_TIME, D_LOCATION, D_CRIME_TYPE, D_CRIME_OUTCOME_TYPE, D_SOURCE),
}
