"""Monthly norm flags kept current as air readings stream in.

Per-month sums and counts of the tracked pollutants are the streaming state (a complete-
mode aggregation, one row per month, restored from the checkpoint after a stop).  After
each micro-batch the stored air fact is recomputed from those totals: the month set is
bounded by the calendar, so the fact is rewritten whole, which keeps every month's id in
step with the month dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import flag_exceeds
from starmart.operators.keys import assign_small_dense_ids
from starmart.plans.model import TRACKED_POLLUTANT_POSITIONS
from starmart.plans.staging import stage_air_frame, stage_records_frame
from starmart.sources.feeds import AIR_READINGS, FEED_SCHEMAS
from starmart.streaming.common import StreamPaths, feed_stream, overwrite_table, read_table, run_until_caught_up

TOTALS_SCHEMA = "year int, month int, rows bigint, " + ", ".join(
    f"s{i} double, n{i} bigint" for i in range(len(TRACKED_POLLUTANT_POSITIONS)))
FACT_SCHEMA = "timeId bigint, typeId bigint, normExceeded boolean"


def tracked_names() -> list[str]:
    """Tracked pollutant columns of the declared air feed, in id order."""
    cols = [f.name for f in FEED_SCHEMAS[AIR_READINGS].fields]
    return [cols[p] for p in TRACKED_POLLUTANT_POSITIONS]


def air_fact_from_totals(totals: DataFrame, record_months: DataFrame, types: DataFrame) -> DataFrame:
    """The air fact from monthly totals; month ids are dense over records and air months."""
    months = record_months.unionByName(totals.select("year", "month")).distinct()
    d_time = assign_small_dense_ids(months, ["year", "month"])
    valid = totals.where(F.col("year").isNotNull())
    long = valid.select("year", "month", F.posexplode(F.array(*[
        F.when(F.col(f"n{i}") > 0, F.col(f"s{i}") / F.col(f"n{i}")) for i in range(len(TRACKED_POLLUTANT_POSITIONS))
    ])).alias("pos", "mean"))
    joined = long.join(F.broadcast(types), F.col("pos") == F.col("id")).join(
        F.broadcast(d_time.withColumnRenamed("id", "timeId")), ["year", "month"])
    return joined.select("timeId", F.col("id").alias("typeId"), flag_exceeds("mean", "norm").alias("normExceeded"))


def stream_air_norm_flags_job(
    spark: SparkSession,
    landing: str,
    paths: StreamPaths,
    records: DataFrame,
    pollution_types: DataFrame,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Consume newly landed air files and return the stored air fact.

    ``records`` are the raw crime records (their months belong to the month dimension) and
    ``pollution_types`` the tracked-pollutant dimension ``(id, pollutionType, norm)``.
    """
    names = tracked_names()
    staged = stage_air_frame(feed_stream(spark, landing, AIR_READINGS, files_per_trigger))
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, name in enumerate(names):
        aggs += [F.sum(name).alias(f"s{i}"), F.count(name).alias(f"n{i}")]
    totals = staged.groupBy("year", "month").agg(*aggs)
    record_months = stage_records_frame(records).select("year", "month").distinct().checkpoint()
    types = pollution_types.select("id", "norm").checkpoint()
    totals_path, fact_path = paths.table("air_month_totals"), paths.table("f_air_quality")

    def publish(batch: DataFrame, batch_id: int) -> None:
        current = batch.checkpoint()
        overwrite_table(current, totals_path)
        overwrite_table(air_fact_from_totals(current, record_months, types).checkpoint(), fact_path)

    writer = totals.writeStream.outputMode("complete").foreachBatch(publish).option(
        "checkpointLocation", paths.checkpoint("air_month_totals"))
    run_until_caught_up(writer)
    return read_table(spark, fact_path, FACT_SCHEMA)
