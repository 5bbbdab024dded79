"""Alerts for crimes that have had no outcome for too long, while both feeds stream in.

Each micro-batch adds one row per crime id to a table: when it was first published, when its first
outcome line was, and its newest row.  A crime is reported as soon as something newer than its due
date has been published.  A replayed batch adds times that are known already and finds its reports
stored, so stops and restarts neither lose nor repeat a report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import fixed_width, head_before
from starmart.plans.staging import CRIME_ID_FIELD
from starmart.sources.feeds import CRIME_RECORDS, OUTCOME_LINES
from starmart.streaming.common import StreamPaths, feed_stream, read_table, run_until_caught_up

WAIT_DAYS = 180
DAY_MICROS = 86_400_000_000
TIMES_SCHEMA = "crimeId string, opened timestamp, told timestamp, newest timestamp"
REPORT_SCHEMA = "crimeId string, openedAt timestamp, dueAt timestamp"


def overdue(times: DataFrame, wait_days: int) -> DataFrame:
    """The crimes that had no outcome line up to their due date, if that has passed."""
    due = F.timestamp_micros(F.unix_micros("openedAt") + wait_days * DAY_MICROS)
    crimes = times.where(F.col("crimeId").isNotNull()).groupBy("crimeId").agg(
        F.min("opened").alias("openedAt"), F.min("told").alias("told")).withColumn("dueAt", due)
    newest = times.agg(F.max("newest").alias("newest"))
    waited = F.col("told").isNull() | (F.col("told") > F.col("dueAt"))
    return crimes.where(waited).join(F.broadcast(newest), F.col("dueAt") < F.col("newest")).select("crimeId", "openedAt", "dueAt")


def stream_open_crimes_job(
    spark: SparkSession,
    records_landing: str,
    lines_landing: str,
    paths: StreamPaths,
    wait_days: int = WAIT_DAYS,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Consume newly landed files of both feeds and return all reports so far.

    Files must land in order of publication.  A crime is reported once, when ``wait_days`` have
    passed since its first record without an outcome line; later lines and records change nothing."""
    at, never = F.col("published_at"), F.lit(None).cast("timestamp")
    records = feed_stream(spark, records_landing, CRIME_RECORDS, files_per_trigger).select(
        F.col("crime_id").alias("crimeId"), at.alias("opened"), never.alias("told"), at.alias("newest"))
    crime_id = F.when(F.length("line") > 0, fixed_width(head_before("line", ":"), *CRIME_ID_FIELD))
    lines = feed_stream(spark, lines_landing, OUTCOME_LINES, files_per_trigger).select(
        crime_id.alias("crimeId"), never.alias("opened"), at.alias("told"), at.alias("newest"))
    times_path, reports_path = paths.table("crime_times"), paths.table("open_crimes")

    def report(batch: DataFrame, batch_id: int) -> None:
        batch.groupBy("crimeId").agg(
            F.min("opened").alias("opened"), F.min("told").alias("told"), F.max("newest").alias("newest")
        ).write.mode("append").parquet(times_path)
        found = overdue(read_table(spark, times_path, TIMES_SCHEMA), wait_days)
        known = read_table(spark, reports_path, REPORT_SCHEMA).select("crimeId")
        found.join(known, "crimeId", "left_anti").write.mode("append").parquet(reports_path)

    run_until_caught_up(records.unionByName(lines).writeStream.foreachBatch(report)
                        .option("checkpointLocation", paths.checkpoint("open_crimes")))
    return read_table(spark, reports_path, REPORT_SCHEMA)
