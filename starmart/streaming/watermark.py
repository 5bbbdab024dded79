"""Outcome counts per outcome month with a lateness limit.

The outcome month is the event time.  A month is closed (and written) once the watermark,
the latest month seen minus the allowed lateness, passes it; lines for a closed month
arriving later are dropped.  Months still open when the input ends stay in the state
until later data advances the watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans.staging import parse_outcomes_frame
from starmart.sources.feeds import OUTCOME_LINES
from starmart.streaming.common import StreamPaths, feed_stream, read_table, run_until_caught_up

COUNTS_SCHEMA = "year int, month int, outcomes bigint"


def stream_outcomes_with_watermark_job(
    spark: SparkSession, landing: str, paths: StreamPaths, lateness: str = "92 days",
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Consume newly landed outcome-line files; return the closed months' counts."""
    lines = parse_outcomes_frame(feed_stream(spark, landing, OUTCOME_LINES, files_per_trigger))
    timed = lines.where(F.col("year").isNotNull()).withColumn(
        "monthStart", F.make_timestamp(F.col("year"), F.col("month"), F.lit(1), F.lit(0), F.lit(0), F.lit(0)))
    counts = (timed.withWatermark("monthStart", lateness)
              .groupBy("monthStart", "year", "month").agg(F.count(F.lit(1)).alias("outcomes"))
              .select("year", "month", "outcomes"))
    run_until_caught_up(counts.writeStream.outputMode("append").format("parquet")
                        .option("path", paths.table("outcomes_per_month"))
                        .option("checkpointLocation", paths.checkpoint("outcomes_per_month")))
    return read_table(spark, paths.table("outcomes_per_month"), COUNTS_SCHEMA)
