"""Validation of outcome lines as they stream in.

Malformed lines go to a quarantine table and well-formed ones to a clean table, each
through a file sink, which with its checkpoint writes every line exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import fixed_width, head_before, outcome_month_parts
from starmart.plans.staging import CRIME_ID_FIELD, OUTCOME_MONTH_FIELD
from starmart.sources.feeds import OUTCOME_LINES
from starmart.streaming.common import StreamPaths, feed_stream, read_table, run_until_caught_up

QUARANTINE_SCHEMA = "line string, sourceId bigint, publishedAt timestamp, reason string"
HEX_ID = r"^[0-9A-Fa-f]{64}$"


def malformed_reason(line: Column) -> Column:
    """'no_colon', 'bad_month' or 'bad_id' (the first that applies), NULL for a good line."""
    head = head_before(line, ":")
    year, _ = outcome_month_parts(fixed_width(head, *OUTCOME_MONTH_FIELD))
    return (
        F.when(F.instr(line, ":") == 0, F.lit("no_colon"))
        .when(year.isNull(), F.lit("bad_month"))
        .when(~fixed_width(head, *CRIME_ID_FIELD).rlike(HEX_ID), F.lit("bad_id"))
    )


def stream_outcome_quarantine_job(
    spark: SparkSession, landing: str, paths: StreamPaths, files_per_trigger: int | None = None
) -> DataFrame:
    """Consume newly landed outcome-line files; return the quarantine table's rows."""
    lines = feed_stream(spark, landing, OUTCOME_LINES, files_per_trigger).where(F.length("line") > 0)
    tagged = lines.select("line", F.col("source_id").alias("sourceId"), F.col("published_at").alias("publishedAt"),
                          malformed_reason(F.col("line")).alias("reason"))
    bad = tagged.where(F.col("reason").isNotNull())
    good = tagged.where(F.col("reason").isNull()).drop("reason")
    run_until_caught_up(bad.writeStream.format("parquet").option("path", paths.table("quarantine"))
                        .option("checkpointLocation", paths.checkpoint("quarantine")))
    run_until_caught_up(good.writeStream.format("parquet").option("path", paths.table("clean_lines"))
                        .option("checkpointLocation", paths.checkpoint("clean_lines")))
    return read_table(spark, paths.table("quarantine"), QUARANTINE_SCHEMA)
