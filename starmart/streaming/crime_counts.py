"""Crime counts per category and feed kept current as outcome lines stream in.

Each parsed line is joined to the static crime records (pre-aggregated per crime id, so a
crime id with many repeated records becomes one weighted row) and counted into a
complete-mode aggregation per (crime type, feed): bounded state restored from the
checkpoint, so every line counts exactly once across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans.model import StarModel
from starmart.plans.staging import parse_outcomes_frame
from starmart.sources.feeds import OUTCOME_LINES
from starmart.streaming.common import StreamPaths, feed_stream, overwrite_table, read_table, run_until_caught_up

COUNTS_SCHEMA = "crimes bigint, crimeType string, source string"


def stream_fact_crime_counts_job(
    spark: SparkSession, landing: str, paths: StreamPaths, model: StarModel, files_per_trigger: int | None = None
) -> DataFrame:
    """Consume newly landed outcome-line files; return crimes per crime type and feed.

    ``model`` supplies the static records, month members and feed names.
    """
    months = model.month_members.where(F.col("year").isNotNull()).checkpoint()
    # Hash-partitioned by crime id once and checkpointed (the partitioning is kept), so each
    # micro-batch shuffles only its new lines to meet the static records in place.
    records = model._record_counts().select("crimeId", "crimeType", "sourceId", "nr").repartition(
        "crimeId").checkpoint()
    sources = model.d_source.select(F.col("id").alias("sourceId"), "source").checkpoint()
    lines = parse_outcomes_frame(feed_stream(spark, landing, OUTCOME_LINES, files_per_trigger)).select(
        "crimeId", "year", "month", "outcome")
    usable = lines.where(F.col("outcome").isNotNull()).join(F.broadcast(months), ["year", "month"], "left_semi")
    counts = usable.join(records, "crimeId").groupBy("crimeType", "sourceId").agg(F.sum("nr").alias("crimes"))
    out_path = paths.table("crimes_by_type_source")

    def publish(batch: DataFrame, batch_id: int) -> None:
        labelled = batch.join(F.broadcast(sources), "sourceId").select(
            F.col("crimes").cast("long").alias("crimes"), "crimeType", "source")
        overwrite_table(labelled, out_path)

    writer = counts.writeStream.outputMode("complete").foreachBatch(publish).option(
        "checkpointLocation", paths.checkpoint("crime_counts"))
    run_until_caught_up(writer)
    return read_table(spark, out_path, COUNTS_SCHEMA)
