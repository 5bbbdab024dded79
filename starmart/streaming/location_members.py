"""New location members added to the dimension as crime records stream in.

Each micro-batch's distinct (code, name, place) triples are anti-joined (NULL-safe) with
the stored dimension and only unseen ones are numbered after the current largest id and
appended.  A replayed batch finds its members already stored and adds nothing, so no
member ever gets a second id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.keys import new_members
from starmart.plans.staging import stage_records_frame
from starmart.sources.feeds import CRIME_RECORDS
from starmart.streaming.common import StreamPaths, feed_stream, read_table, run_until_caught_up

DIM_SCHEMA = "id bigint, lsoaCode string, lsoaName string, locationType string"
KEYS = ["lsoaCode", "lsoaName", "locationType"]


def stream_new_location_members_job(
    spark: SparkSession, landing: str, paths: StreamPaths, files_per_trigger: int | None = None
) -> DataFrame:
    """Consume newly landed record files; return the location dimension."""
    triples = stage_records_frame(feed_stream(spark, landing, CRIME_RECORDS, files_per_trigger)).select(*KEYS)
    dim_path = paths.table("d_location")

    def merge(batch: DataFrame, batch_id: int) -> None:
        existing = read_table(spark, dim_path, DIM_SCHEMA)
        added = new_members(existing, batch.distinct(), KEYS)
        added.write.mode("append").parquet(dim_path)

    run_until_caught_up(triples.writeStream.foreachBatch(merge)
                        .option("checkpointLocation", paths.checkpoint("d_location")))
    return read_table(spark, dim_path, DIM_SCHEMA)
