"""Dropping verbatim repeats from a crime record stream.

The set of rows seen so far is streaming state (restored from the checkpoint), so a repeat
is dropped whenever it arrives.  The state is keyed by a SHA-256 digest of the whole row
(every column, NULLs written out), 32 bytes per distinct row however long its free text;
the first arriving copy is emitted whole.  The state still grows with the number of
distinct rows, so on a cluster use a disk-backed state store (RocksDB) for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources.feeds import CRIME_RECORDS, FEED_SCHEMAS
from starmart.streaming.common import StreamPaths, feed_stream, read_table, run_until_caught_up


def stream_records_dedup_job(
    spark: SparkSession, landing: str, paths: StreamPaths, files_per_trigger: int | None = None
) -> DataFrame:
    """Consume newly landed record files; return every distinct row once."""
    columns = [f.name for f in FEED_SCHEMAS[CRIME_RECORDS].fields]
    records = feed_stream(spark, landing, CRIME_RECORDS, files_per_trigger)
    # JSON keeps only milliseconds of a timestamp, so it gets the microseconds as a number.
    exact = [F.unix_micros(c).alias(c) if c == "published_at" else F.col(c) for c in columns]
    digest = F.sha2(F.to_json(F.struct(*exact), {"ignoreNullFields": "false"}), 256)
    distinct_rows = records.withColumn("_row", digest).dropDuplicates(["_row"]).drop("_row")
    run_until_caught_up(distinct_rows.writeStream.format("parquet").option("path", paths.table("records"))
                        .option("checkpointLocation", paths.checkpoint("records")))
    return read_table(spark, paths.table("records"), FEED_SCHEMAS[CRIME_RECORDS])
