"""Shared pieces of the streaming jobs: feed streams, folder layout and runs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from starmart.session import checkpoint_root, path_exists
from starmart.sources.feeds import FEED_SCHEMAS


def feed_stream(spark: SparkSession, folder: str, feed: str, files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the rows of Parquet files landing in ``folder``, with the feed's declared schema."""
    checkpoint_root(spark)  # the jobs checkpoint their static sides to the shared folder
    reader = spark.readStream.schema(FEED_SCHEMAS[feed])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


@dataclass(frozen=True)
class StreamPaths:
    """Where one streaming job keeps its checkpoint and output tables (shared storage)."""

    root: str

    def checkpoint(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/checkpoints/{name}"

    def table(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/tables/{name}"


def run_until_caught_up(writer: DataStreamWriter) -> None:
    """Process every file available now, then stop; a later run resumes from the checkpoint."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


def read_table(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """A Parquet output table, or an empty frame of ``schema`` before the first write."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def overwrite_table(df: DataFrame, path: str) -> None:
    """Replace a small derived table (its rows are recomputed in full from state)."""
    df.write.mode("overwrite").parquet(path)
