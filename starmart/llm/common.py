"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Characters of text that one numpy pass works on; a longer text gets a pass of its own.
PASS_CHARS = 2_000_000


#: Spark's limit on what a Python worker gets at once, and the one for texts.
BATCH_SETTING, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 4 << 20
#: Spark's setting of how many partitions files are cut into at least.
SPLITS_SETTING = "spark.sql.files.minPartitionNum"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a folder that holds a Parquet dataset per table.

    Batches for Python workers are cut by size as well as by rows from then on in this session,
    as ten thousand long texts need not fit into a worker."""
    spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stable_row_id(docs: DataFrame) -> Column:
    """A number for each row that is the same whenever docs is read again from its files.

    Spark cuts files into partitions by the number of cores it sees, which changes when
    executors are lost or added.  The first call fixes that number for the session."""
    spark = docs.sparkSession
    if spark.conf.get(SPLITS_SETTING, None) is None:
        spark.conf.set(SPLITS_SETTING, str(spark.sparkContext.defaultParallelism))
    return F.monotonically_increasing_id()


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in the given folder, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of the id as text falls into one fold; false for a NULL id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def passes(texts: list[str | None], chars: int = PASS_CHARS) -> Iterator[slice]:
    """Cut a batch of texts into slices of bounded total length, at least one text each."""
    start = held = 0
    for i, text in enumerate(texts):
        size = len(text or "")
        if i > start and held + size > chars:
            yield slice(start, i)
            start, held = i, 0
        held += size
    if start < len(texts):
        yield slice(start, len(texts))
