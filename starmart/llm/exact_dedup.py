"""Exact de-duplication by a tree merge of sorted digest runs.

Every input partition reduces its own texts to a run: one entry for each distinct digest, with
the number of rows and the row to keep.  In each round, neighbouring runs exchange their entries
and are merged, several at a time, until one run holds the whole table; the row to keep is
carried along at every level.  A text that fills a third of the table enters a merge only once
for each run.  The answers then travel back to the rows by way of the first runs, so that no
task gets all rows of one text.  Plain Spark SQL functions do all of it.

An entry is keyed by the SHA-256 digest with the length and a second, unrelated hash of the
text, which verifies it: texts must agree in all three to count as equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.common import stable_row_id, table
from starmart.session import checkpoint_root

#: Runs merged into one in a round.
FAN_IN = 16
#: The upper bits of a monotonically increasing id hold the partition.
PARTITION_BITS = 33

KEY = ["digest", "size", "second"]


def text_rows(docs: DataFrame, row_id: Column) -> DataFrame:
    """What merging needs of each row: its id, doc_id and the key of its text."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    return docs.select(
        row_id.alias("row_id"),
        "doc_id",
        F.unhex(F.sha2(text, 256)).alias("digest"),
        F.octet_length(text).alias("size"),
        F.xxhash64(text).alias("second"),
    )


def duplicate_groups(rows: DataFrame, keep: str = "largest") -> DataFrame:
    """For each of text_rows: its group's size and the row that stays.

    Of equal texts the row with the largest (or smallest) doc_id stays; a NULL doc_id only
    stays if no other is there, and of rows repeated with one doc_id the last.  Adds keep_id,
    keep_row and group_size."""
    if keep not in ("largest", "smallest"):
        raise ValueError("keep must be 'largest' or 'smallest'")
    rank = F.col("doc_id") if keep == "largest" else F.bitwise_not("doc_id")
    first = F.shiftright("row_id", PARTITION_BITS)
    runs = rows.groupBy(*KEY, first.alias("run")).agg(
        F.max(F.struct(rank.alias("rank"), F.col("row_id"), F.col("doc_id"))).alias("best"), F.count("*").alias("n")
    )
    first_runs = runs.select(*KEY, "run")
    last = rows.agg(F.max(first)).first()[0] or 0
    while last:
        last //= FAN_IN
        runs = runs.groupBy(*KEY, F.floor(F.col("run") / FAN_IN).alias("run")).agg(
            F.max("best").alias("best"), F.sum("n").alias("n")
        )
    answers = first_runs.join(runs.drop("run"), KEY)
    return rows.withColumn("run", first).join(answers, [*KEY, "run"]).select(
        "row_id",
        "doc_id",
        "digest",
        F.col("best.doc_id").alias("keep_id"),
        F.col("best.row_id").alias("keep_row"),
        F.col("n").alias("group_size"),
    )


def mark_duplicates(docs: DataFrame, keep: str = "largest") -> DataFrame:
    """Find the rows whose texts are identical; a NULL text counts as empty.

    Returns one row for each row of docs: doc_id, keep_id (the doc_id that stays), group_size,
    kept and text_sha256.  Exactly one row of every group is kept, also among repeated rows.
    Other columns are ignored."""
    checkpoint_root(docs.sparkSession)
    rows = text_rows(docs, F.monotonically_increasing_id()).checkpoint()
    return duplicate_groups(rows, keep).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("row_id") == F.col("keep_row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_duplicates(docs: DataFrame, keep: str = "largest") -> DataFrame:
    """The documents without repeated texts: one row of each group, with all its columns.

    docs must give the same rows in the same order when it is read again, as files do."""
    checkpoint_root(docs.sparkSession)
    row_id = stable_row_id(docs)
    groups = duplicate_groups(text_rows(docs, row_id).checkpoint(), keep)
    dropped = groups.where(F.col("row_id") != F.col("keep_row")).select(F.col("row_id").alias(ROW))
    return docs.withColumn(ROW, row_id).join(dropped, ROW, "left_anti").drop(ROW)


#: The name of a column that only exists while rows are dropped.
ROW = "__row_of_docs"


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of identical texts of every document."""
    return mark_duplicates(table(spark, data_dir, "documents"))
