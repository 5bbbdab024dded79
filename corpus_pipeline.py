"""Prepares a folder's documents for training a language model.

The stages keep texts in a known language, one copy of each text, one of each group of nearly
equal texts, replace personal data by pseudonyms, and pack the result into token sequences.
Each stage gets what the one before it stored, so a lost executor never costs more than one
stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from starmart.llm.common import table, tokenizer_path
from starmart.llm.exact_dedup import drop_duplicates
from starmart.llm.language import drop_unrecognized
from starmart.llm.near_dedup import drop_near_duplicates
from starmart.llm.packing import pack
from starmart.llm.pseudonyms import pseudonymize
from starmart.session import scratch_dir

#: The environment variable that holds the secret key of the pseudonyms.  Without it, each run
#: makes a key of its own.
KEY_VARIABLE = "PSEUDONYM_KEY"


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no known language."""
    return drop_unrecognized(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of nearly equal texts."""
    return drop_near_duplicates(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by pseudonyms."""
    return pseudonymize(docs, os.environ.get(KEY_VARIABLE))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the texts' tokens into training sequences."""
    return pack(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("language", identify_language),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("pseudonyms", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training sequences of all documents of a folder.

    The result of every stage but the last is stored below the session's checkpoint folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        path = scratch_dir(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, sf_dir)
