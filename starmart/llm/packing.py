"""Packing of tokenized documents into training sequences without padding.

The token count of a document is written as a sum of powers of two: as many pieces of the
longest sequence length as fit, then one piece for each binary digit of the rest.  Every piece
is a sequence of its own, whose length is a power of two, so no sequence holds tokens of two
documents and none is padded.  Training batches draw sequences of one length
(:func:`write_buckets` stores one folder per length).
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.common import table, tokenizer_path

SEQUENCE_TOKENS = 2048
END_ID = 1
#: Parts of texts whose ids a task remembers; the memory is emptied when full.
REMEMBERED_PARTS = 1_000_000


#: Where a text may be cut before encoding: after a run of Latin letters or of other ASCII
#: characters, unless an apostrophe, a control character or another script goes on from it, and
#: at white space.
PARTS = (
    r"[A-Za-zÀ-ÖØ-öø-ÿ]++(?![^\x00-\x7F])"
    r"|[!-&(-@\[-`{-~]++(?!['\x00-\x08\x0B\x0C\x0E-\x1F\x7F]|[^\x00-\x7FÀ-ÖØ-öø-ÿ])"
    r"|[^ \n\t\r]+"
)
LETTERS = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+").fullmatch


class PartIds(dict):
    """The encoded ids of every part of a text met so far; a new part is encoded on first use."""

    def __init__(self, spec: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.encode_special_tokens = True
        # Lower-cased Latin letters need no normalizing or splitting, which take half the time.
        bare = json.loads(spec) | {"normalizer": None, "added_tokens": []}
        bare["pre_tokenizer"] = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}
        self.letters = Tokenizer.from_str(json.dumps(bare))

    def __missing__(self, part: str) -> bytes:
        if len(self) >= REMEMBERED_PARTS:
            self.clear()
        if part[0].isalpha() and LETTERS(part):
            ids = self.letters.encode(part.lower(), add_special_tokens=False).ids
        else:
            ids = self.tokenizer.encode(part, add_special_tokens=False).ids
        found = self[part] = array("I", ids).tobytes()
        return found


def word_ids(tokenizer_file: str, end_id: int) -> Callable[[Column], Column]:
    """A column function: text to its token ids and end_id, as little-endian unsigned 32-bit
    integers.  For byte-level tokenizers that lower-case and never join letters with white
    space or punctuation: every distinct run of letters is then encoded once."""
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = f.read()

    @F.pandas_udf("binary")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known, end = PartIds(spec), array("I", [end_id]).tobytes()
        parts_of = re.compile(PARTS).findall
        for texts in batches:
            yield pd.Series([b"".join(map(known.__getitem__, parts_of(t or ""))) + end for t in texts], dtype=object)

    return ids


def pack(
    docs: DataFrame,
    tokenizer_file: str,
    sequence_tokens: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
) -> DataFrame:
    """Cut every document into sequences whose lengths are powers of two.

    Returns one row per sequence: doc_id, start (the document's tokens before it), length,
    tokens (its ids as little-endian unsigned 32-bit integers), doc_tokens, sequence_id and
    offset (the piece's place in the sequence, always 0).  sequence_tokens must be a power of
    two.  A NULL or empty text gives one sequence that holds only end_id; repeated rows are
    packed again; other columns of docs are ignored.  The names of special tokens, such as
    <|endoftext|>, are ordinary text: a document can't end itself.
    """
    digits = sequence_tokens.bit_length() - 1
    if sequence_tokens != 1 << digits:
        raise ValueError("sequence_tokens must be a power of two")
    encoded = docs.select("doc_id", word_ids(tokenizer_file, end_id)(F.col("text")).alias("ids"))
    count = (F.octet_length("ids") / 4).cast("int")
    whole = F.shiftright(count, digits)
    # The full sequences, then a piece for each binary digit of what is left, longest first.
    starts = F.concat(
        F.transform(
            F.sequence(F.lit(0), whole),
            lambda i: F.struct((i * sequence_tokens).alias("start"), F.when(i < whole, sequence_tokens).otherwise(0).alias("length")),
        ),
        *[
            F.array(
                F.struct(
                    F.shiftleft(F.shiftright(count, k + 1), k + 1).alias("start"),
                    count.bitwiseAND(1 << k).alias("length"),
                )
            )
            for k in reversed(range(digits))
        ],
    )
    pieces = F.transform(
        F.filter(starts, lambda p: p["length"] > 0),
        lambda p: F.struct(
            p["start"].cast("long").alias("start"),
            p["length"].cast("long").alias("length"),
            F.substring(F.col("ids"), p["start"] * 4 + 1, p["length"] * 4).alias("tokens"),
        ),
    )
    return encoded.select("doc_id", count.cast("long").alias("doc_tokens"), F.inline(pieces)).select(
        "doc_id",
        "start",
        "length",
        "tokens",
        "doc_tokens",
        F.monotonically_increasing_id().alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
    )


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Store packed sequences in one folder per length, from which batches can be drawn."""
    sequences.write.partitionBy("length").parquet(path)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sequences of all documents, each with the CRC-32 of its ids instead of the ids."""
    packed = pack(table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"))
    return packed.select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
