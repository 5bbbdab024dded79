"""Byte-level BPE encoding and decoding by tree reduction.

The encoding of a long piece of text is put together from the encodings of its halves, down
to stretches of a few bytes.  Two neighbours are joined by encoding a small window around their
border anew.  The window grows until its first and last token fit their neighbours outside:
two tokens fit if the bytes of both together encode to exactly these two.  A sequence in which
all neighbours fit is the encoding of its bytes, so nothing further out can change.  Joining is
associative, and decoding is plain concatenation.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.common import table, tokenizer_path

#: How a text is cut before encoding; each match is encoded by itself.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Stretches up to this many bytes are encoded directly.
LEAF_BYTES = 24
#: Pieces and borders that a task remembers; the memory is emptied when full.
REMEMBERED = 300_000


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file (a base64 token and its rank on each line)."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


class TreeEncoder:
    """Encodes pieces of bytes by the ranks of a vocabulary that holds all single bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.fitting: dict[int, bool] = {}

    def merged(self, piece: bytes) -> list[bytes]:
        """The tokens of a short piece: the neighbours of lowest rank are merged, over and over."""
        rank = self.ranks.get
        parts = [piece[i : i + 1] for i in range(len(piece))]
        costs = [rank(piece[i : i + 2], NEVER) for i in range(len(piece) - 1)]
        while costs:
            best = min(costs)
            if best == NEVER:
                break
            i = costs.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del costs[i]
            if i:
                costs[i - 1] = rank(parts[i - 1] + parts[i], NEVER)
            if i < len(costs):
                costs[i] = rank(parts[i] + parts[i + 1], NEVER)
        return parts

    def fit(self, left: bytes, right: bytes) -> bool:
        """Whether the two tokens stay as they are beside each other."""
        pair = self.ranks[left] << 32 | self.ranks[right]
        found = self.fitting.get(pair)
        if found is None:
            if len(self.fitting) > REMEMBERED:
                self.fitting.clear()
            found = self.fitting[pair] = self.merged(left + right) == [left, right]
        return found

    def join(self, left: list[bytes], right: list[bytes]) -> list[bytes]:
        """The tokens of two neighbouring stretches together, from the tokens of each."""
        if not left or not right or self.fit(left[-1], right[0]):
            return left + right
        width = 1
        while True:
            a, b = max(0, len(left) - width), min(len(right), width)
            middle = self.merged(b"".join(left[a:] + right[:b]))
            if (a == 0 or self.fit(left[a - 1], middle[0])) and (b == len(right) or self.fit(middle[-1], right[b])):
                return left[:a] + middle + right[b:]
            width *= 2

    def encode(self, piece: bytes) -> list[bytes]:
        """The tokens of one piece; a piece that is a token of the vocabulary stays whole.

        A short piece is read from the left, always taking the longest token that fits the one
        before it, and going back where none does.  All neighbours fit in the end."""
        if piece in self.ranks:
            return [piece]
        if len(piece) > LEAF_BYTES:
            return self.reduce(piece)
        ranks, fit, tokens, start, end = self.ranks, self.fit, [], 0, len(piece) - 1
        while start < len(piece):
            while end > start:
                token = piece[start:end]
                if token in ranks and (not tokens or fit(tokens[-1], token)):
                    break
                end -= 1
            if end > start:
                tokens.append(token)
                start, end = end, len(piece)
            else:
                end = start - 1
                start -= len(tokens.pop())
        return tokens

    def reduce(self, piece: bytes) -> list[bytes]:
        """The merged tokens of a stretch, halved until the parts are short."""
        if len(piece) <= LEAF_BYTES:
            return self.merged(piece)
        half = len(piece) // 2
        return self.join(self.reduce(piece[:half]), self.reduce(piece[half:]))


NEVER = 1 << 60


class PieceIds(dict):
    """The ids of every piece of a text met so far; a new piece is encoded on first use."""

    def __init__(self, ranks: dict[bytes, int]):
        self.tree = TreeEncoder(ranks)

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        tokens = self.tree.encode(piece.encode("utf-8", "replace"))
        found = self[piece] = array("i", [self.tree.ranks[t] for t in tokens]).tobytes()
        return found


def encoder(rank_file: str, split_pattern: str = SPLIT_PATTERN) -> Callable[[Column], Column]:
    """A column function: text to its token ids (an empty array for NULL)."""
    ranks = read_ranks(rank_file)

    @F.pandas_udf("array<int>")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        import regex

        known, cut = PieceIds(ranks), regex.compile(split_pattern).findall
        for texts in batches:
            yield pd.Series(
                [np.frombuffer(b"".join(map(known.__getitem__, cut(t or ""))), dtype=np.int32) for t in texts], dtype=object
            )

    return encoded


def decoder(rank_file: str) -> Callable[[Column], Column]:
    """A column function: token ids to the bytes they stand for (NULL for NULL)."""
    tokens = {rank: token for token, rank in read_ranks(rank_file).items()}

    @F.pandas_udf("binary")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(
                [None if ids is None else b"".join([tokens[i] for i in ids.tolist()]) for ids in batch], dtype=object
            )

    return decoded


def encode(docs: DataFrame, rank_file: str) -> DataFrame:
    """doc_id and the token ids of every text; a NULL text counts as empty and has no ids.

    Repeated rows are encoded again; other columns of docs are ignored."""
    return docs.select("doc_id", encoder(rank_file)(F.col("text")).alias("ids"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token count and the digests of its ids and of the bytes decoded from them."""
    rank_file = tokenizer_path("byte_bpe_multi_50k.tiktoken")
    encoded = encode(table(spark, data_dir, "documents"), rank_file)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(decoder(rank_file)(F.col("ids")), 256).alias("decoded_sha256"),
    )
