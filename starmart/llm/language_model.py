"""Log-probabilities of texts under a log-bilinear neural language model.

Tokens fall into classes: each of the most frequent ones is a class of its own, the others
share one by their ending.  The probability of a token is that of its class, given the text
before it, times the share of the token in its class.  The log-bilinear model predicts the
vector of the next class as a weighted sum of the vectors of the classes before it, and a
softmax over all classes makes the result a proper distribution.  It is trained with
noise-contrastive estimation, which tells real next classes from drawn ones and never needs
that softmax.

Token counts cover all learning texts.  Every task trains on its own texts from a common start
and the models are averaged, weighted by what they have seen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.common import in_fold, passes, table
from starmart.llm.shingles import TOKEN_BYTE, runs_of
from starmart.session import checkpoint_root

#: Classes of single tokens, and classes by ending; the last of these takes the rare endings.
SINGLE, ENDINGS = 128, 128
CLASSES = SINGLE + ENDINGS
#: The class that stands for the time before a text begins.
BEFORE = CLASSES
DIMENSIONS = 24
#: The last classes, each with weights of its own, and the window whose mean is one more input.
RECENT, WINDOW = 3, 16
NOISE, BATCH, RATE = 32, 2048, 0.1
#: Texts of the common start, about.
START_TEXTS = 1_000
#: Tokens with at least this share of all are looked up in a list sent to every task, which
#: therefore has a million entries at most.  The others are joined.
LISTED_SHARE = 1e-6

#: The end of a text counts as a token.
END = np.uint64(0)


def tokens_of(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The tokens of all texts as hashes, each text's first token as an index (one more than
    texts), and the tokens' endings."""
    found, first, ending = runs_of([(t or "").encode("utf-8", "replace").lower() for t in texts], TOKEN_BYTE)
    return np.insert(found, first[1:], END), first + np.arange(len(first)), np.insert(ending, first[1:], 0)


def running(rows: np.ndarray) -> np.ndarray:
    """The sums of the first 0, 1, 2, ... rows."""
    out = np.zeros((len(rows) + 1, rows.shape[1]), dtype=np.float32)
    np.cumsum(rows, axis=0, out=out[1:])
    return out


def add_by_class(totals: np.ndarray, classes: np.ndarray, rows: np.ndarray) -> None:
    """Add each row to the total of its class."""
    order = np.argsort(classes, kind="stable")
    found, start = np.unique(classes[order], return_index=True)
    totals[found] += np.add.reduceat(rows[order], start, axis=0)


class LogBilinear:
    """The weights as one flat array, with views of its parts."""

    def __init__(self, flat: np.ndarray):
        self.flat = flat
        sizes = [((CLASSES + 1) * DIMENSIONS), CLASSES * DIMENSIONS, CLASSES, (RECENT + 1) * DIMENSIONS]
        given, predicted, bias, context = np.split(flat, np.cumsum(sizes)[:-1])
        self.given = given.reshape(-1, DIMENSIONS)
        self.predicted = predicted.reshape(-1, DIMENSIONS)
        self.bias, self.context = bias, context.reshape(-1, DIMENSIONS)

    @staticmethod
    def fresh(shares: np.ndarray) -> LogBilinear:
        random = np.random.default_rng(7)
        size = (2 * CLASSES + 1 + RECENT + 1) * DIMENSIONS + CLASSES
        model = LogBilinear(random.normal(0, 0.1, size).astype(np.float32))
        model.bias[:] = np.log(shares)
        model.context[:] = 1 / (RECENT + 1)
        return model

    def inputs(self, classes: np.ndarray, begin: np.ndarray, at: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """For neighbouring tokens: the vectors of each of the RECENT tokens before them and the mean
        of their windows, and the windows' lengths.  begin holds the start of each token's text."""
        low, first = max(0, at[0] - WINDOW), begin[at]
        vectors = self.given[classes[low : at[-1] + 1]]
        recent = []
        for j in range(1, RECENT + 1):
            before = vectors[np.maximum(at - j - low, 0)]
            before[at - j < first] = self.given[BEFORE]
            recent.append(before)
        start = np.maximum(first, at - WINDOW)
        length = np.maximum(at - start, 1)[:, None].astype(np.float32)
        window = running(vectors)
        return [*recent, (window[at - low] - window[start - low]) / length], length

    def train(self, classes: np.ndarray, first: np.ndarray, shares: np.ndarray, seen: LogBilinear, random) -> int:
        """One pass over all tokens of some texts with AdaGrad; seen holds the squared gradients so far.

        A batch is a run of neighbouring tokens, so the vectors before it serve all of them: sums of
        windows, and of what comes back to each place, are differences of running sums."""
        begin, end = np.repeat(first[:-1], np.diff(first)), np.repeat(first[1:], np.diff(first))
        for k in random.permutation(np.arange(0, len(classes), BATCH)):
            at = np.arange(k, min(k + BATCH, len(classes)))
            inputs, length = self.inputs(classes, begin, at)
            hidden = sum(v * c for v, c in zip(inputs, self.context))
            target, noise = classes[at], random.choice(CLASSES, NOISE, p=shares)
            # Log-odds that a class was real and not one of NOISE drawn ones.
            real = (hidden * self.predicted[target]).sum(axis=1) + self.bias[target] - np.log(NOISE * shares[target])
            drawn = hidden @ self.predicted[noise].T + (self.bias[noise] - np.log(NOISE * shares[noise])).astype(np.float32)
            missed = (1 / (1 + np.exp(real)))[:, None].astype(np.float32)
            taken = -1 / (1 + np.exp(-drawn))
            pull = missed * self.predicted[target] + taken @ self.predicted[noise]
            gradient = LogBilinear(np.zeros_like(self.flat))
            low = max(0, k - WINDOW)
            region = np.arange(low, at[-1] + 1)
            add_by_class(gradient.predicted, target, missed * hidden)
            add_by_class(gradient.bias[:, None], target, missed)
            np.add.at(gradient.predicted, noise, taken.T @ hidden)
            np.add.at(gradient.bias, noise, taken.sum(axis=0))
            # What each place gets back from the windows that it is in, and from the places just after it.
            shared = np.zeros((len(region), DIMENSIONS), dtype=np.float32)
            shared[at - low] = pull * self.context[RECENT] / length
            shared = running(shared)
            last = np.minimum(np.minimum(region + WINDOW + 1, end[region]), at[-1] + 1)
            back = shared[last - low] - shared[region + 1 - low]
            for j in range(1, RECENT + 1):
                own, inside = pull * self.context[j - 1], at - j >= begin[at]
                back[at[inside] - j - low] += own[inside]
                gradient.given[BEFORE] += own[~inside].sum(axis=0)
            add_by_class(gradient.given, classes[region], back)
            for j, v in enumerate(inputs):
                gradient.context[j] = (pull * v).sum(axis=0)
            gradient.flat /= len(at)
            seen.flat += gradient.flat**2
            self.flat += RATE * gradient.flat / np.sqrt(seen.flat + 1e-8)
        return len(classes)

    def scores(self, classes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The natural log-probability of the class of every token, given those before it."""
        out, begin = np.empty(len(classes), dtype=np.float32), np.repeat(first[:-1], np.diff(first))
        across = np.ascontiguousarray(self.predicted.T)
        # The logits of one step stay in a core's cache.
        for k in range(0, len(classes), 512):
            at = np.arange(k, min(k + 512, len(classes)))
            hidden = sum(v * c for v, c in zip(self.inputs(classes, begin, at)[0], self.context))
            logits = hidden @ across
            logits += self.bias
            logits -= logits.max(axis=1, keepdims=True)
            real = logits[at - k, classes[at]]
            out[at] = real - np.log(np.exp(logits, out=logits).sum(axis=1))
        return out.astype(np.float64)


class Vocabulary:
    """Token counts that fit into every task: the listed tokens, and totals of all classes."""

    def __init__(self, counts: DataFrame):
        """counts: token, ending and n of every token of the learning texts."""
        total = counts.agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).first()
        self.tokens, self.kinds = total["n"] or 0, total["kinds"]
        listed = counts.where(F.col("n") >= max(1, self.tokens * LISTED_SHARE)).toPandas()
        listed = listed.sort_values(["n", "token"], ascending=[False, True])
        single = listed.head(SINGLE)
        endings = (
            counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).toPandas().set_index("ending")
        )
        endings = endings.sub(single.groupby("ending")["n"].agg(n="sum", kinds="count"), fill_value=0)
        endings = endings.sort_values(["n", "kinds"], ascending=False, kind="stable")
        self.class_of_ending = np.full(1 << 16, CLASSES - 1, dtype=np.int64)
        common = endings.index[: ENDINGS - 1].to_numpy(dtype=np.int64)
        self.class_of_ending[common] = SINGLE + np.arange(len(common))
        n, kinds = np.zeros(CLASSES), np.zeros(CLASSES)
        n[: len(single)] = single["n"]
        of = self.class_of_ending[endings.index.to_numpy(dtype=np.int64)]
        np.add.at(n, of, endings["n"].to_numpy(dtype=float))
        np.add.at(kinds, of, endings["kinds"].to_numpy(dtype=float))
        self.shares = (n + 0.5) / (n + 0.5).sum()
        #: What the counts of a class are divided by: unseen tokens of it count as one more kind.
        self.class_size = n + 0.5 * (kinds + 1)
        own = np.append(np.arange(len(single)), np.full(len(listed) - len(single), -1))
        order = np.argsort(listed["token"].to_numpy().view(np.uint64))
        self.listed = listed["token"].to_numpy().view(np.uint64)[order]
        self.counts, self.own_class = listed["n"].to_numpy()[order], own[order]

    def find(self, tokens: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The class of every token, and its count if it is listed, else 0."""
        if not len(self.listed):
            return self.class_of_ending[endings], np.zeros(len(tokens), dtype=np.int64)
        at = np.minimum(np.searchsorted(self.listed, tokens), len(self.listed) - 1)
        known = self.listed[at] == tokens
        own = np.where(known, self.own_class[at], -1)
        return np.where(own >= 0, own, self.class_of_ending[endings]), np.where(known, self.counts[at], 0)


def count_tokens(texts: DataFrame) -> DataFrame:
    """How often each token occurs in all texts: token, ending and n."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = []
            for some in passes(list(batch["text"])):
                found, _, endings = tokens_of(list(batch["text"][some]))
                distinct, at, n = np.unique(found, return_index=True, return_counts=True)
                parts.append(pd.DataFrame({"token": distinct.view(np.int64), "ending": endings[at].astype(np.int32), "n": n}))
            if parts:
                yield pd.concat(parts).groupby("token", as_index=False).agg({"ending": "min", "n": "sum"})

    rows = texts.select("text").mapInPandas(counted, "token long, ending int, n long")
    return rows.groupBy("token").agg(F.min("ending").alias("ending"), F.sum("n").alias("n"))


def fit(texts: DataFrame, words: Vocabulary, start: np.ndarray | None = None) -> np.ndarray:
    """The average of the models that the tasks train, each on its own texts."""
    begin = LogBilinear.fresh(words.shares).flat if start is None else start

    def trained(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model, seen = LogBilinear(begin.copy()), LogBilinear(np.full_like(begin, 0 if start is None else 1e-2))
        random, n = np.random.default_rng(7), 0
        for batch in batches:
            for some in passes(list(batch["text"])):
                found, first, endings = tokens_of(list(batch["text"][some]))
                for _ in range(12 if start is None else 1):
                    n += model.train(words.find(found, endings)[0], first, words.shares, seen, random)
        if n:
            yield pd.DataFrame({"place": np.arange(len(begin) + 1), "value": np.append(model.flat * np.float64(n), n)})

    rows = texts.select("text").mapInPandas(trained, "place int, value double")
    sums = rows.groupBy("place").agg(F.sum("value").alias("value")).toPandas().sort_values("place")["value"].to_numpy()
    return (sums[:-1] / sums[-1]).astype(np.float32) if len(sums) else begin


def score(docs: DataFrame) -> DataFrame:
    """Score every text, learning from the texts outside of the held-out fold (CRC-32 of the id
    modulo 5 is 1).

    Returns one row for each row of docs: doc_id, held_out, n_tokens (with one for the end of the
    text), n_known (those that the learning texts have), train_tokens, base_score (the log10
    probability by smoothed token counts alone) and score (by the model).  A NULL text counts
    as empty; with nothing to learn from, all tokens are unknown.  Other columns are ignored."""
    checkpoint_root(docs.sparkSession)
    held_out = in_fold(F.col("doc_id"), 5, 1)
    learning = docs.where(~held_out).select("doc_id", "text")
    counts = count_tokens(learning).checkpoint()
    words = Vocabulary(counts)
    share = min(1.0, START_TEXTS / max(1, learning.count()))
    first = learning.where(F.pmod(F.xxhash64("doc_id", F.lit("start")), F.lit(1_000_000)) < int(share * 1_000_000))
    weights = fit(learning, words, fit(first.repartition(1), words))

    @F.pandas_udf("n_tokens long, n_known long, listed double, single double, classes double, rare array<long>")
    def scored(texts: pd.Series) -> pd.DataFrame:
        model, out = LogBilinear(weights), []
        for some in passes(list(texts)):
            found, first, endings = tokens_of(list(texts[some]))
            classes, n = words.find(found, endings)
            likely = model.scores(classes, first) / np.log(10)
            many = np.where(n > 0, np.log10(n + 0.5), 0)
            alone = classes < SINGLE
            likely -= np.where(alone, 0, np.log10(words.class_size[classes]))
            rare = np.flatnonzero(n == 0)
            sums = [np.add.reduceat(x, first[:-1]) for x in ((n > 0).astype(np.int64), many, np.where(alone, many, 0), likely)]
            cuts = np.searchsorted(rare, first[1:-1])
            frame = pd.DataFrame(dict(zip(["n_known", "listed", "single", "classes"], sums)))
            frame.insert(0, "n_tokens", np.diff(first))
            frame["rare"] = pd.Series(np.split(found[rare].view(np.int64), cuts), dtype=object)
            out.append(frame)
        return pd.concat(out, ignore_index=True)

    rows = docs.select(F.monotonically_increasing_id().alias("row_id"), "doc_id", scored(F.col("text")).alias("s"))
    rows = rows.select("row_id", "doc_id", "s.*").checkpoint()
    rare = rows.select("row_id", F.explode("rare").alias("token")).join(counts.select("token", "n"), "token", "left")
    found = rare.groupBy("row_id").agg(
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("joined"), F.count("n").alias("more")
    )
    joined, size = F.coalesce("joined", F.lit(0.0)), float(np.log10(words.tokens + 0.5 * (words.kinds + 1)))
    return rows.drop("rare").join(found, "row_id", "left").select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(words.tokens).cast("long").alias("train_tokens"),
        (F.col("listed") + joined - F.col("n_tokens") * size).alias("base_score"),
        (F.col("classes") + F.col("listed") - F.col("single") + joined).alias("score"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of every document's text."""
    return score(table(spark, data_dir, "documents"))
