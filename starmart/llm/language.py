"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1.  Three letters in a row are bound into one
vector: the vectors are rotated by their place and multiplied.  The sum of these vectors over
all letter triples of a text is its profile, and the sum over the unit profiles of a language's
texts is that language's prototype.  A text gets the language whose prototype has the highest
cosine with its profile.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.common import in_fold, passes, table

DIMENSIONS = 1024
#: Texts of a language that its prototype is fitted on, about; drawn by a hash of their ids.
FIT_TEXTS = 5_000
#: What a text without letters gets instead of a language.
UNKNOWN = "und"
#: From this length on, a text must resemble its language more than random letters would.
SURE_CHARS = 200
#: Letter triples whose vectors are held at once.
TRIPLES = 8192


def letter_vectors(letters: np.ndarray, dimensions: int) -> np.ndarray:
    """The +1/-1 vector of each code point, the same in every task."""
    return np.stack(
        [np.random.default_rng(int(c)).integers(0, 2, dimensions, dtype=np.int8) * 2 - 1 for c in letters]
    ).astype(np.float32)


def profiles(texts: list[str | None], dimensions: int = DIMENSIONS) -> np.ndarray:
    """The unit profile of each text, or zeros if it has no letter.

    Case does not matter, and whatever stands between two words counts as one space."""
    clean = [" ".join(letter_runs((t or "").lower())) for t in texts]
    clean = [f" {t} " if t else "" for t in clean]
    out = np.zeros((len(texts), dimensions), dtype=np.float32)
    codes = np.frombuffer("".join(clean).encode("utf-32-le", "replace"), dtype=np.uint32)
    if not len(codes):
        return out
    sizes = np.fromiter(map(len, clean), dtype=np.int64, count=len(clean))
    owner = np.repeat(np.arange(len(texts)), sizes)
    used = np.flatnonzero(np.bincount(codes))
    rank = np.zeros(used[-1] + 1, dtype=np.int64)
    rank[used] = np.arange(len(used))
    place, n = rank[codes], len(used)
    triple = (place[:-2] * n + place[1:-1]) * n + place[2:]
    whole = owner[:-2] == owner[2:]
    triple, owner = triple[whole], owner[:-2][whole]
    if n**3 <= 1 << 24:
        seen = np.bincount(triple, minlength=n**3) > 0
        distinct, column = np.flatnonzero(seen), (np.cumsum(seen) - 1)[triple]
    else:
        distinct, column = np.unique(triple, return_inverse=True)
    vectors = letter_vectors(used, dimensions)
    first, second = np.roll(vectors, 2, axis=1), np.roll(vectors, 1, axis=1)
    for start in range(0, len(distinct), TRIPLES):
        some = distinct[start : start + TRIPLES]
        bound = first[some // (n * n)] * second[some // n % n] * vectors[some % n]
        here = (column >= start) & (column < start + len(some)) if len(distinct) > TRIPLES else slice(None)
        cell = owner[here] * len(some) + column[here] - start
        counts = np.bincount(cell, minlength=len(texts) * len(some)).reshape(len(texts), len(some))
        out += counts.astype(np.float32) @ bound
    length = np.linalg.norm(out, axis=1, keepdims=True)
    return np.divide(out, length, out=out, where=length > 0)


WORDS = re.compile(r"[^\W\d_]+").findall


@cache
def letters_only() -> re.Pattern:
    """A pattern for runs of letters alone.  It also rules out what else word characters are besides
    letters and decimal digits: powers, fractions, Roman numerals.  That is slow, so only texts with such signs need it."""
    signs = "".join(c for c in map(chr, range(sys.maxunicode + 1)) if c.isalnum() and not c.isalpha() and not c.isdecimal())
    return re.compile(rf"[^\W\d_{signs}]+")


def letter_runs(text: str) -> list[str]:
    """The runs of letters in a text."""
    runs = WORDS(text)
    return runs if not runs or "".join(runs).isalpha() else letters_only().findall(text)


def prototypes(labelled: DataFrame, fit_texts: int = FIT_TEXTS, dimensions: int = DIMENSIONS) -> dict[str, np.ndarray]:
    """The prototype of every language in (doc_id, text, lang).

    Each language is fitted on about fit_texts of its texts, chosen by a hash of the id.  The
    result has one vector per language, however many texts there are."""
    counts = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return {}
    share = F.create_map(*[x for lang, n in counts.items() for x in (F.lit(lang), F.lit(min(1.0, fit_texts / n)))])
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("fit")), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000

    def bundled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for some in passes(list(batch["text"])):
                found, langs = profiles(list(batch["text"][some]), dimensions), batch["lang"][some].to_numpy()
                for lang in set(langs):
                    total[lang] = total.get(lang, 0) + found[langs == lang].sum(axis=0, dtype=np.float64)
        for lang, vector in total.items():
            yield pd.DataFrame({"lang": lang, "dimension": np.arange(dimensions), "value": vector})

    sums = (
        labelled.where(drawn)
        .select("text", "lang")
        .mapInPandas(bundled, "lang string, dimension int, value double")
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
    )
    out = {lang: np.zeros(dimensions) for lang in counts}
    for row in sums.collect():
        out[row["lang"]][row["dimension"]] = row["value"]
    return {lang: (v / np.linalg.norm(v)).astype(np.float32) for lang, v in sorted(out.items()) if v.any()}


def predictor(known: dict[str, np.ndarray], dimensions: int = DIMENSIONS) -> Callable[[Column], Column]:
    """A column function: text to a struct of lang and score, the cosine with the language's
    prototype (0 where it is negative).  A text without letters is UNKNOWN with score 0."""
    names = np.array([*known, UNKNOWN], dtype=object)
    matrix = np.stack([*known.values(), np.zeros(dimensions, dtype=np.float32)])

    @F.pandas_udf("lang string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        best, score = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
        for some in passes(list(texts)):
            found = profiles(list(texts[some]), dimensions)
            cosines = found @ matrix.T
            has = found.any(axis=1) & bool(known)
            best[some] = np.where(has, cosines[:, : max(1, len(known))].argmax(axis=1), len(names) - 1)
            score[some] = np.clip(cosines.max(axis=1), 0, 1)
        return pd.DataFrame({"lang": names[best], "score": score})

    return predicted


def identify(docs: DataFrame) -> DataFrame:
    """The most likely language of every document, learned from the documents' own lang.

    Texts whose id falls into the held-out fold (CRC-32 modulo 4 is 2), and those with a NULL
    lang, are never learned from; the prediction uses nothing but the text.  Returns one row
    for each row of docs: doc_id, held_out, lang_pred and score.  Empty texts and tables
    without labels give 'und'; other columns are ignored."""
    held_out = in_fold(F.col("doc_id"), 4, 2)
    known = prototypes(docs.where(~held_out & F.col("lang").isNotNull()).select("doc_id", "text", "lang"))
    return docs.select(
        "doc_id", held_out.alias("held_out"), predictor(known)(F.col("text")).alias("found")
    ).select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def drop_unrecognized(docs: DataFrame, sure_chars: int = SURE_CHARS) -> DataFrame:
    """The documents in one of the languages that docs has labels for, with all their columns.

    Rejected are texts without letters, and texts of sure_chars or more whose profile is as far
    from every language as random letters are.  Shorter texts have the benefit of the doubt.
    Without any labels, all texts with letters stay."""
    known = prototypes(docs.where(F.col("lang").isNotNull()).select("doc_id", "text", "lang"))
    if not known:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = predictor(known)(F.col("text"))
    least = F.when(F.length("text") < sure_chars, -1.0).otherwise(3 / DIMENSIONS**0.5)
    return docs.where((found["lang"] != UNKNOWN) & (found["score"] > least))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document."""
    return identify(table(spark, data_dir, "documents"))
