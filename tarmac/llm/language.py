"""Language identification by rank-order profiles of letter n-grams.

A language's profile lists its most frequent groups of one to three characters, most frequent first.
A document gets such a list too.  Its distance to a language is the sum over its n-grams of how many
places each is from where the language has it; n-grams that the profile lacks count as far out as
possible.  The nearest language wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.session import ship_library
from tarmac.sources.tables import read_table

#: Length of a profile, of languages and of documents.
PROFILE = 400
UNDETERMINED = "und"
#: N-grams that a task collects before it counts them, and counts that it holds per language.
_CHUNK, _MOST_COUNTS = 500_000, 500_000

_LETTER: np.ndarray | None = None


def _letters(text: str) -> np.ndarray:
    """Code points of the lower-cased text, every run of other characters than letters as one space."""
    global _LETTER
    if _LETTER is None:
        _LETTER = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), "<u4").astype(np.int64)
    letter = _LETTER[codes]
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    keep[0] = True
    return np.where(letter, codes, 32)[keep]


def ngrams(text: str) -> np.ndarray:
    """All n-grams of one to three characters, 21 bits a character; empty for a text without letters."""
    one = _letters(text)
    if len(one) < 2:
        return one[:0]
    two = one[:-1] << 21 | one[1:]
    three = two[:-1] << 21 | one[2:]
    return np.concatenate([one[one != 32], two, three])


def top_ngrams(text: str, size: int = PROFILE) -> np.ndarray:
    """The most frequent n-grams of a text, most frequent first, ties by code."""
    grams, counts = np.unique(ngrams(text), return_counts=True)
    return grams[np.argsort(-counts, kind="stable")[:size]]


class GramCounts:
    """Running counts of n-grams, in little memory however much text goes in."""

    def __init__(self):
        self.grams, self.n = np.empty(0, np.int64), np.empty(0, np.int64)
        self.waiting: list[np.ndarray] = []
        self.size = 0

    def add(self, grams: np.ndarray) -> None:
        self.waiting.append(grams)
        self.size += len(grams)
        if self.size > _CHUNK:
            self.merge()

    def merge(self) -> None:
        grams, n = np.unique(np.concatenate([self.grams[:0], *self.waiting]), return_counts=True)
        self.waiting, self.size = [], 0
        self.grams, at = np.unique(np.concatenate([self.grams, grams]), return_inverse=True)
        self.n = np.bincount(at, np.concatenate([self.n, n]), len(self.grams)).astype(np.int64)

    def rows(self, lang: str) -> pa.RecordBatch:
        self.merge()
        return pa.RecordBatch.from_pydict({"lang": [lang] * len(self.grams), "gram": self.grams, "n": self.n})


def learn_profiles(docs: DataFrame, size: int = PROFILE) -> dict[str, list[int]]:
    """Most frequent n-grams of each language, from all rows of ``docs`` that have a ``lang`` and a ``text``.

    Only ``size`` n-grams per language reach the driver.  No such rows give no profiles.
    """
    ship_library(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, GramCounts] = {}
        for batch in batches:
            for lang, text in zip(batch.column("lang"), batch.column("text")):
                held = totals.setdefault(lang.as_py(), GramCounts())
                held.add(ngrams(text.as_py()))
                if len(held.grams) > _MOST_COUNTS:
                    yield held.rows(lang.as_py())
                    del totals[lang.as_py()]
        for lang, held in totals.items():
            yield held.rows(lang)

    counts = (docs.where("lang is not null and text is not null").select("lang", "text")
              .mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = counts.withColumn("rank", rank).where(F.col("rank") <= size).groupBy("lang").agg(
        F.array_sort(F.collect_list(F.struct("rank", "gram"))).alias("grams"))
    return {r["lang"]: [g["gram"] for g in r["grams"]] for r in top.collect()}


def identify_language(docs: DataFrame, profiles: dict[str, list[int]], size: int = PROFILE) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs``, by its column ``text``; columns of these names are replaced.

    ``score`` is how much nearer the language is than the second nearest, from 0 (as near) to 1.
    Texts without letters, NULL ones and all texts if there are no profiles get ``und`` and 0.
    Equally near languages go by name.
    """
    ship_library(docs.sparkSession)
    langs = sorted(profiles)
    known = np.unique(np.concatenate([np.array(profiles[x], np.int64) for x in langs] or [np.empty(0, np.int64)]))
    ranks = np.full((len(known) + 1, len(langs)), -1, np.int64)  # the last row is for unknown n-grams
    for k, lang in enumerate(langs):
        ranks[np.searchsorted(known, profiles[lang]), k] = np.arange(len(profiles[lang]))

    def nearest(text: str | None) -> tuple[str, float]:
        grams = top_ngrams(text or "", size)
        if not len(grams) or not langs:
            return UNDETERMINED, 0.0
        at = np.searchsorted(known, grams)
        at[known[np.minimum(at, len(known) - 1)] != grams] = len(known)
        places = ranks[at]
        out = np.where(places < 0, size, np.abs(places - np.arange(len(grams))[:, None])).sum(0) / (size * len(grams))
        order = np.argsort(out, kind="stable")
        second = out[order[1]] if len(langs) > 1 else 1.0
        return langs[order[0]], float(1 - out[order[0]] / second) if second else 0.0

    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [nearest(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array([x[0] for x in found], pa.string()),
                 pa.array([x[1] for x in found], pa.float64())], names=[*kept, "lang_pred", "score"])

    fields = docs.select(*[F.col(f"`{c}`") for c in kept], F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return docs.mapInArrow(predict, fields)


def held_out(doc_id: str = "doc_id"):
    """True for the fifth of all documents, by checksum of the id, that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def predict_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from four fifths of them: ``doc_id, held_out, lang_pred, score``."""
    docs = read_table(spark, root, "documents")
    profiles = learn_profiles(docs.where(~held_out()))
    return identify_language(docs.select("doc_id", held_out().alias("held_out"), "text"), profiles).drop("text")
