"""Packing documents into batches of similar length.

All documents of a batch are padded to the longest length that its bucket allows.  The bucket
boundaries are chosen from the histogram of all lengths, by dynamic programming, so that the padding
is as small as this number of buckets permits.  Within a bucket, as many documents form a batch as
fit into its token budget.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.common import stored
from tarmac.llm.token_files import with_token_counts
from tarmac.session import ship_library
from tarmac.sources.tables import read_table

BUCKETS = 12
TOKEN_BUDGET = 16_384
#: Lengths up to this count one by one; above, in steps of this share, so the histogram stays small.
EXACT_UP_TO = 256
#: Documents that are numbered together, at least.
SECTION = 20_000


def _step(length: Column, token_budget: int) -> Column:
    """The length up to which documents of about this length are padded at least; within the budget if they are."""
    grain = F.greatest(F.lit(1), F.shiftright(F.pow(F.lit(2.0), F.floor(F.log2(F.greatest(length, F.lit(1))))).cast("long"), 7))
    step = F.when(length <= EXACT_UP_TO, length).otherwise(F.ceil(length / grain) * grain).cast("long")
    return F.when(length <= token_budget, F.least(step, F.lit(token_budget))).otherwise(step).cast("long")


def best_boundaries(lengths: np.ndarray, documents: np.ndarray, tokens: np.ndarray, buckets: int,
                    token_budget: int) -> list[int]:
    """Upper bounds of the buckets that need the least padding.

    ``lengths`` are the distinct lengths in ascending order, with the number of ``documents`` and of
    their ``tokens``.  No bucket holds lengths on both sides of ``token_budget``, even if that takes a
    second bucket where one was asked for.  ``cost[j]`` is the least padding of all lengths before the j-th.
    """
    n = len(lengths)
    docs_before = np.concatenate([[0], np.cumsum(documents)])
    tokens_before = np.concatenate([[0], np.cumsum(tokens)])
    cost = np.full(n + 1, np.inf)
    cost[0] = 0
    cuts = []
    within = int(np.searchsorted(lengths, token_budget, "right"))
    for _ in range(min(max(buckets, 2 if 0 < within < n else 1), n)):
        new, cut = np.full(n + 1, np.inf), np.zeros(n + 1, int)
        for j in range(1, n + 1):  # one bucket holds the lengths i to j - 1, for the best i
            padding = (docs_before[j] - docs_before[:j]) * lengths[j - 1] - (tokens_before[j] - tokens_before[:j])
            total = cost[:j] + padding
            if j > within:
                total[:within] = np.inf
            cut[j] = np.argmin(total)
            new[j] = total[cut[j]]
        cost = new
        cuts.append(cut)
    bounds, j = [], n
    for cut in reversed(cuts):
        bounds.append(int(lengths[j - 1]))
        j = cut[j]
    return bounds[::-1]


def pack_documents(docs: DataFrame, length: Column, buckets: int = BUCKETS, token_budget: int = TOKEN_BUDGET) -> DataFrame:
    """Add ``length, padded_length, batch, place`` to every document; columns of these names are replaced.

    ``docs`` has a ``doc_id``; ``length`` is an expression on its columns.  ``padded_length`` times the
    documents of a batch stays within ``token_budget``, except for a document that is longer by
    itself: it forms a batch of its own and is never cut.  ``place`` counts from 0 within a batch.
    Repeated documents are packed one by one.  A NULL length counts as 0.  An empty table gives none.

    The driver sees the histogram only, of a few hundred steps per doubling at most.  Documents are numbered where
    they are, without a shuffle, in sections of ``SECTION`` or more.  Each section may end in one batch per bucket
    that isn't full.
    """
    ship_library(docs.sparkSession)
    added = ["length", "padded_length", "batch", "place"]
    docs = docs.withColumn("_length", F.coalesce(length, F.lit(0)).cast("long")).drop(*added)
    histogram = sorted(docs.groupBy(_step(F.col("_length"), token_budget).alias("step")).agg(
        F.count("*").alias("documents"), F.sum("_length").alias("tokens")).collect())
    steps, counts, tokens = (np.array([r[k] for r in histogram], np.int64) for k in range(3))
    bounds = np.array(best_boundaries(steps, counts, tokens, buckets, token_budget) if histogram else [0])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        section, numbered = TaskContext.get().partitionId(), np.zeros(len(bounds), np.int64)
        for batch in batches:
            lengths = batch.column("_length").to_numpy()
            bucket = np.searchsorted(bounds, lengths)
            number = np.empty(len(bucket), np.int64)
            for b in np.unique(bucket):
                own = np.flatnonzero(bucket == b)
                number[own] = numbered[b] + np.arange(len(own))
                numbered[b] += len(own)
            fit = np.maximum(1, token_budget // np.maximum(bounds[bucket], 1))
            names = [f"{padded}-{section}-{n}" for padded, n in zip(bounds[bucket], number // fit)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(lengths), pa.array(bounds[bucket]), pa.array(names, pa.string()),
                 pa.array((number % fit).astype(np.int32))], names=[*kept, *added])

    kept = [c for c in docs.columns if c != "_length"]
    fields = docs.select(*[F.col(f"`{c}`") for c in kept], F.lit(0).cast("long").alias("length"), F.lit(0).cast("long").alias("padded_length"),
                         F.lit("").alias("batch"), F.lit(0).alias("place")).schema
    return docs.coalesce(max(1, int(counts.sum()) // SECTION)).mapInArrow(pack, fields)


def pack_texts(docs: DataFrame, kept: list[str]) -> DataFrame:
    """Pack documents by the number of tokens of their ``text``; of their columns, those ``kept`` stay.

    The counts are stored, as packing reads them twice and each text is to be encoded once.
    """
    counted = with_token_counts(docs).select("length", *[c for c in kept if c != "length"])
    return pack_documents(stored(counted, "token-counts"), F.col("length"))


def pack_all_documents(spark: SparkSession, root: str) -> DataFrame:
    """The batch of every document, by its number of tokens: ``doc_id, length, padded_length, batch, place``."""
    return pack_texts(read_table(spark, root, "documents").select("doc_id", "text"), ["doc_id"])
