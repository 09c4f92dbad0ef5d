"""Near-duplicate removal: MinHash bands propose, signatures prune step by step, full sets decide.

A document is the set of its runs of five words.  Two documents are copies if they share at least
three quarters of the runs that either has.

1. A signature of 200 minima in 40 bands finds candidates: at similarity 0.75 a pair shares some band
   with a probability of 0.99998.  Documents that share a band, directly or through others, form a
   cluster.
2. In a cluster, signatures are compared 40 minima at a time.  After each step a pair is dropped if
   the chance that it is still similar enough, given the agreements so far, is below ``MISS``.
3. Pairs that remain are compared by their full sets, unless they are known to be connected already.

Only links that connect something new leave a task, so a group of thousands of copies gives
thousands of rows, not millions.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.common import connected_components, stored
from tarmac.session import ship_library
from tarmac.sources.tables import read_table

WORDS_PER_RUN = 5
SIMILARITY_PERCENT = 75
BANDS, ROWS = 40, 5
#: Minima compared at a time, and the accepted chance of dropping a similar pair at each step.
STEP, MISS = 40, 1e-6
#: Runs of words in a block: clusters with more are compared block by block.
BLOCK_RUNS = 1_000_000

_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5,
                 0x85EBCA77C2B2AE63], np.uint64)
_RANDOM = np.random.default_rng(20)
_TIMES = _RANDOM.integers(0, 1 << 32, BANDS * ROWS, np.uint32) | np.uint32(1)
_PLUS = _RANDOM.integers(0, 1 << 32, BANDS * ROWS, np.uint32)

_word_hash = lru_cache(1 << 16)(xxhash.xxh3_64_intdigest)


def word_runs(text: bytes) -> np.ndarray:
    """Sorted distinct hashes of all runs of five words, A-Z in lower case.

    A shorter text is one run; a text without words has none.
    """
    words = text.lower().split()
    if len(words) < WORDS_PER_RUN:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))] if words else [], np.uint64)
    hashes = np.fromiter(map(_word_hash, words), np.uint64, len(words))
    n = len(hashes) - WORDS_PER_RUN + 1
    runs = sum(hashes[k:k + n] * _ODD[k] for k in range(WORDS_PER_RUN))
    return np.unique(runs ^ runs >> np.uint64(32))


def signature(runs: np.ndarray) -> np.ndarray:
    """Minima of 200 hash functions over a set that isn't empty."""
    values = runs.astype(np.uint32)
    out = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(values), 512):
        np.minimum(out, (values[at:at + 512, None] * _TIMES + _PLUS).min(0), out=out)
    return out


def bands(minima: np.ndarray) -> np.ndarray:
    """One hash for each band of a signature."""
    return np.array([xxhash.xxh3_64_intdigest(minima[b * ROWS:(b + 1) * ROWS].tobytes(), b) for b in range(BANDS)],
                    np.uint64).view(np.int64)


@lru_cache
def least_agreements(percent: int = SIMILARITY_PERCENT) -> list[int]:
    """For each step, with how many agreeing minima so far a pair is kept.

    With every similarity equally likely beforehand, the chance that a pair with m of n agreements
    has at least similarity t is that of at most m successes in n + 1 draws of probability t.
    """
    t, out = percent / 100, []
    for n in range(STEP, BANDS * ROWS + 1, STEP):
        chance, m = 0.0, -1
        while chance < MISS:
            m += 1
            chance += comb(n + 1, m) * t ** m * (1 - t) ** (n + 1 - m)
        out.append(m)
    return out


def new_links(ids: np.ndarray, sets: list[np.ndarray], first: int, percent: int = SIMILARITY_PERCENT) -> list[tuple[int, int]]:
    """Links between similar sets that connect what no earlier link connects.

    With ``first`` = 0 all pairs count; else only those of one of the ``first`` leading sets and one of
    the others.
    """
    minima = np.stack([signature(s) for s in sets])
    sizes = np.array([len(s) for s in sets])
    group = np.arange(len(ids))
    links = []
    for i in range(first or len(ids)):
        others = np.arange(first or i + 1, len(ids))
        fits = 100 * np.minimum(sizes[others], sizes[i]) >= percent * np.maximum(sizes[others], sizes[i])
        others = others[fits & (group[others] != group[i])]
        agreed = np.zeros(len(others), int)
        for step, least in enumerate(least_agreements(percent)):
            part = slice(step * STEP, (step + 1) * STEP)
            agreed += (minima[others, part] == minima[i, part]).sum(1)
            others, agreed = others[agreed >= least], agreed[agreed >= least]
        for j in others[np.argsort(-agreed, kind="stable")]:
            if group[j] != group[i]:
                common = np.isin(sets[i], sets[j], assume_unique=True, kind="sort").sum()
                if 100 * common >= percent * (sizes[i] + sizes[j] - common):
                    links.append((int(ids[i]), int(ids[j])))
                    group[group == group[j]] = group[i]
    return links


def _clusters(sets: DataFrame) -> DataFrame:
    """Groups of different sets that share bands: ``node, component``; sets that share none are left out."""
    keyed = sets.select("member", F.explode("bands").alias("band"))
    shared = keyed.groupBy("band").agg(F.min("member").alias("a"), F.max("member").alias("last")).where("a < last")
    return connected_components(keyed.join(shared.select("band", "a"), "band").select("a", F.col("member").alias("b")))


def copy_groups(docs: DataFrame) -> DataFrame:
    """Group of copies of every document: ``doc_id, n_shingles, component_id``.

    ``docs`` has ``doc_id, text``; other columns are ignored.  ``n_shingles`` is the number of distinct
    runs of words, ``component_id`` the smallest doc_id that links lead to, the document's own
    included.  Texts without words, NULL ones among them, link to nothing.  Rows that repeat a
    doc_id with another text are compared by themselves, and their groups meet in that document.
    A NULL doc_id is left out, as nothing can be told about it.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    ship_library(spark)
    texts = docs.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: dict[str, list] = {"doc_id": [], "size": [], "same": [], "bands": []}
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                runs = word_runs(text.as_py())
                if len(runs):
                    out["doc_id"].append(doc_id)
                    out["size"].append(len(runs))
                    out["same"].append(xxhash.xxh3_128_digest(runs.tobytes()))
                    out["bands"].append(bands(signature(runs)))
            yield pa.RecordBatch.from_pydict(out, pa.schema([
                ("doc_id", pa.int64()), ("size", pa.int64()), ("same", pa.binary()), ("bands", pa.list_(pa.int64()))]))

    described = stored(texts.mapInArrow(describe, "doc_id long, size long, same binary, bands array<long>"), "runs")
    # Documents with equal sets are one member, named after the smallest of them.
    sets = stored(described.groupBy("same").agg(F.min("doc_id").alias("member"), F.any_value("size").alias("size"),
                                                F.any_value("bands").alias("bands")), "sets")
    clusters = stored(_clusters(sets).join(sets.select(F.col("member").alias("node"), "size"), "node"), "clusters")
    blocks = clusters.groupBy("component").agg(F.ceil(F.sum("size") / BLOCK_RUNS).alias("blocks"))
    # Block x of a cluster meets itself and each other block once, as pair (low, high).
    x = F.pmod(F.xxhash64("node"), F.col("blocks"))
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda y: F.struct(
        F.least(F.col("x"), y).alias("low"), F.greatest(F.col("x"), y).alias("high")))
    placed = (clusters.join(blocks, "component").withColumn("x", x)
              .select(F.col("node").alias("doc_id"), "size", "component", "x", F.explode(pairs).alias("pair")))

    def runs_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "runs": pa.array(
                    [word_runs(t.as_py()).tobytes() for t in part.column("text")], pa.binary())})

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("x", "ascending"), ("doc_id", "ascending")])
        places = table.column("x").to_numpy()
        sets_here = [np.frombuffer(r.as_py(), np.uint64) for r in table.column("runs")]
        first = int((places == places[0]).sum())
        low, high = table.column("low")[0].as_py(), table.column("high")[0].as_py()
        found = [] if low != high and first == len(places) else new_links(
            table.column("doc_id").to_numpy(), sets_here, 0 if low == high else first)
        return pa.table({"a": pa.array([x[0] for x in found], pa.int64()), "b": pa.array([x[1] for x in found], pa.int64())})

    # Clusters grow with the documents, so they are never broadcast.
    candidates = texts.join(clusters.select(F.col("node").alias("doc_id")).hint("merge"), "doc_id", "left_semi")
    full = stored(candidates.mapInArrow(runs_of, "doc_id long, runs binary"), "full-sets")
    links = (placed.join(full, "doc_id").select("component", "x", "pair.low", "pair.high", "doc_id", "runs")
             .groupBy("component", "low", "high").applyInArrow(compare, "a long, b long"))
    # Equal sets are linked through their member, similar ones through the links found.
    equal = described.join(sets.select("same", "member"), "same").select(F.col("doc_id").alias("a"), F.col("member").alias("b"))
    found = connected_components(links.union(equal))
    sizes = described.groupBy("doc_id").agg(F.max("size").alias("n_shingles"))
    return (docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
            .join(sizes, "doc_id", "left").join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", F.coalesce("n_shingles", F.lit(0)).alias("n_shingles"),
                    F.coalesce("component", "doc_id").alias("component_id")))


def group_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group of copies of every document, and whether it is the one to keep: the smallest id of its group."""
    groups = copy_groups(read_table(spark, root, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
