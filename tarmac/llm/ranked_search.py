"""Exact ranked search: the documents that answer a text best, by the rare words that both share.

A document is a sparse vector with a value for each term, which grows with how often the term occurs and shrinks
with the document's length.  An item is a vector of its terms' weights, which are high for rare terms.  The score is
the inner product of both, in whole numbers.

Documents are read a few thousand at a time and dealt into a ball tree: each node has a centre and a radius that
holds all its documents, and along each term's axis the farthest that any of them reaches.  By these, no document of
a node can score above a bound.  An item visits the node with the highest bound first and stops when the best bound
left is below the score that its last hit has.  Bounds are worked out in floating point and rounded up; documents of
the visited leaves are scored exactly.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from heapq import heappop, heappush
from math import floor, log
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.common import stored, term_table
from tarmac.session import ship_library
from tarmac.sources.tables import read_table

TOP = 10
#: Documents of a leaf, and different terms that the items of a block ask for, about.
LEAF, BLOCK_TERMS = 128, 30_000
_TERMS = term_table(ascii_letters + digits)
_NO_ID = np.iinfo(np.int64).max


class Vectors:
    """Sparse vectors one after the other: ``terms`` and whole ``values``, the first of row i at ``starts[i]``."""

    def __init__(self, terms: np.ndarray, values: np.ndarray, sizes: np.ndarray):
        self.terms, self.values, self.sizes = terms, values, sizes
        self.starts = np.concatenate([[0], np.cumsum(sizes)])

    def in_order(self, order: np.ndarray) -> Vectors:
        sizes = self.sizes[order]
        at = np.repeat(self.starts[order] - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum())
        return Vectors(self.terms[at], self.values[at], sizes)

    def scores(self, first: int, last: int, weights: np.ndarray) -> np.ndarray:
        """Exact inner products of the rows from ``first`` to before ``last``."""
        part = slice(self.starts[first], self.starts[last])
        return np.add.reduceat(self.values[part] * weights[self.terms[part]], self.starts[first:last] - self.starts[first])


class BallTree:
    """Documents halved again and again along the line between two that are far apart.

    Node n has the children 2n + 1 and 2n + 2.  Both sides of the product take the root of a term's weight as a
    factor, which makes for small balls: common terms, in which documents differ most, weigh little.
    """

    def __init__(self, vectors: Vectors, weights: np.ndarray):
        rows, depth = len(vectors.sizes), 0
        while rows >> depth > LEAF:
            depth += 1
        self.scale = np.sqrt(weights)
        x = vectors.values * self.scale[vectors.terms]
        row, starts = np.repeat(np.arange(rows), vectors.sizes), vectors.starts[:-1]
        length = np.add.reduceat(x * x, starts)
        order, centres, radii, bounds = np.arange(rows), [], [], []
        for level in range(depth + 1):
            cuts = np.arange(2 ** level + 1) * rows // 2 ** level
            node = np.empty(rows, np.int64)
            node[order] = np.repeat(np.arange(2 ** level), np.diff(cuts))
            dot = lambda points: np.add.reduceat(x * points[node[row], vectors.terms], starts)
            centre = np.bincount(node[row] * len(weights) + vectors.terms, x, 2 ** level * len(weights)).reshape(2 ** level, -1)
            centre /= np.diff(cuts)[:, None]
            size = (centre * centre).sum(1)
            # The difference of large squares may be off by their rounding, which the last term covers.
            apart = np.maximum(length - 2 * dot(centre) + size[node], 0) + 1e-12 * (length + size[node])
            centres.append(centre)
            radii.append(np.sqrt(np.maximum.reduceat(apart[order], cuts[:-1])))
            bounds += zip(cuts[:-1].tolist(), cuts[1:].tolist())
            if level < depth:
                ends = []
                for _ in range(2):  # the document farthest from the centre, then the one farthest from that
                    far = order[np.lexsort((apart[order], node[order]))][cuts[1:] - 1]
                    point = np.zeros_like(centre)
                    own = np.isin(row, far)
                    point[node[row[own]], vectors.terms[own]] = x[own]
                    apart = length - 2 * dot(point)
                    ends.append(apart)
                order = order[np.lexsort(((ends[0] - ends[1])[order], node[order]))]
        self.order, self.ranges, self.leaves = order, bounds, 2 ** depth - 1
        self.centres, self.radii = np.concatenate(centres), np.concatenate(radii)
        self.vectors = vectors.in_order(order)
        self.weights, self.farthest = weights, self._farthest(vectors, node[row], depth)

    def _farthest(self, vectors: Vectors, leaf: np.ndarray, depth: int) -> np.ndarray:
        """The highest value of each term in each node; a node reaches as far as its children."""
        levels = [np.zeros((2 ** depth, len(self.scale)))]
        np.maximum.at(levels[0], (leaf, vectors.terms), vectors.values)
        for _ in range(depth):
            levels.append(np.maximum(levels[-1][::2], levels[-1][1::2]))
        return np.concatenate(levels[::-1])

    def bounds(self, terms: np.ndarray) -> np.ndarray:
        """For each node a number that no document in it can score above."""
        q = self.scale[terms]
        ball = self.centres[:, terms] @ q + self.radii * np.sqrt(q @ q)
        return np.minimum(ball, self.farthest[:, terms] @ self.weights[terms]) * (1 + 1e-9) + 1


class Hits:
    """The best documents so far for one item, best first."""

    def __init__(self, terms: np.ndarray, top: int):
        self.terms, self.top = terms, top
        self.ids, self.scores = np.empty(0, np.int64), np.empty(0, np.int64)

    def least(self) -> int:
        """What a document has to score to be among them."""
        return int(self.scores[-1]) if len(self.scores) == self.top else 1

    def search(self, tree: BallTree, ids: np.ndarray, weights: np.ndarray) -> None:
        """Visit the tree's nodes, highest bound first; ``ids`` are in the order of its documents."""
        asked = np.zeros(len(weights), np.int64)
        asked[self.terms] = weights[self.terms]
        bound = tree.bounds(self.terms).tolist()
        waiting = [(-bound[0], 0)]
        while waiting and -waiting[0][0] >= self.least():
            most, node = heappop(waiting)
            if node < tree.leaves:
                for child in (2 * node + 1, 2 * node + 2):
                    heappush(waiting, (max(most, -bound[child]), child))
                continue
            first, last = tree.ranges[node]
            scores = tree.vectors.scores(first, last, asked)
            good = np.flatnonzero(scores >= self.least())
            if len(good):
                scores, found = np.concatenate([self.scores, scores[good]]), np.concatenate([self.ids, ids[first:last][good]])
                best = np.lexsort((found, -scores))[:self.top]
                self.scores, self.ids = scores[best], found[best]


def _index(docs: DataFrame, places: dict[bytes, int]) -> DataFrame:
    """Each document's number of terms, and those of them in ``places`` with how often they occur."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, terms, times = [], [], []
            for text in batch.column("text"):
                words = text.as_py().translate(_TERMS).split()
                found = [(places[w], c) for w, c in Counter(words).items() if w in places]
                n.append(len(words))
                terms.append(np.array([f[0] for f in found], np.int32).tobytes())
                times.append(np.array([f[1] for f in found], np.int32).tobytes())
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "n": pa.array(n, pa.int64()),
                                              "terms": pa.array(terms, pa.binary()), "times": pa.array(times, pa.binary())})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")).where("text is not null")
    return stored(texts.mapInArrow(count, "doc_id long, n long, terms binary, times binary"), "term-index")


def _weights(index: DataFrame, documents: int, terms: int) -> np.ndarray:
    """The weight of each term, by the number of documents that have it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        within = np.zeros(terms, np.int64)
        for batch in batches:
            within += np.bincount(np.frombuffer(b"".join(batch.column("terms").to_pylist()), np.int32), minlength=terms)
        yield pa.RecordBatch.from_pydict({"term": np.flatnonzero(within), "documents": within[within > 0]})

    within = np.zeros(terms, np.int64)
    for term, n in index.select("terms").mapInArrow(count, "term long, documents long").groupBy("term").agg(F.sum("documents")).collect():
        within[term] = n
    return np.array([floor(1000 * log((2 * documents + 2) / (2 * int(n) + 1))) for n in within], np.int64)


def _search_block(docs: DataFrame, items: list[tuple[int, list[bytes]]], top: int) -> DataFrame:
    """Best documents for a block of items, given as a number and different terms each: ``item, rank, doc_id, score``."""
    places: dict[bytes, int] = {}
    asked = [(item, np.array([places.setdefault(t, len(places)) for t in terms], np.int64)) for item, terms in items]
    index = _index(docs, places)
    documents, all_terms = index.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = _weights(index, documents, len(places))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hits = [Hits(terms, top) for _, terms in asked]
        for batch in batches:
            terms, times = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.int32).astype(np.int64) for c in ("terms", "times"))
            sizes = np.array([len(t) // 4 for t in batch.column("terms").to_pylist()])
            length = np.array([10 + 90 * n * documents // all_terms for n in batch.column("n").to_pylist()])
            values = 1_000_000_000 * times // (1000 * times + 8 * np.repeat(length, sizes))
            tree = BallTree(Vectors(terms, values, sizes), weights)
            ids = batch.column("doc_id").to_numpy()[tree.order]
            for hit in hits:
                hit.search(tree, ids, weights)
        for (item, _), hit in zip(asked, hits):
            yield pa.RecordBatch.from_pydict({"item": np.full(len(hit.ids), item), "doc_id": hit.ids, "score": hit.scores})

    found = (index.where("length(terms) > 0").withColumn("doc_id", F.coalesce("doc_id", F.lit(_NO_ID)))
             .mapInArrow(search, "item long, doc_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= top).select(
        "item", "rank", F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"), "score")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents with the highest score above 0 for each item: ``item_id, rank, doc_id, score``.

    ``docs`` has ``doc_id, text`` and ``items`` has ``item_id, text``; other columns are ignored.  Terms are runs of
    letters, digits and characters beyond ASCII, A-Z in lower case.  Equal scores go by doc_id, a missing one last.
    Rows that repeat an id are searched, or found, one by one.  Texts that are NULL or have no terms find nothing and
    are never found, and empty tables give no rows.

    Items are searched in blocks, each of which reads the documents once and meets all of them.  A block asks for
    about ``BLOCK_TERMS`` different terms, or for those of a single longer item.
    """
    spark = docs.sparkSession
    ship_library(spark)

    def split(texts: pa.Array) -> pa.Array:
        return pa.array([sorted(set((t.as_py() or b"").translate(_TERMS).split())) for t in texts], pa.list_(pa.binary()))

    terms = items.select("item_id", F.arrow_udf(split, "array<binary>")(F.col("text").cast("binary")).alias("terms"))
    # Places on a scale of all items' terms, one after the other, tell the blocks apart.
    numbered = stored(terms.where("size(terms) > 0").withColumn("item", F.monotonically_increasing_id()), "items")
    blocks = -(-(numbered.agg(F.sum(F.size("terms"))).first()[0] or 0) // BLOCK_TERMS) or 1
    numbered = numbered.withColumn("block", F.pmod(F.xxhash64("item"), F.lit(blocks)))
    found = None
    for block in range(blocks):
        asked = [(r["item"], [bytes(t) for t in r["terms"]]) for r in numbered.where(F.col("block") == block).collect()]
        hits = _search_block(docs, asked, top)
        found = hits if found is None else found.union(hits)
    return found.join(numbered.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score")


def search_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that share most with each benchmark item: ``item_id, rank, doc_id, score``."""
    return rank_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
