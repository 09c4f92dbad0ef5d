"""Exact top-k search by inner product over vectors grouped by length.

An inner product is at most the product of both lengths, so long vectors give the high scores.
Vectors are dealt into buckets of similar length.  Every query first meets the bucket of the longest
ones; its k-th best score there is a score that any other candidate has to reach.  For another
bucket that score, divided by the lengths, becomes a least cosine.  Above 1 the bucket holds nothing
for the query.  If it is high, only vectors near the query in its largest coordinates can reach it;
if it is low, only the vector's length is tested.  Products of what remains are then worked out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.common import stored
from tarmac.session import ship_library
from tarmac.sources.tables import read_table

#: Vectors of a bucket and queries of a block: what one task holds at a time.
BUCKET, BLOCK = 16_384, 4_096
#: From this least cosine on, coordinates are tested rather than lengths, so many of them.
COORDINATES_FROM, COORDINATES = 0.5, 3


def _near_coordinates(unit: np.ndarray, query: np.ndarray, cosine: float) -> np.ndarray:
    """Which unit vectors can reach the least cosine, by the query's largest coordinates."""
    keep = np.ones(len(unit), bool)
    for f in np.argsort(-np.abs(query))[:COORDINATES]:
        q = query[f]
        room = np.sqrt(max(0.0, (1 - cosine ** 2) * (1 - q ** 2)))
        low = -1.0 if q <= -cosine else q * cosine - room
        high = 1.0 if q >= cosine else q * cosine + room
        keep &= (unit[:, f] >= low - 1e-9) & (unit[:, f] <= high + 1e-9)
    return keep


def _best(queries: dict, items: dict, k: int) -> dict[str, list]:
    """The k best items of one bucket for each query, as far as they reach its least score."""
    out: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
    order = np.argsort(-items["length"], kind="stable")
    ids, vectors, length = items["vec_id"][order], items["vector"][order], items["length"][order]
    unit = vectors / np.maximum(length, 1e-300)[:, None]
    exact_in_double = length[0] * max(queries["length"].max(), 1.0) < 2.0 ** 52
    for query_id, q, size, least in zip(*(queries[c] for c in ("vec_id", "vector", "length", "least"))):
        keep = np.arange(len(ids))
        if np.isfinite(least) and least > 0:
            if size == 0:
                continue
            cosine = (least - 0.5) / (size * length[0]) if length[0] else 2.0  # scores are integers
            if cosine > 1:
                continue
            if cosine >= COORDINATES_FROM:
                keep = np.flatnonzero(_near_coordinates(unit, q / size, cosine))
            else:
                keep = keep[:np.searchsorted(-length, -(least - 0.5) / size, "right")]
        keep = keep[ids[keep] != query_id]
        scores = vectors[keep] @ q if exact_in_double else np.array(
            [sum(int(x) * int(y) for x, y in zip(v, q)) for v in vectors[keep]], object)
        reach = scores >= least
        keep, scores = keep[reach], scores[reach]
        if len(keep) > k:
            close = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
            keep, scores = keep[close], scores[close]
        first = np.lexsort((ids[keep], -scores))[:k]
        out["query_id"] += [query_id] * len(first)
        out["vec_id"] += ids[keep][first].tolist()
        out["score"] += [int(s) for s in scores[first]]
    return out


def top_products(vectors: DataFrame, is_query: str, k: int = 5) -> DataFrame:
    """The k vectors with the largest inner product for each query, the query itself left out.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers; ``is_query`` is a condition
    on ``vec_id``.  Returns ``query_id, rank, vec_id, score``, ranks from 1, ties to the smaller
    vec_id; fewer ranks where there are fewer vectors.  NULL vectors, vectors with a NULL, those without
    a vec_id and those of another number of components than most have take no part.  Rows that repeat
    a vec_id are candidates one by one, but never for their own id.  An empty table gives no rows.
    """
    ship_library(vectors.sparkSession)
    valid = vectors.where("vec_id is not null and vector is not null and not exists(vector, x -> x is null)").select(
        "vec_id", F.transform("vector", lambda x: x.cast("double")).alias("vector"))
    widths = valid.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n")
    width = (widths.first() or [0])[0]
    valid = valid.where(F.size("vector") == width).withColumn(
        "length", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)))
    # Ranges of length, equal lengths spread by id: about as many vectors in each, however many are alike.
    wanted = max(1, -(-valid.count() // BUCKET))
    valid = stored(valid.repartitionByRange(wanted, F.desc("length"), F.xxhash64("vec_id"))
                   .withColumn("bucket", F.spark_partition_id()), "length-buckets")
    longest = valid.groupBy("bucket").agg(F.max("length").alias("longest"))  # one row per bucket
    last_bucket = valid.agg(F.max("bucket")).first()[0] or 0
    queries = valid.where(is_query)
    blocks = max(1, -(-queries.count() // BLOCK))
    queries = queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))

    def arrays(table: pa.Table) -> dict:
        flat = table.column("vector").combine_chunks().flatten().to_numpy()
        return {c: table.column(c).to_numpy() for c in table.column_names if c != "vector"} | {
            "vector": flat.reshape(table.num_rows, -1)}

    def compare(asked: pa.Table, among: pa.Table) -> pa.Table:
        schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])
        if not asked.num_rows or not among.num_rows:
            return schema.empty_table()
        return pa.Table.from_pydict(_best(arrays(asked), arrays(among), k), schema)

    def meet(asked: DataFrame, first: int, last: int) -> DataFrame:
        """Queries against buckets ``first`` to ``last``: the few queries travel, in blocks, to every bucket."""
        sent = asked.select("vec_id", "vector", "length", "least", "block",
                            F.explode(F.sequence(F.lit(first), F.lit(last))).alias("bucket"))
        # A query stays away from buckets whose longest vector can't reach its least score; scores are whole numbers.
        reach = F.col("length") * F.col("longest") * (1 + 1e-9) + 0.5 >= F.col("least")
        sent = sent.join(longest, "bucket").where(reach).drop("longest")
        sent = sent.toDF(*sent.columns)  # columns of their own, as both sides come from one table
        among = valid.where(F.col("bucket").between(first, last)).select(
            "vec_id", "vector", "length", "bucket",
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"))
        return sent.groupBy("bucket", "block").cogroup(among.groupBy("bucket", "block")).applyInArrow(
            compare, "query_id long, vec_id long, score long")

    found = stored(meet(queries.withColumn("least", F.lit(float("-inf"))), 0, 0), "longest")
    if last_bucket:
        least = found.groupBy("query_id").agg(F.min("score").alias("kth"), F.count("*").alias("n"))
        bounded = queries.join(least, queries.vec_id == least.query_id, "left").withColumn(
            "least", F.when(F.col("n") == k, F.col("kth").cast("double")).otherwise(float("-inf")))
        found = found.union(meet(bounded, 1, last_bucket))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others, in steps of 1/256.

    Embeddings with a NULL or non-finite component take no part.
    """
    finite = "embedding is not null and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = read_table(spark, root, "embeddings").where(finite).select("vec_id", steps.alias("vector"))
    return top_products(vectors, "vec_id % 50 = 0")
