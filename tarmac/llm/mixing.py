"""Mixing sources to target weights by pivotal dependent rounding.

A source that should give 1.3 times its words gives every document once and has to choose documents
for the remaining 0.3.  Drawing documents independently would miss the target by chance.  Here two
documents at a time exchange words at random, without changing their sum, until one of them is
either taken whole or left out; the other goes on to the next exchange.  All documents keep their
expected number of copies, and a source misses its target by less than one document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.common import stored, word_count
from tarmac.sources.tables import read_table

WEIGHTS = (5.0, 2.0, 1.0)
TOTAL_SHARE = 1.5
MAX_COPIES = 2
#: Documents that one step of the reduction tree combines into a single open one.
FAN_IN = 500


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, total_share: float = TOTAL_SHARE,
                   max_copies: int = MAX_COPIES) -> DataFrame:
    """Words that each source gives to the mix.

    ``sizes`` has one row per source: ``source, source_size``.  Sources in code-point order, NULL
    last, take the weights in turn and share ``total_share`` of all words.  A target stops at
    ``max_copies`` times its source; what is left is shared again by weight among the others.
    The windows run over one row per source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.row_number().over(order) - 1) % len(weights) + 1)
    rows = sizes.withColumn("weight", weight).withColumn("most", F.col("source_size") * float(max_copies))
    # With sources ordered by the level at which they are full, the level is found where it no longer fills one.
    every = Window.partitionBy()
    full_first = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = full_first.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(every) * total_share - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    rows = rows.withColumn("level", left / open_weight)
    level = F.max(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))).over(every)
    return rows.select("source", "source_size",
                       F.coalesce(F.least("most", level * F.col("weight")), F.col("most")).alias("target"))


def _uniform(*parts: Column) -> Column:
    """A repeatable number in [0, 1) for the given values."""
    return F.pmod(F.xxhash64(*parts), F.lit(1 << 52)) / float(1 << 52)


def _exchange(state: Column, new: Column, seed: int) -> Column:
    """Let the open document and the next one exchange words until one of them is decided."""
    held = state["open"]
    gain = F.least(held["weight"] - held["words"], new["words"])
    loss = F.least(held["words"], new["weight"] - new["words"])
    gains = _uniform(F.lit(seed), held["doc_id"], new["doc_id"], held["weight"], new["weight"]) * (gain + loss) < loss

    def unit(u: Column, moved: Column) -> Column:
        return F.struct(u["weight"].alias("weight"), u["doc_id"].alias("doc_id"), u["size"].alias("size"),
                        (u["words"] + moved).alias("words"))

    def step(decided: Column, extra: int, still_open: Column) -> Column:
        row = F.struct(decided["doc_id"].alias("doc_id"), decided["size"].alias("size"), F.lit(extra).alias("extra"))
        return F.struct(still_open.alias("open"), F.concat(state["done"], F.array(row)).alias("done"))

    return (F.when(held.isNull(), F.struct(new.alias("open"), state["done"].alias("done")))
            .when(gains & (held["weight"] - held["words"] <= new["words"]), step(held, 1, unit(new, -gain)))
            .when(gains, step(new, 0, unit(held, gain)))
            .when(held["words"] <= new["weight"] - new["words"], step(held, 0, unit(new, loss)))
            .otherwise(step(new, 1, unit(held, -loss))))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, total_share: float = TOTAL_SHARE,
                max_copies: int = MAX_COPIES, seed: int = 17) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` has ``doc_id, source, text``; other columns are ignored.  Returns one row per document
    and source: ``doc_id, source, size, source_size, target, copies`` with ``copies`` from 0 to
    ``max_copies``.  Rows that repeat a doc_id within a source are decided together and their words
    add up.  Documents without words (NULL or blank text) are decided like documents of one word.
    NULL sources form a source of their own.  An empty table gives an empty result.

    Groups of about ``FAN_IN`` documents are reduced to one open document each, the open ones form
    the next level of the tree, and the last open document of a source is decided by one draw.
    Large documents meet first, so that the one left open is small.
    """
    units = docs.select("doc_id", "source", word_count(F.col("text")).alias("size")).groupBy("source", "doc_id").agg(
        F.sum("size").alias("size"))
    units = stored(units, "mix-sizes")
    sizes = units.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    largest = sizes.agg(F.max("documents")).first()[0] or 0
    targets = source_targets(sizes, weights, total_share, max_copies).join(
        sizes.select(F.col("source").alias("_source"), "documents"), F.col("source").eqNullSafe(F.col("_source")))
    ratio = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    targets = stored(targets.select(
        F.col("source").alias("_source"), "source_size", "target", "documents",
        F.floor(ratio).cast("int").alias("whole"), (ratio - F.floor(ratio)).alias("part")), "mix-targets")

    of_source = ["source", "source_size", "target", "whole", "documents"]
    weight = F.greatest(F.col("size"), F.lit(1)).cast("double")
    level = units.join(targets, F.col("source").eqNullSafe(F.col("_source"))).select(
        *of_source, F.struct(weight.alias("weight"), "doc_id", "size", (weight * F.col("part")).alias("words"))
        .alias("unit"))
    nothing = F.from_json(F.lit('{"done": []}'), (
        "struct<open: struct<weight: double, doc_id: bigint, size: bigint, words: double>, "
        "done: array<struct<doc_id: bigint, size: bigint, extra: int>>>"))
    decided, groups, depth = [], 1, 0
    while depth == 0 or groups > 1:
        depth += 1
        groups = -(-largest // FAN_IN ** depth)
        group = F.pmod(F.xxhash64(F.col("unit.doc_id"), F.lit(depth)), F.ceil(F.col("documents") / FAN_IN ** depth))
        state = F.aggregate(F.reverse(F.array_sort(F.collect_list("unit"))), nothing,
                            lambda s, u: _exchange(s, u, seed))
        level = stored(level.groupBy(*of_source, group.alias("group")).agg(state.alias("state")), "mix-level")
        decided.append(level.select(*of_source, F.inline("state.done")))
        level = level.select(*of_source, F.col("state.open").alias("unit"))
    last = (_uniform(F.lit(seed), F.col("unit.doc_id")) * F.col("unit.weight") < F.col("unit.words")).cast("int")
    out = level.select(*of_source, "unit.doc_id", "unit.size", last.alias("extra"))
    for rows in decided:
        out = out.union(rows)
    return out.select("doc_id", "source", "size", "source_size", "target", (F.col("whole") + F.col("extra"))
                      .alias("copies"))


def take_mix(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The documents of a mix, each as often as :func:`mix_sources` decided.

    The decisions grow with the documents, so they are never broadcast: each text moves once, to meet its own.
    """
    chosen = mix.where("copies > 0").select(F.col("doc_id").alias("_id"), F.col("source").alias("_source"), "copies").hint("merge")
    joined = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_doc")).join(
        chosen, F.col("_doc.doc_id").eqNullSafe(F.col("_id")) & F.col("_doc.source").eqNullSafe(F.col("_source")))
    return joined.select("_doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("_doc.*")


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all documents takes from each: ``doc_id, size, source, source_size, target, taken``."""
    mix = mix_sources(read_table(spark, root, "documents"))
    return mix.select("doc_id", "size", "source", "source_size", "target",
                      (F.col("size") * F.col("copies")).alias("taken"))
