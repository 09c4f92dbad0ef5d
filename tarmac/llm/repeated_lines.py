"""Removing lines that many documents share: menus, licence notes, cookie banners.

Every line is reduced to a key, so that blanks around it and the case of A-Z don't matter.  The keys of all
documents are hashed and counted, once a document.  Lines whose key is in too many documents go, wherever they
are; the others are put together again in their order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.common import lower_ascii, stored
from tarmac.sources.tables import read_table

#: In how many documents a line has to be to go, and from how many characters on.
MIN_DOCUMENTS, MIN_CHARS = 10, 1
#: Keys with more than this share of all repeated lines are looked up apart; there are fewer than 1 / share of them.
COMMON_SHARE = 0.001


def line_keys(text: Column) -> Column:
    """The key of every line of a text: without white space at both ends, A-Z in lower case."""
    return F.transform(F.split(lower_ascii(text), "\n"), lambda line: F.btrim(line, F.lit(" \t\n\x0b\x0c\r")))


def _hashes(key: Column) -> list[Column]:
    """128 bits that stand for a key."""
    return [F.xxhash64(key).alias("high"), F.xxhash64(F.lit(1), key).alias("low")]


def repeated_keys(texts: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS) -> DataFrame:
    """Hashes of the line keys in at least ``min_documents`` rows of ``texts``, with their number: ``high, low, documents``."""
    keys = texts.select(F.explode(F.array_distinct(line_keys(F.col("text")))).alias("key"))
    return (keys.where(F.length("key") >= min_chars).groupBy(*_hashes(F.col("key")))
            .agg(F.count("*").alias("documents")).where(F.col("documents") >= min_documents))


def drop_repeated_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS) -> DataFrame:
    """Take the lines out of every ``text`` whose key is in at least ``min_documents`` documents.

    ``docs`` has ``doc_id, text``.  Lines end at a line feed.  Keys shorter than ``min_chars`` are never dropped,
    so with the default empty lines stay.  Adds ``n_lines``, as many as there were, and ``n_dropped``; columns of
    these names are replaced, others stay.  A NULL text is an empty one, which has one empty line.  Every row
    counts as a document, also where rows repeat an id or have none.  An empty table gives none.

    Only hashes of lines are counted and looked up; each text moves once, to meet the places of its lines that go.
    A key in very many documents would make one task's work, so the few that are so common are sent to all tasks.
    """
    row = [F.xxhash64("doc_id", "text").alias("_row"), F.xxhash64(F.lit(1), "text", "doc_id").alias("_check")]
    docs = docs.withColumn("text", F.coalesce("text", F.lit("")))
    repeated = stored(repeated_keys(docs, min_documents, min_chars), "repeated-lines")
    total = repeated.agg(F.sum("documents")).first()[0] or 0
    common = repeated.where(F.col("documents") > total * COMMON_SHARE).select("high", "low", F.lit(True).alias("common"))

    lines = docs.select(*row, F.posexplode(line_keys(F.col("text"))).alias("place", "key")).where(F.length("key") >= min_chars)
    lines = lines.select("_row", "_check", "place", *_hashes(F.col("key"))).join(F.broadcast(common), ["high", "low"], "left")
    # A line that is known to go is looked up under its row, where nothing is found, and not with all its like.
    found = lines.withColumn("high", F.when(F.col("common"), F.col("_row")).otherwise(F.col("high"))).join(
        repeated.select("high", "low", F.lit(True).alias("repeated")), ["high", "low"], "left")
    dropped = found.where("common or repeated").groupBy("_row", "_check").agg(F.collect_set("place").alias("_dropped"))

    # Only the lines travel; a text is made of them again.
    names = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    texts = docs.select(*[F.col(f"`{c}`") for c in names if c != "text"], *row, F.split("text", "\n").alias("_lines")).join(dropped, ["_row", "_check"], "left")
    places = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_dropped")
    kept = F.when(F.col("_dropped").isNull(), F.col("_lines")).otherwise(F.transform(places, lambda place: F.get("_lines", place)))
    return texts.select(*[F.array_join(kept, "\n").alias(c) if c == "text" else F.col(f"`{c}`") for c in names], F.size("_lines").cast("long").alias("n_lines"),
                        F.coalesce(F.size("_dropped"), F.lit(0)).cast("long").alias("n_dropped"))


def clean_documents(spark: SparkSession, root: str) -> DataFrame:
    """What all documents keep without the lines that ten or more share: ``doc_id, n_lines, n_dropped, kept_sha256``."""
    kept = drop_repeated_lines(read_table(spark, root, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
