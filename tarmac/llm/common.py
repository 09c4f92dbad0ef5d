"""Helpers shared by the corpus operators: words, stored intermediate results, connected components."""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.session import work_dir

#: A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"
SPACES = r"[\x20\x09-\x0D]+"

def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def words(text: Column) -> Column:
    """The words of a text as an array; empty for NULL and for blank texts."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def lower_ascii(text: Column) -> Column:
    """A text with A-Z in lower case and all other characters as they are."""
    plain = F.octet_length(text) == F.char_length(text)  # lower() changes nothing else there, and is fast
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def term_table(characters: str) -> bytes:
    """For ``bytes.translate``: UTF-8 text in which only terms are left, to be had by ``split``.

    Terms are runs of the ASCII ``characters`` and of all others beyond ASCII; A-Z turns into lower case.
    """
    kept = characters.encode()
    return bytes(b if b > 127 else ord(chr(b).lower()) if b in kept else 32 for b in range(256))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the session's shared work folder and read it back.

    Later steps then start from files that every executor can read, so a lost executor costs only
    the tasks it was running.
    """
    path = f"{work_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable id of every node of an undirected graph.

    ``edges`` has long columns ``a`` and ``b``.  Alternating star contractions: every node hands its
    larger neighbours, then its smaller ones, to its smallest neighbour, until the edges stop
    changing.  Each pass keeps at most as many edges as the one before, and minima are taken
    map-side, so a node with very many neighbours is no single task's work.
    Returns ``node, component`` for all nodes that have an edge; empty for no edges.
    """
    edges = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "edges")
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = (both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(low.where("low < a")).distinct())
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(low).distinct())
        edges = stored(small, "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
