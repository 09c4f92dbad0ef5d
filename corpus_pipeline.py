"""The corpus pipeline: from raw documents to batches for training.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame; :func:`run` writes every stage's
result to the shared work folder and hands it to the next one.  All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import credentials, language, mixing, near_copies, packing
from tarmac.llm.common import stored
from tarmac.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set each document's language to the one its text is in; those without any language go."""
    found = language.identify_language(docs, language.learn_profiles(docs))
    return found.where(F.col("lang_pred") != language.UNDETERMINED).withColumn("lang", F.col("lang_pred")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of copies; one without an id only if none has any.

    Rows are compared under a temporary id made of their id and text, as ids can be missing or repeated.
    Of rows that share both, one stays.
    """
    rows = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    groups = near_copies.copy_groups(rows.select(F.col("_row").alias("doc_id"), "text"))
    groups = stored(groups.select(F.col("doc_id").alias("_row"), "component_id").join(
        rows.select("_row", F.struct(F.col("doc_id").isNull(), "doc_id", "_row").alias("rank")).distinct(), "_row"), "copies")
    first = groups.groupBy("component_id").agg(F.min("rank").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = groups.join(first, "component_id").where("rank != first").select("_row")
    # Of equal rows the first by its other columns stays; both steps meet the texts under the same key, so they move once.
    kept = rows.join(copies.hint("merge"), "_row", "left_anti").groupBy("_row").agg(
        F.min(F.struct(*[c for c in docs.columns if c != "text"])).alias("first"), F.any_value("text").alias("text"))
    return kept.select("first.*", "text").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret and every linked part of one by a mark."""
    found = credentials.find_credentials(docs)
    text = credentials.redact(F.col("text"), F.concat("plain", "linked"))
    return found.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that every source gives its share of the words."""
    return mixing.take_mix(docs, mixing.mix_sources(docs))


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put every document into a batch of documents with a similar number of tokens."""
    return packing.pack_texts(docs, docs.columns)


STAGES = [
    ("language", keep_known_languages),
    ("near copies", drop_near_copies),
    ("secrets", redact_secrets),
    ("mixing", mix_to_weights),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, one after the other, over the whole table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
