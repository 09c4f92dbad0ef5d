"""CSV archives whose files don't agree on their header.

Files are matched to one saved schema by column name.  Headers are found with a plain scan of the lines, files with
the same header are read together, so thousands of files make a few reads.  Lines that don't fit their header are kept
whole with the file they came from.
"""

from __future__ import annotations

import csv

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tarmac.sources.tables import freeze_schema, thaw_schema
from tarmac.sources.versions import read_version, replace_table

#: How values are written: quotes are doubled, a backslash is just that, and blanks count.
CSV = {"quote": '"', "escape": '"', "charToEscapeQuoteEscaping": "\0", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
MALFORMED = "malformed_line"
# Stands for a quoted empty value while a file is read, as the reader would make it NULL.
_EMPTY = "\x01empty\x01"


def saved_schema(spark: SparkSession, path: str, first: StructType) -> StructType:
    """The schema saved at ``path``; where there is none yet, ``first`` is saved and used."""
    try:
        return thaw_schema(spark.read.text(path, wholetext=True).first()[0])
    except AnalysisException:
        empty = spark.createDataFrame([], first)
        spark.createDataFrame([(freeze_schema(empty),)], "value string").coalesce(1).write.text(path)
        return first


def headers(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """The files under ``folder`` by their first line; empty files are left out."""
    lines = spark.read.option("recursiveFileLookup", True).text(folder).where("_metadata.file_block_start = 0").select(
        F.col("_metadata.file_path").alias("file"), "value", F.monotonically_increasing_id().alias("at"))
    first = lines.groupBy("file").agg(F.min_by("value", "at").alias("header"))
    return {r["header"]: r["files"] for r in first.groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files")).collect()}


def read_by_name(spark: SparkSession, folder: str, columns: list[str], multiline: bool = True) -> DataFrame:
    """All files under ``folder`` as text ``columns``, matched by header name, with ``malformed_line, source_file``.

    A column that a file lacks is NULL and columns beyond ``columns`` are left out.  Nothing between two commas is
    NULL, a pair of quotes is an empty text.  A line with more or fewer values than its header is kept as it is in
    ``malformed_line``, and its columns are NULL.  With ``multiline`` values may hold line breaks, and each file is
    read by one task.  A folder without files gives no rows.
    """
    found = spark.createDataFrame([], StructType([StructField(c, StringType()) for c in [*columns, MALFORMED, "source_file"]]))
    for header, files in headers(spark, folder).items():
        names = next(csv.reader([header.lstrip("\ufeff")]))
        by_place = StructType([StructField(f"_{i}", StringType()) for i in range(len(names))] + [StructField(MALFORMED, StringType())])
        lines = (spark.read.schema(by_place).options(**CSV, header=True, multiLine=multiline, mode="PERMISSIVE", nullValue="",
                                                     emptyValue=_EMPTY, columnNameOfCorruptRecord=MALFORMED).csv(files))
        fits = F.col(MALFORMED).isNull()
        values = {c: F.col(f"_{names.index(c)}") if c in names else F.lit(None).cast("string") for c in columns}
        found = found.union(lines.select(
            *[F.when(fits, F.when(v == _EMPTY, "").otherwise(v)).alias(c) for c, v in values.items()],
            MALFORMED, F.col("_metadata.file_path").alias("source_file")))
    return found


def ingest_folder(spark: SparkSession, folder: str, table: str, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """Load a folder of files as the new version of a table; returns its rows, and its malformed lines per file.

    The schema is saved beside the table by the first load; later loads go by the saved one, whatever ``columns`` says.
    """
    first = StructType([StructField(c, StringType()) for c in columns])
    schema = saved_schema(spark, f"{table}/schema", first)
    version = replace_table(read_by_name(spark, folder, schema.names), table)
    stored = read_version(spark, table, version)
    malformed = stored.where(f"{MALFORMED} is not null").groupBy("source_file").agg(
        F.count("*").alias("lines"), F.min(MALFORMED).alias("example"))
    return stored.where(f"{MALFORMED} is null").select(*schema.names), malformed
