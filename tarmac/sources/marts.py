"""Mart storage: one small table per mart, discovery of stored marts, document export."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tarmac.session import ship_library
from tarmac.sources.documents import DocumentFiles, count_documents, index_collection, read_collection
from tarmac.sources.tables import RowContractError
from tarmac.sources.versions import NoSuchVersionError, read_version, replace_table

#: Columns by which pages look documents up, if a mart has them.
LOOKUP_KEYS = ["route", "airport_code", "airline_code", "origin", "destination"]


def write_marts(marts: dict[str, DataFrame], root: str, files_per_mart: int = 1) -> dict[str, int]:
    """Make each mart the new version of the table ``root/<name>`` (few files: marts are small); return row counts."""
    counts = {}
    for name, df in marts.items():
        obs = Observation(f"mart_{name}")
        replace_table(df.observe(obs, F.count(F.lit(1)).alias("rows")).repartition(files_per_mart), f"{root.rstrip('/')}/{name}")
        counts[name] = obs.get["rows"]
    return counts


def discover_marts(spark: SparkSession, root: str, names: list[str], version: int | None = None) -> DataFrame:
    """(mart, rows, columns) for every named mart stored under ``root``; missing marts have no row.

    Marts are counted as they are now, or as they were in an earlier version.
    """
    rows = []
    for name in names:
        try:
            df = read_version(spark, f"{root.rstrip('/')}/{name}", version)
        except NoSuchVersionError:
            continue
        rows.append(df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("mart"), "rows", F.lit(len(df.columns)).alias("columns")))
    if not rows:
        return spark.createDataFrame([], "mart string, rows bigint, columns int")
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def to_documents(df: DataFrame, collection: str) -> DataFrame:
    """One flat JSON document per row: every column present, NULL and NaN written as null."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (DoubleType, FloatType)):
            c = F.nanvl(c, F.lit(None).cast(f.dataType))
        cols.append(c.alias(f.name))
    return df.select(F.lit(collection).alias("collection"),
                     F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).alias("document"))


def export_documents(marts: dict[str, DataFrame], target: str, target_format: str = DocumentFiles.name(),
                     documents_per_file: int = 500) -> DataFrame:
    """Replace each collection under ``target`` with the documents of its mart, reconciling counts.

    ``target_format`` names the Spark data source that writes them, each collection to an address of its own.  By
    default collections are files with an index by airline, airport and route; documents with the same key are put
    next to each other, so a lookup reads few of them.  Returns ``collection, document`` as stored; another
    target's documents come as they were sent.
    """
    spark = next(iter(marts.values())).sparkSession
    ship_library(spark)
    spark.dataSource.register(DocumentFiles)
    out = None
    for name, df in marts.items():
        expected, path = df.count(), f"{target.rstrip('/')}/{name}"
        keys = [c for c in LOOKUP_KEYS if c in df.columns]
        placed = df.repartitionByRange(expected // documents_per_file + 1, *keys[:1]) if keys else df.coalesce(1)
        sent = to_documents(placed, name)
        sent.select("document").write.format(target_format).mode("overwrite").save(path)
        if target_format == DocumentFiles.name():
            if count_documents(path) != expected:
                raise RowContractError(f"collection {name}: {count_documents(path)} documents for {expected} rows")
            index_collection(spark, path, keys)
            sent = read_collection(spark, path).select(F.lit(name).alias("collection"), "document")
        out = sent if out is None else out.unionByName(sent)
    return out
