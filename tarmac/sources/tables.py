"""Table reads and writes: declared schemas, partitioned Parquet with row-count contracts."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarmac.domain import RAW_FLIGHT_COLUMNS


class RowContractError(AssertionError):
    """A stage produced a different number of rows than its contract allows."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def raw_flight_schema() -> StructType:
    return StructType.fromDDL(", ".join(f"{n} {t}" for n, t in RAW_FLIGHT_COLUMNS))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one stored table of a data folder (filters and projections reach the Parquet reader)."""
    return spark.read.parquet(table_path(root, name))


def read_flights(spark: SparkSession, root: str, name: str = "flights") -> DataFrame:
    """The raw flight feed under its declared 31-column schema, in feed column order."""
    df = read_table(spark, root, name)
    return df.select([F.col(n).cast(t).alias(n) for n, t in RAW_FLIGHT_COLUMNS])


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def small_reads(spark: SparkSession, size: str = "8m") -> AbstractContextManager[None]:
    """Meanwhile each task reads at most ``size`` of a file, or one row group, so that wide rows are spread over many tasks."""
    return _setting(spark, "spark.sql.files.maxPartitionBytes", size)


def open_folders(spark: SparkSession, number: int = 16) -> AbstractContextManager[None]:
    """Meanwhile a task writes into up to ``number`` folders of a partitioned table at once.

    Otherwise it first sorts all its rows by folder, which takes memory, or disk, for every row that it reads.
    """
    return _setting(spark, "spark.sql.maxConcurrentOutputFileWriters", str(number))


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None, header: bool = True) -> DataFrame:
    """CSV with a declared schema; type inference only when no schema is given (onboarding)."""
    reader = spark.read.option("header", header)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def freeze_schema(df: DataFrame) -> str:
    """The schema as JSON, to store beside the data and reuse on later reads."""
    return df.schema.json()


def thaw_schema(text: str) -> StructType:
    return StructType.fromJson(json.loads(text))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                expected_rows: int | None = None, label: str = "table") -> DataFrame:
    """Overwrite ``path`` with ``df`` (partitioned when asked) and read it back.

    The rows written are counted during the write itself; the read-back count must equal them,
    and ``expected_rows`` when given.  Raises :class:`RowContractError` otherwise.
    """
    obs = Observation(f"{label}_write")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    written = obs.get["rows"]
    back = df.sparkSession.read.parquet(path)
    read_back = back.count()
    if read_back != written:
        raise RowContractError(f"{label}: wrote {written} rows but read back {read_back}")
    if expected_rows is not None and written != expected_rows:
        raise RowContractError(f"{label}: expected {expected_rows} rows, wrote {written}")
    return back


def write_results(df: DataFrame, path: str) -> None:
    """Replace the results under ``path``: a Parquet table for jobs, and the same rows as JSON for people."""
    df.write.mode("overwrite").parquet(f"{path}/table")
    df.sparkSession.read.parquet(f"{path}/table").repartition(1).write.mode("overwrite") \
        .option("ignoreNullFields", "false").json(f"{path}/json")
