"""Tables that are replaced in one step: a reader finds the old version or the new one, never half of either.

Every version is a folder of its own under ``data``.  A small file under ``versions``, named after the version's
number and holding the folder's name, makes it the current one; it is written when all data is there.  So a table
can be worked out from itself, a run that stops leaves the old version current, and readers that have begun with an
old version can finish.  Old versions are kept; whoever owns the table decides when they may go.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class NoSuchVersionError(LookupError):
    """The table has no version yet, or not the one asked for."""


class TableReplacedError(RuntimeError):
    """Another writer has replaced the table since the version that a new one was made from."""


def _folder(spark: SparkSession, path: str):
    """The file system that a folder is on, as Spark is set up to reach it, and the folder."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def _marks(spark: SparkSession, path: str) -> dict[int, bool]:
    """Every version that was begun to be marked, and whether its mark is complete."""
    files, folder = _folder(spark, f"{path}/versions")
    if not files.exists(folder):
        return {}
    return {int(f.getPath().getName()): f.getLen() > 0 for f in files.listStatus(folder) if f.getPath().getName().isdigit()}


def current_version(spark: SparkSession, path: str) -> int:
    """Number of the version that readers get; 0 if there is none."""
    return max((n for n, complete in _marks(spark, path).items() if complete), default=0)


def read_version(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """The table as it is now, or as it was in an earlier version."""
    path = path.rstrip("/")
    version = version or current_version(spark, path)
    if not _marks(spark, path).get(version):
        raise NoSuchVersionError(f"{path} has no version {version or ''}".rstrip())
    name = spark.read.text(f"{path}/versions/{version:08d}").first()[0]
    return spark.read.parquet(f"{path}/data/{name}")


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None, made_from: int | None = None) -> int:
    """Store ``df``, which may be made from the table itself, as the table's new version; returns its number.

    ``made_from`` is the version that ``df`` was worked out from.  If another writer has replaced it since, the new
    data isn't made current and :class:`TableReplacedError` is raised, so that no change gets lost.
    """
    spark, path = df.sparkSession, path.rstrip("/")
    name = uuid.uuid4().hex
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    writer.parquet(f"{path}/data/{name}")
    number = max(_marks(spark, path), default=0) + 1
    if made_from is not None and current_version(spark, path) != made_from:
        raise TableReplacedError(f"{path} has had a new version since {made_from}")
    files, mark = _folder(spark, f"{path}/versions/{number:08d}")
    try:
        out = files.create(mark, False)  # fails if another writer was first
    except Exception as e:
        raise TableReplacedError(f"{path} has got version {number} from another writer") from e
    out.writeBytes(name)
    out.close()
    return number
