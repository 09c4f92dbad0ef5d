"""Session helpers: the shared work folder and a tuned local session for tools and tests."""

from __future__ import annotations

import shutil
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import SparkSession

_RUN_TOKEN = uuid.uuid4().hex[:12]
_SHIPPED: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Send this package to the executors, once per application, for the steps that run Python there."""
    app = spark.sparkContext.applicationId
    if app not in _SHIPPED:
        package = Path(__file__).resolve().parent
        archive = shutil.make_archive(f"{tempfile.mkdtemp()}/{package.name}", "zip", package.parent, package.name)
        spark.sparkContext.addPyFile(archive)
        _SHIPPED.add(app)


def work_dir(spark: SparkSession) -> str:
    """Folder for materialised stages and lineage cuts.

    It is the cluster's ``spark.checkpoint.dir`` (shared storage on a real cluster).  When the
    session has none, the folder falls back to a ``_tarmac_work`` folder under the SQL warehouse,
    which is the session's own table storage, and the session's checkpoint directory is pointed
    there so that ``DataFrame.checkpoint`` works.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    sc_dir = spark.sparkContext.getCheckpointDir()
    base = conf_dir or sc_dir
    if not base:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        base = warehouse.rstrip("/") + "/_tarmac_work"
        spark.sparkContext.setCheckpointDir(base)
    elif not sc_dir:
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/") + f"/tarmac-{_RUN_TOKEN}"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "tarmac",
                  checkpoint_dir: str | None = None, extra: dict[str, str] | None = None) -> SparkSession:
    """A session configured the way the jobs expect: UTC clock, ANSI mode, AQE with skew handling."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
