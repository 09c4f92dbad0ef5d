"""The flight pipeline as materialised stages.

Raw feed -> recovered code map -> cleaned, deduplicated, derived and enriched flights (the curated
table, partitioned by month).  Each stage is written once per Spark application into the
session's work folder (``spark.checkpoint.dir``) and read back by every later job, so marts,
rankings and models scan Parquet with filter pushdown and partition pruning instead of re-running
the cleaning plan.  Row contracts are checked while a stage is written.
"""

from __future__ import annotations

import hashlib
import os
import warnings
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tarmac.domain import BUSINESS_KEY, RAW_FLIGHT_NAMES
from tarmac.operators import clean, enrich, resolve
from tarmac.session import work_dir
from tarmac.sources.tables import RowContractError, open_folders, read_flights, read_table, small_reads
from tarmac.sources.versions import read_version

_STAGES: dict[tuple[str, str, str], str] = {}
#: Version in which the mart build leaves its tables.
BUILT = 1


class StageCheckError(AssertionError):
    """A pipeline stage failed one of its data checks."""


class StageCheckWarning(UserWarning):
    """A pipeline stage check failed in report-only mode."""


def _root_id(root: str) -> str:
    norm = root.rstrip("/") if "://" in root else os.path.abspath(root)
    return hashlib.sha1(norm.encode()).hexdigest()[:16]


def stage_path(spark: SparkSession, root: str, name: str, build: Callable[[str], None]) -> str:
    """Materialise a stage once per application and data folder; return its folder."""
    key = (spark.sparkContext.applicationId, _root_id(root), name)
    path = _STAGES.get(key)
    if path is None:
        path = f"{work_dir(spark)}/{_root_id(root)}/{name}"
        build(path)
        _STAGES[key] = path
    return path


def stage(spark: SparkSession, root: str, name: str, build: Callable[[str], None]) -> DataFrame:
    """Materialise a stage once per application and data folder, then read it back."""
    return spark.read.parquet(stage_path(spark, root, name, build))


def code_map(spark: SparkSession, root: str) -> DataFrame:
    """Stage: numeric airport code -> letter code, with the match score."""
    def build(path: str) -> None:
        resolve.recover_codes(read_flights(spark, root)).repartition(1).write.mode("overwrite").parquet(path)
    return stage(spark, root, "code_map", build)


def code_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Stage: per mapped origin, how many numeric-code rows agree with known route distances."""
    def build(path: str) -> None:
        agreement = resolve.mapping_agreement(read_flights(spark, root), code_map(spark, root))
        agreement.repartition(1).write.mode("overwrite").parquet(path)
    return stage(spark, root, "code_agreement", build)


def repaired_flights(spark: SparkSession, root: str) -> DataFrame:
    """Raw flights with numeric codes replaced through the recovered map (all rows, repeats kept)."""
    return resolve.apply_mapping(read_flights(spark, root), code_map(spark, root))


LEDGER = "stage_order int, stage string, row_count bigint, expected_delta bigint"


def check_ledger(ledger: list[tuple]) -> None:
    """Stop at the first step that changed the row count by another number than it should."""
    for (_, _, before, _), (_, name, after, expected) in zip(ledger, ledger[1:]):
        if after - before != expected:
            raise RowContractError(f"{name} changed the row count by {after - before}, not by {expected}")


def row_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Rows after each step of the cleaning, counted while the curated table was written."""
    cleaned_flights(spark, root)
    return spark.read.parquet(f"{work_dir(spark)}/{_root_id(root)}/cleaned_flights_ledger")


def cleaned_flights(spark: SparkSession, root: str, min_agreement: float = 99.0,
                    strict_agreement: bool = False, strict_dimensions: bool = True) -> DataFrame:
    """Stage: the curated flight table.

    Steps: recover codes and check that more than ``min_agreement`` % of numeric-code rows agree
    with known route distances (``strict_agreement`` stops the build, otherwise a warning is
    issued); repair codes; keep one row per business key; derive status and schedule fields;
    attach carrier and airport attributes.  Written partitioned by ``MONTH``.
    Every step must keep the row count, but for deduplication, which must remove exactly the rows
    that share a key with another; else the build stops.  It also stops at flights without a carrier
    or airport match, which ``strict_dimensions=False`` only reports.
    """
    def build(path: str) -> None:
        check = resolve.validate_mapping(code_agreement(spark, root), min_agreement).first()
        if not check["passed"]:
            message = (f"code recovery agreement {check['agreement_pct']} % is not above {min_agreement} % "
                       f"({check['unknown_route_rows']} of {check['october_rows']} rows have no known route)")
            if strict_agreement:
                raise StageCheckError(message)
            warnings.warn(message, StageCheckWarning, stacklevel=2)
        raw, airlines, airports = (read_flights(spark, root), read_table(spark, root, "airlines"),
                                   read_table(spark, root, "airports"))
        seen = {name: Observation(name) for name in ("raw", "codes_repaired", "keys")}
        rows_of = lambda df, name: df.observe(seen[name], F.count(F.lit(1)).alias("rows"))
        # First the keys alone, to find those of several rows; so whole rows need no shuffle later.
        keys = rows_of(resolve.apply_mapping(rows_of(raw, "raw"), code_map(spark, root)), "codes_repaired").groupBy(
            *clean.key_hash()).agg(F.count(F.lit(1)).alias("rows"))
        with small_reads(spark):  # a task remembers every key that it reads
            rows_of(keys, "keys").where("rows > 1").write.mode("overwrite").parquet(f"{path}_repeated_keys")
        repeated = spark.read.parquet(f"{path}_repeated_keys")
        steps = {
            "deduplicated": lambda df: clean.drop_repeats(df, repeated),
            "outcomes": clean.with_status,
            "times": clean.with_times,
            "dimensions": clean.with_dimensions,
            "airlines_joined": lambda df: enrich.enrich_airlines(df, airlines),
            "airports_joined": lambda df: enrich.enrich_airports(df, airports),
        }
        counted, curated = {"raw": seen["raw"], "codes_repaired": seen["codes_repaired"]}, repaired_flights(spark, root)
        for name, step in steps.items():
            counted[name], curated = Observation(name), step(curated)
            extra = enrich.unmatched_counts(curated) if name == "airports_joined" else []
            curated = curated.observe(counted[name], F.count(F.lit(1)).alias("rows"), *extra)
        with small_reads(spark), open_folders(spark):
            curated.write.mode("overwrite").partitionBy("MONTH").parquet(path)
        a = counted["airports_joined"].get
        rows = {name: count.get["rows"] for name, count in counted.items()} | {"stored": spark.read.parquet(path).count()}
        ledger = [(i, name, n, seen["keys"].get["rows"] - rows["codes_repaired"] if name == "deduplicated" else 0)
                  for i, (name, n) in enumerate(rows.items(), start=1)]
        check_ledger(ledger)
        spark.createDataFrame(ledger, LEDGER).repartition(1).write.mode("overwrite").parquet(f"{path}_ledger")
        unmatched = {k: v for k, v in a.items() if k != "rows" and v}
        if unmatched:
            if strict_dimensions:
                raise StageCheckError(f"flights without a dimension match: {unmatched}")
            warnings.warn(f"flights without a dimension match: {unmatched}", StageCheckWarning, stacklevel=2)
    checks = f"{min_agreement}" * strict_agreement + "_lenient" * (not strict_dimensions)
    df = stage(spark, root, "cleaned_flights" + checks, build)
    return df.select(*RAW_FLIGHT_NAMES, *[c for c in df.columns if c not in RAW_FLIGHT_NAMES])


def key_columns() -> list[str]:
    return list(BUSINESS_KEY)


def marts(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Stage: the eight reporting marts, each its own small table; stops when they disagree with the flights.

    They come as they were built, without columns that later versions may have got.
    """
    from tarmac.domain import MART_NAMES
    from tarmac.operators import marts as mart_ops
    from tarmac.sources.marts import write_marts

    def build(path: str) -> None:
        fact = cleaned_flights(spark, root)
        summaries = {name: stage(spark, root, f"flights_{name}", lambda p, df=df: df.write.mode("overwrite").parquet(p))
                     for name, df in mart_ops.flight_summaries(fact).items()}
        write_marts(mart_ops.build_marts(summaries, read_table(spark, root, "airports")), path)
        written = {name: read_version(spark, f"{path}/{name}", BUILT) for name in MART_NAMES}
        failed = [r["check"] for r in mart_ops.reconcile(fact, written).where("not passed").collect()]
        if failed:
            raise StageCheckError(f"the marts disagree with the flights: {failed}")
    base = stage_path(spark, root, "marts", build)
    return {name: read_version(spark, f"{base}/{name}", BUILT) for name in MART_NAMES}


def mart_root(spark: SparkSession, root: str) -> str:
    """Folder holding the stored marts (built on first use)."""
    marts(spark, root)
    return f"{work_dir(spark)}/{_root_id(root)}/marts"
