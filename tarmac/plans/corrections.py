"""Keeping the stored flight table up to date with the carriers' later corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.domain import RAW_FLIGHT_COLUMNS
from tarmac.operators import corrections as ops
from tarmac.plans import pipeline
from tarmac.sources.tables import read_flights, read_table
from tarmac.sources.versions import current_version, read_version, replace_table


def correct_table(spark: SparkSession, path: str, corrections: DataFrame, judged_path: str) -> DataFrame:
    """Apply corrections to the flight table at ``path`` and make the result its new version.

    The corrections are stored under ``judged_path``; those that can't be applied have a ``reason`` there.  Applying the
    same corrections again changes nothing.
    """
    version = current_version(spark, path)
    flights = read_version(spark, path, version)
    judged = read_version(spark, judged_path, replace_table(ops.judge_corrections(corrections, flights), judged_path))
    replace_table(ops.apply_corrections(flights, judged), path, partition_by=["MONTH"], made_from=version)
    return read_version(spark, path)


def apply_flight_corrections(spark: SparkSession, root: str) -> DataFrame:
    """The flight table after all corrections: cancelled records gone, delays as last reported.

    The feed is stored once as the table's first version; each run replaces the table from itself.
    """
    base = pipeline.stage_path(spark, root, "flight_table", lambda path: replace_table(
        read_flights(spark, root), f"{path}/flights", partition_by=["MONTH"]))
    corrected = correct_table(spark, f"{base}/flights", read_table(spark, root, "corrections"), f"{base}/corrections")
    return corrected.select(*[name for name, _ in RAW_FLIGHT_COLUMNS])


APPLY_FLIGHT_CORRECTIONS_SQL = """
WITH read AS (
  SELECT *, lower(trim(action)) AS act, trim(DEPARTURE_DELAY) AS dep, trim(ARRIVAL_DELAY) AS arr FROM corrections),
valid AS (
  SELECT *, try_cast(dep AS INTEGER) AS new_dep, try_cast(arr AS INTEGER) AS new_arr FROM read
  WHERE act = 'remove' OR (act = 'amend' AND regexp_full_match(dep, '[+-]?[0-9]+') AND regexp_full_match(arr, '[+-]?[0-9]+')
                           AND try_cast(dep AS INTEGER) IS NOT NULL AND try_cast(arr AS INTEGER) IS NOT NULL)),
latest AS (
  SELECT * FROM valid QUALIFY row_number() OVER (
    PARTITION BY AIRLINE, FLIGHT_NUMBER, flight_date, ORIGIN_AIRPORT, SCHEDULED_DEPARTURE
    ORDER BY received_at DESC, correction_id DESC) = 1)
SELECT f.* REPLACE (
  CASE WHEN c.act = 'amend' AND f.DEPARTURE_DELAY IS NOT NULL THEN c.new_dep ELSE f.DEPARTURE_DELAY END AS DEPARTURE_DELAY,
  CASE WHEN c.act = 'amend' AND f.ARRIVAL_DELAY IS NOT NULL THEN c.new_arr ELSE f.ARRIVAL_DELAY END AS ARRIVAL_DELAY)
FROM flights f LEFT JOIN latest c ON f.AIRLINE = c.AIRLINE AND f.FLIGHT_NUMBER = c.FLIGHT_NUMBER
  AND make_date(f.YEAR, f.MONTH, f.DAY) = c.flight_date AND f.ORIGIN_AIRPORT = c.ORIGIN_AIRPORT
  AND f.SCHEDULED_DEPARTURE = c.SCHEDULED_DEPARTURE
WHERE c.act IS NULL OR c.act = 'amend'"""
