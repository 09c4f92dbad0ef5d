"""Applying later corrections to stored flight records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.operators.enrich import sized_broadcast

FLIGHT_KEY = ["AIRLINE", "FLIGHT_NUMBER", "flight_date", "ORIGIN_AIRPORT", "SCHEDULED_DEPARTURE"]
DELAYS = ["DEPARTURE_DELAY", "ARRIVAL_DELAY"]


def _minutes(typed: str) -> Column:
    """Minutes as typed, without blanks around them; NULL if that is no whole number or too large."""
    text = F.trim(typed)
    return F.when(text.rlike("^[+-]?[0-9]+$"), text.try_cast("int"))


def _flight_date() -> Column:
    return F.try_make_timestamp_ntz(F.col("YEAR"), F.col("MONTH"), F.col("DAY"), F.lit(0), F.lit(0), F.lit(0)).cast("date")


def judge_corrections(corrections: DataFrame, flights: DataFrame) -> DataFrame:
    """Every correction with its ``action`` and delays put in order, and a ``reason`` where it can't be applied.

    Reasons are an unknown action, delays that aren't whole minutes, and a flight that isn't there.
    """
    read = corrections.withColumns({"action": F.lower(F.trim("action")), **{c: _minutes(c) for c in DELAYS}})
    reason = (F.when(~F.col("action").isin("amend", "remove") | F.col("action").isNull(), "unknown action")
              .when((F.col("action") == "amend") & (F.col(DELAYS[0]).isNull() | F.col(DELAYS[1]).isNull()), "delay is no whole number"))
    judged = read.withColumn("reason", reason)
    # Flights are many and corrections few: only flights that some correction names go on to be told apart.
    named = sized_broadcast(judged.select(*FLIGHT_KEY).distinct())
    known = (flights.withColumn("flight_date", _flight_date()).select(*FLIGHT_KEY).join(named, FLIGHT_KEY, "left_semi")
             .distinct().withColumn("_known", F.lit(True)))
    return judged.join(known, FLIGHT_KEY, "left").withColumn(
        "reason", F.when(F.col("reason").isNull() & F.col("_known").isNull(), "unknown flight").otherwise(F.col("reason"))).drop("_known")


def apply_corrections(flights: DataFrame, judged: DataFrame) -> DataFrame:
    """The flights with the latest valid correction of each; the others as they are, repeated rows included.

    Of corrections received at the same moment, the one with the highest id counts.  A delay that a flight doesn't
    have stays missing.
    """
    latest = (judged.where("reason is null").groupBy(*FLIGHT_KEY)
              .agg(F.max(F.struct("received_at", "correction_id", "action", *DELAYS)).alias("_new")))
    found = flights.withColumn("flight_date", _flight_date()).join(sized_broadcast(latest), FLIGHT_KEY, "left")
    amended = F.col("_new.action") == "amend"
    delays = {c: F.when(amended & F.col(c).isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)) for c in DELAYS}
    return found.where("_new is null or _new.action = 'amend'").withColumns(delays).select(flights.columns)
