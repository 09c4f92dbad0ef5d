"""Cleaning: deduplication on the business key and the derived status and schedule fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.domain import BUSINESS_KEY, CAUSE_COLUMNS, DELAY_THRESHOLD
from tarmac.functions import flight as fx
from tarmac.operators.enrich import sized_broadcast


def key_hash(key: list[str] = BUSINESS_KEY) -> list[Column]:
    """128 bits that stand for a key, as columns ``_high, _low``."""
    return [F.xxhash64(*key).alias("_high"), F.xxhash64(F.lit(1), *key).alias("_low")]


def drop_repeats(df: DataFrame, repeated: DataFrame, key: list[str] = BUSINESS_KEY) -> DataFrame:
    """The same rows as :func:`dedupe` gives, when the keys of several rows are known beforehand.

    ``repeated`` has their :func:`key_hash`.  Only rows with such a key are compared; all others pass without a shuffle.
    """
    hashed = df.select("*", *key_hash(key))
    repeated = sized_broadcast(repeated.select("_high", "_low"))
    once = hashed.join(repeated, ["_high", "_low"], "left_anti").select(df.columns)
    return once.union(dedupe(hashed.join(repeated, ["_high", "_low"], "left_semi").select(df.columns), key))


# Column names are case-insensitive, so the decoded reason cannot share the raw code's name.
DECODED_REASON = "cancellation_reason_name"


def dedupe(df: DataFrame, key: list[str] = BUSINESS_KEY) -> DataFrame:
    """One row per key: the row that sorts first over all columns in table order (ascending, NULLs first).

    Implemented as ``min(struct(all columns))`` per key: an aggregation with a map-side partial
    step, so a hot key is reduced before the shuffle instead of being sorted whole in one task.
    """
    cols = df.columns
    best = F.min(F.struct(*[F.col(c) for c in cols])).alias("_row")
    return df.groupBy(*key).agg(best).select([F.col(f"_row.{c}").alias(c) for c in cols])


def with_status(df: DataFrame) -> DataFrame:
    """Outcome, decoded reason, delay flags and band, and causes filled on late completed flights."""
    status = fx.outcome()
    completed = status == "completed"
    late = completed & (F.col("ARRIVAL_DELAY") >= DELAY_THRESHOLD)
    causes = {name: F.when(late, F.coalesce(F.col(raw), F.lit(0))) for name, raw in CAUSE_COLUMNS.items()}
    return df.withColumns({
        "status": status,
        "cancelled_after_pushback": (F.col("CANCELLED") == 1) & F.col("DEPARTURE_DELAY").isNotNull(),
        DECODED_REASON: fx.decode_reason(),
        "is_delayed": fx.late_flag("ARRIVAL_DELAY", completed),
        "is_delayed_dep": fx.late_flag("DEPARTURE_DELAY", completed),
        "delay_category": F.when(completed, fx.band("ARRIVAL_DELAY")),
        **causes,
    })


def with_times(df: DataFrame) -> DataFrame:
    """Flight date and clock times as minutes."""
    return df.withColumns({
        "flight_date": F.try_make_timestamp_ntz(F.col("YEAR"), F.col("MONTH"), F.col("DAY"),
                                                F.lit(0), F.lit(0), F.lit(0)).cast("date"),
        "sched_dep_min": fx.hhmm_to_minutes("SCHEDULED_DEPARTURE"),
        "actual_dep_min": fx.hhmm_to_minutes("DEPARTURE_TIME"),
        "sched_arr_min": fx.hhmm_to_minutes("SCHEDULED_ARRIVAL"),
        "actual_arr_min": fx.hhmm_to_minutes("ARRIVAL_TIME"),
    })


def with_dimensions(df: DataFrame) -> DataFrame:
    """Scheduled hour, time of day, season, weekend flag and directed route."""
    hour = (F.col("sched_dep_min") / 60).cast("int")
    return df.withColumns({
        "sched_dep_hour": hour,
        "time_of_day": fx.time_of_day(hour),
        "season": fx.season("MONTH"),
        "is_weekend": fx.is_weekend("DAY_OF_WEEK"),
        "route": fx.route_key(),
    })


STATUS_COLUMNS = ["status", "cancelled_after_pushback", "cancellation_reason", "is_delayed", "is_delayed_dep",
                  "delay_category", *CAUSE_COLUMNS]


def status_columns():
    """The status fields under their published names (the decoded reason is stored apart from the raw code)."""
    return [F.col(DECODED_REASON).alias(c) if c == "cancellation_reason" else F.col(c) for c in STATUS_COLUMNS]


SCHEDULE_COLUMNS = ["flight_date", "sched_dep_min", "actual_dep_min", "sched_arr_min", "actual_arr_min",
                    "sched_dep_hour", "time_of_day", "season", "is_weekend", "route"]
