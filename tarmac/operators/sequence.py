"""Aircraft rotation: each aircraft's legs within a day as an ordered sequence.

The window is partitioned by (tail, date), which holds a handful of legs, so the sort stays
small whatever the table size.  Rows without a tail number never enter the window: a NULL tail
would otherwise chain unrelated aircraft into one huge partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.domain import BUSINESS_KEY, CAUSE_COLUMNS
from tarmac.functions.numeric import pct, ratio, round_ratio

ROTATION_FIELDS = {"leg_number": "int", "prev_arr_delay": "int", "prev_sched_arr_min": "int",
                   "prev_origin": "string", "prev_status": "string", "turnaround_min": "int"}


def rotation(fact: DataFrame) -> DataFrame:
    """Leg number, previous leg's delay, scheduled arrival, origin and status, turnaround and has_inbound."""
    order = ["sched_dep_min", "FLIGHT_NUMBER", "ORIGIN_AIRPORT", "AIRLINE", "SCHEDULED_DEPARTURE"]
    w = Window.partitionBy("TAIL_NUMBER", "flight_date").orderBy(*order)
    tailed = fact.where(F.col("TAIL_NUMBER").isNotNull()).withColumns({
        "leg_number": F.row_number().over(w),
        "prev_arr_delay": F.lag("ARRIVAL_DELAY").over(w),
        "prev_sched_arr_min": F.lag("sched_arr_min").over(w),
        "prev_origin": F.lag("ORIGIN_AIRPORT").over(w),
        "prev_status": F.lag("status").over(w),
    }).withColumn("turnaround_min", F.col("sched_dep_min") - F.col("prev_sched_arr_min"))
    untailed = fact.where(F.col("TAIL_NUMBER").isNull()).withColumns(
        {name: F.lit(None).cast(t) for name, t in ROTATION_FIELDS.items()})
    both = tailed.unionByName(untailed)
    return both.withColumn("has_inbound", F.col("prev_arr_delay").isNotNull().cast("int"))


def coverage(rot: DataFrame) -> DataFrame:
    one = rot.agg(F.count(F.lit(1)).alias("flights"), F.count_if(F.col("has_inbound") == 1).alias("with_inbound"),
                  F.count_if(F.col("leg_number") == 1).alias("first_legs"),
                  F.count_if(F.col("TAIL_NUMBER").isNull()).alias("no_tail"))
    return one.select("flights", "with_inbound", pct("with_inbound", "flights", 1).alias("with_inbound_pct"),
                      "first_legs", "no_tail")


INBOUND_BANDS = [(0, "early / on time"), (15, "0-15 min late"), (30, "15-30 min late"), (60, "30-60 min late"),
                 (120, "60-120 min late"), (None, "2+ hours late")]


def propagation(rot: DataFrame, min_n: int = 100) -> DataFrame:
    """Delay rate by inbound delay band against the network rate of all completed flights."""
    done = rot.where(F.col("status") == "completed")
    base = done.agg(F.sum("is_delayed").alias("_bd"), F.count("is_delayed").alias("_bl"))
    d = F.col("prev_arr_delay")
    order = None
    label = None
    for i, (upper, name) in enumerate(INBOUND_BANDS, start=1):
        cond = d < upper if upper is not None else d.isNotNull()
        order = F.when(cond, i) if order is None else order.when(cond, i)
        label = F.when(cond, name) if label is None else label.when(cond, name)
    banded = (done.where(F.col("has_inbound") == 1)
              .groupBy(order.alias("band_order"), label.alias("band"))
              .agg(F.count(F.lit(1)).alias("flights"), F.sum("is_delayed").alias("_d"), F.count("is_delayed").alias("_l"))
              .where(F.col("flights") >= min_n))
    out = banded.crossJoin(base).select(
        "band_order", "band", "flights", ratio(F.col("_d") * 100, "_l").alias("delay_rate"),
        ratio(F.col("_bd") * 100, "_bl").alias("base_rate"))
    return out.withColumn("vs_base_pts", F.col("delay_rate") - F.col("base_rate"))


def inbound_correlation(rot: DataFrame) -> DataFrame:
    pairs = rot.where((F.col("status") == "completed") & (F.col("has_inbound") == 1) & F.col("ARRIVAL_DELAY").isNotNull())
    x, y = F.col("prev_arr_delay").cast("double"), F.col("ARRIVAL_DELAY").cast("double")
    one = pairs.agg(F.count(F.lit(1)).alias("pairs"), F.corr(x, y).alias("_r"), F.stddev_samp(x).alias("_sx"),
                    F.stddev_samp(y).alias("_sy"))
    ok = (F.col("pairs") >= 2) & (F.col("_sx") > 0) & (F.col("_sy") > 0)
    return one.select("pairs", F.when(ok, F.col("_r")).alias("pearson"))


TURN_BANDS = [(45, "1. under 45 min"), (90, "2. 45-90 min"), (180, "3. 90-180 min"), (None, "4. over 3 hours")]


def turnaround_rates(rot: DataFrame, low: int = 0, high: int = 600) -> DataFrame:
    t = F.col("turnaround_min")
    label = None
    for upper, name in TURN_BANDS:
        cond = t < upper if upper is not None else t.isNotNull()
        label = F.when(cond, name) if label is None else label.when(cond, name)
    sel = rot.where((F.col("status") == "completed") & (F.col("has_inbound") == 1) & t.between(low, high))
    return (sel.groupBy(label.alias("turn_band"))
            .agg(F.count(F.lit(1)).alias("flights"), F.sum("is_delayed").alias("_d"), F.count("is_delayed").alias("_l"))
            .select("turn_band", "flights", pct("_d", "_l").alias("delay_rate_pct")))


def rate_by_position(rot: DataFrame, max_leg: int = 8) -> DataFrame:
    sel = rot.where((F.col("status") == "completed") & (F.col("has_inbound") == 1) & (F.col("leg_number") <= max_leg))
    return (sel.groupBy("leg_number")
            .agg(F.count(F.lit(1)).alias("flights"), F.sum("is_delayed").alias("_d"), F.count("is_delayed").alias("_l"),
                 F.sum("ARRIVAL_DELAY").alias("_s"), F.count("ARRIVAL_DELAY").alias("_n"))
            .select("leg_number", "flights", pct("_d", "_l").alias("delay_rate_pct"),
                    round_ratio("_s", "_n").alias("avg_arr_delay")))


def cascades(rot: DataFrame) -> DataFrame:
    """Unbroken runs of late legs within an aircraft's day, each under the flight that started it.

    Adds to that flight's business key and tail number: ``legs``, the first leg's ``root_delay``, the others'
    ``later_delay`` and ``root_cause``, the first leg's cause with most minutes.
    """
    day = ["TAIL_NUMBER", "flight_date"]
    late = rot.where("TAIL_NUMBER is not null and is_delayed = 1")
    # In a run, leg numbers and the count of late legs grow together, so their difference names the run.
    run = F.col("leg_number") - F.row_number().over(Window.partitionBy(*day).orderBy("leg_number"))
    most = F.greatest(*CAUSE_COLUMNS)
    cause = F.coalesce(*[F.when((most > 0) & (F.col(c) == most), c.removeprefix("delay_")) for c in CAUSE_COLUMNS])
    first = F.min(F.struct("leg_number", *BUSINESS_KEY, F.col("ARRIVAL_DELAY").alias("root_delay"), cause.alias("root_cause")))
    runs = late.withColumn("_run", run).groupBy(*day, "_run").agg(
        first.alias("_first"), F.count("*").cast("int").alias("legs"), F.sum("ARRIVAL_DELAY").alias("_minutes"))
    return runs.select(*[f"_first.{c}" for c in BUSINESS_KEY], "TAIL_NUMBER", "legs", "_first.root_delay",
                       (F.col("_minutes") - F.col("_first.root_delay")).alias("later_delay"), "_first.root_cause")


def missed_connections(flights: DataFrame, least: int = 45, most: int = 180, needed: int = 30) -> DataFrame:
    """Connections per airport and carrier, and those missed: ``airport_code, airline_code, connections, missed, missed_pct``.

    A connection is a flight that leaves ``least`` to ``most`` minutes after another of its carrier is due to arrive,
    and doesn't go back to where that one came from.  It is missed if either isn't completed or if fewer than
    ``needed`` minutes remain between them.  Flights meet by spans of ``most`` minutes, so a hub is many small keys,
    and connections are counted where they are found.
    """
    span = lambda minute: F.floor(minute / most)
    minute = lambda moment: F.unix_seconds(moment) / 60
    known = flights.where("dep_utc is not null and arr_utc is not null").withColumn("flown", F.col("status") == "completed")
    first = known.select(
        F.col("DESTINATION_AIRPORT").alias("airport_code"), F.col("AIRLINE").alias("airline_code"), F.col("ORIGIN_AIRPORT").alias("came_from"),
        minute("arr_utc").alias("due"), (minute("arr_utc") + F.coalesce("ARRIVAL_DELAY", F.lit(0))).alias("there"), F.col("flown").alias("came"))
    first = first.withColumn("span", F.explode(F.array(span(F.col("due")), span(F.col("due")) + 1)))
    then = known.select(
        F.col("ORIGIN_AIRPORT").alias("airport_code"), F.col("AIRLINE").alias("airline_code"), F.col("DESTINATION_AIRPORT").alias("goes_to"),
        minute("dep_utc").alias("leaves"), (minute("dep_utc") + F.coalesce("DEPARTURE_DELAY", F.lit(0))).alias("gone"), F.col("flown").alias("went"))
    found = first.join(then.withColumn("span", span(F.col("leaves"))), ["airport_code", "airline_code", "span"]).where(
        (F.col("leaves") - F.col("due")).between(least, most) & (F.col("goes_to") != F.col("came_from")))
    missed = ~F.col("came") | ~F.col("went") | (F.col("gone") - F.col("there") < needed)
    return found.groupBy("airport_code", "airline_code").agg(
        F.count("*").alias("connections"), F.count_if(missed).alias("missed")).withColumn(
        "missed_pct", 100 * F.col("missed") / F.col("connections"))
