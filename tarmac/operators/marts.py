"""Aggregate marts over the curated flight table.

Every rate is computed from integer counts and every mean from integer sums, then rounded exactly
(half away from zero), so a mart is identical whatever the partitioning.  Denominators differ on
purpose: delay metrics use completed flights, cancellation and diversion use all flights, cause
averages use late flights.

The flights are read three times, by :func:`flight_summaries`: by carrier, route and hour, by period
and delay band, and by delay value.  Each summary is bounded by its groups, not by the number of
flights, and every mart is rolled up from them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.domain import CAUSE_COLUMNS, DELAY_BAND_ORDER, DELAY_THRESHOLD, MIN_AIRPORT_FLIGHTS, MIN_ROUTE_FLIGHTS
from tarmac.functions.numeric import pct, round_ratio
from tarmac.operators.enrich import sized_broadcast

def completed() -> Column:
    """True on completed flights (neither cancelled nor diverted)."""
    return F.col("status") == "completed"


def _when_completed(c: str) -> Column:
    return F.when(completed(), F.col(c))


def base_sums() -> list[Column]:
    """Integer building blocks of the punctuality measures (one partial aggregation)."""
    return [
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(completed()).alias("_completed"),
        F.count_if(F.col("status") == "cancelled").alias("_cancelled"),
        F.count_if(F.col("status") == "diverted").alias("_diverted"),
        F.sum("is_delayed").alias("_delayed"),
        F.count("is_delayed").alias("_labelled"),
        F.sum(_when_completed("DEPARTURE_DELAY")).alias("_dep_sum"),
        F.count(_when_completed("DEPARTURE_DELAY")).alias("_dep_n"),
        F.sum(_when_completed("ARRIVAL_DELAY")).alias("_arr_sum"),
        F.count(_when_completed("ARRIVAL_DELAY")).alias("_arr_n"),
    ]


COUNTS = ["_rows", "_completed", "_cancelled", "_diverted", "_labelled", "_dep_n", "_arr_n"]


def rolled_up() -> list[Column]:
    """The building blocks of :func:`base_sums` for coarser groups of a summary."""
    return [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS] + \
        [F.sum(c).alias(c) for c in ("_delayed", "_dep_sum", "_arr_sum")]


def flight_summaries(fact: DataFrame) -> dict[str, DataFrame]:
    """What the marts are rolled up from: ``by_route``, ``by_period`` and ``by_delay``."""
    late = completed() & (F.col("ARRIVAL_DELAY") >= DELAY_THRESHOLD)
    return {
        "by_route": fact.groupBy("AIRLINE", "airline_name", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT", "route", "origin_city",
                                 "dest_city", "sched_dep_hour")
        .agg(*base_sums(), F.sum("DISTANCE").alias("_dist_sum"), F.count("DISTANCE").alias("_dist_n")),
        "by_period": fact.groupBy("YEAR", "MONTH", "season", "DAY_OF_WEEK", "sched_dep_hour", "delay_category")
        .agg(*base_sums(), F.count_if(late).alias("_late"), *[F.sum(F.when(late, F.col(c))).alias(c) for c in CAUSE_COLUMNS]),
        "by_delay": fact.where(completed() & F.col("ARRIVAL_DELAY").isNotNull()).groupBy("AIRLINE", "route", "ARRIVAL_DELAY")
        .agg(F.count(F.lit(1)).alias("n")),
    }


def measures() -> dict[str, Column]:
    """Final measures from :func:`base_sums` columns."""
    return {
        "total_flights": F.col("_rows"),
        "completed_flights": F.col("_completed"),
        "on_time_pct": pct(F.col("_labelled") - F.col("_delayed"), "_labelled"),
        "avg_dep_delay": round_ratio("_dep_sum", "_dep_n"),
        "avg_arr_delay": round_ratio("_arr_sum", "_arr_n"),
        "cancellation_rate": pct("_cancelled", "_rows"),
        "diversion_rate": pct("_diverted", "_rows"),
        "delay_rate": pct("_delayed", "_labelled"),
    }


def with_lower_median(groups: DataFrame, by_delay: DataFrame, key: str, column: str) -> DataFrame:
    """Add ``median_delay``: the smallest delay with at least half of the group's delays at or below it.

    ``column`` of ``groups`` holds the values of ``key``, NULL among them.
    """
    values = by_delay.groupBy(key, "ARRIVAL_DELAY").agg(F.sum("n").alias("n"))
    group = Window.partitionBy(key)
    reached = values.select(key, "ARRIVAL_DELAY", F.sum("n").over(group.orderBy("ARRIVAL_DELAY")).alias("reached"),
                            F.sum("n").over(group).alias("all"))
    medians = reached.where("2 * reached >= all").groupBy(F.col(key).alias("_median_of")).agg(
        F.min("ARRIVAL_DELAY").cast("double").alias("median_delay"))
    return groups.join(medians, F.col(column).eqNullSafe(F.col("_median_of")), "left").drop("_median_of")


def overall_kpis(by_route: DataFrame) -> DataFrame:
    m = measures()
    return by_route.agg(*rolled_up(), F.countDistinct("AIRLINE").alias("airlines"),
                        F.countDistinct("ORIGIN_AIRPORT").alias("airports"), F.countDistinct("route").alias("routes")) \
        .select(*[v.alias(k) for k, v in m.items()], "airlines", "airports", "routes")


def airline_metrics(by_route: DataFrame, by_delay: DataFrame) -> DataFrame:
    m = measures()
    grouped = by_route.groupBy(F.col("AIRLINE").alias("airline_code")).agg(
        F.min("airline_name").alias("airline_name"), *rolled_up(), F.sum("_dist_sum").alias("_dist_sum"),
        F.sum("_dist_n").alias("_dist_n"), F.countDistinct("route").alias("routes_served"))
    out = with_lower_median(grouped, by_delay, "AIRLINE", "airline_code").select(
        "airline_code", "airline_name", m["total_flights"].alias("total_flights"),
        m["completed_flights"].alias("completed_flights"), m["on_time_pct"].alias("on_time_pct"),
        m["avg_dep_delay"].alias("avg_dep_delay"), m["avg_arr_delay"].alias("avg_arr_delay"), "median_delay",
        m["cancellation_rate"].alias("cancellation_rate"), m["diversion_rate"].alias("diversion_rate"),
        m["delay_rate"].alias("delay_rate"), round_ratio("_dist_sum", "_dist_n", 0).alias("avg_distance"),
        "routes_served")
    return out.withColumn("rank_by_delay_rate", F.rank().over(Window.orderBy(F.col("delay_rate").asc_nulls_first())))


def peak_hours(by_route: DataFrame, hour_min: int = 100) -> DataFrame:
    """Per origin: the eligible hour with the worst delay rate and the busiest eligible hour's share."""
    hourly = (by_route.where("_completed > 0")
              .groupBy("ORIGIN_AIRPORT", "sched_dep_hour")
              .agg(F.sum("_completed").alias("n"), F.sum("_delayed").alias("d"), F.sum("_labelled").alias("l"))
              .where(F.col("n") >= hour_min))
    rate = F.when(F.col("l") > 0, F.col("d").cast("double") / F.col("l").cast("double"))
    return hourly.groupBy("ORIGIN_AIRPORT").agg(
        F.max(F.struct(rate.alias("r"), (-F.col("sched_dep_hour")).alias("neg_h"))).alias("_peak"),
        F.max("n").alias("_busiest"), F.sum("n").alias("_eligible")
    ).select("ORIGIN_AIRPORT", (-F.col("_peak.neg_h")).alias("peak_delay_hour"),
             round_ratio("_busiest", "_eligible", 4).alias("peak_hour_congestion_ratio"))


def airport_metrics(by_route: DataFrame, airports: DataFrame, min_n: int = MIN_AIRPORT_FLIGHTS,
                    hour_min: int = 100) -> DataFrame:
    m = measures()
    grouped = by_route.groupBy("ORIGIN_AIRPORT").agg(
        *rolled_up(), F.countDistinct("AIRLINE").alias("airlines_served"),
        F.countDistinct("DESTINATION_AIRPORT").alias("destinations_served"))
    dim = sized_broadcast(airports.select(F.col("IATA_CODE").alias("ORIGIN_AIRPORT"), F.col("AIRPORT").alias("airport_name"),
                                          F.col("CITY").alias("city"), F.col("STATE").alias("state"),
                                          F.col("LATITUDE").alias("lat"), F.col("LONGITUDE").alias("lon")))
    joined = grouped.join(peak_hours(by_route, hour_min), "ORIGIN_AIRPORT", "left").join(dim, "ORIGIN_AIRPORT", "left")
    return joined.select(
        F.col("ORIGIN_AIRPORT").alias("airport_code"), "airport_name", "city", "state", "lat", "lon",
        m["total_flights"].alias("total_flights"), m["avg_dep_delay"].alias("avg_dep_delay"),
        m["avg_arr_delay"].alias("avg_delay"), m["delay_rate"].alias("delay_rate"),
        m["cancellation_rate"].alias("cancellation_rate"), "airlines_served", "destinations_served",
        "peak_delay_hour", "peak_hour_congestion_ratio",
        (F.col("_rows") >= min_n).alias("meets_min_sample"))


def rank_eligible(df: DataFrame, flag: str, metric: str, name: str) -> DataFrame:
    """Rank rows that meet the sample floor by the metric ascending; NULL for the others."""
    w = Window.partitionBy(flag).orderBy(F.col(metric).asc_nulls_first())
    return df.withColumn(name, F.when(F.col(flag), F.rank().over(w)))


def route_metrics(by_route: DataFrame, by_delay: DataFrame, min_n: int = MIN_ROUTE_FLIGHTS) -> DataFrame:
    m = measures()
    grouped = by_route.groupBy("route").agg(
        F.min("ORIGIN_AIRPORT").alias("origin"), F.min("DESTINATION_AIRPORT").alias("destination"),
        F.min("origin_city").alias("origin_city"), F.min("dest_city").alias("dest_city"), *rolled_up(),
        F.sum("_dist_sum").alias("_dist_sum"), F.sum("_dist_n").alias("_dist_n"),
        F.countDistinct("AIRLINE").alias("airlines_serving"))
    out = with_lower_median(grouped, by_delay.withColumnRenamed("route", "_route"), "_route", "route").select(
        "route", "origin", "destination", "origin_city", "dest_city", m["total_flights"].alias("total_flights"),
        m["avg_arr_delay"].alias("avg_delay"), "median_delay",
        m["delay_rate"].alias("delay_rate"), m["cancellation_rate"].alias("cancellation_rate"),
        round_ratio("_dist_sum", "_dist_n", 0).alias("distance"), "airlines_serving",
        (F.col("_rows") >= min_n).alias("meets_min_sample"))
    return rank_eligible(out, "meets_min_sample", "delay_rate", "reliability_rank")


def time_trends(by_period: DataFrame) -> DataFrame:
    """Every row of the summary is fanned out to its four (dimension, period) groups, then rolled up."""
    m = measures()
    keyed = by_period.select("*", F.inline(F.array(
        F.struct(F.lit("monthly").alias("dimension"),
                 F.concat(F.col("YEAR").cast("string"), F.lit("-"), F.lpad(F.col("MONTH").cast("string"), 2, "0")).alias("period")),
        F.struct(F.lit("day_of_week").alias("dimension"), F.col("DAY_OF_WEEK").cast("string").alias("period")),
        F.struct(F.lit("hourly").alias("dimension"), F.col("sched_dep_hour").cast("string").alias("period")),
        F.struct(F.lit("seasonal").alias("dimension"), F.col("season").alias("period")),
    )))
    return keyed.groupBy("dimension", "period").agg(*rolled_up()).select(
        "dimension", "period", m["total_flights"].alias("total_flights"), m["avg_arr_delay"].alias("avg_delay"),
        m["avg_dep_delay"].alias("avg_dep_delay"), m["delay_rate"].alias("delay_rate"),
        m["cancellation_rate"].alias("cancellation_rate"))


def delay_distribution(by_period: DataFrame) -> DataFrame:
    counts = by_period.where("_completed > 0").groupBy(F.col("delay_category").alias("delay_bucket")).agg(
        F.sum("_completed").alias("count"))
    total = F.sum("count").over(Window.partitionBy())
    return counts.select("delay_bucket", "count", pct(F.col("count"), total).alias("percentage"))


CAUSE_NAMES = {"delay_carrier": "carrier", "delay_weather": "weather", "delay_nas": "nas",
               "delay_security": "security", "delay_late_aircraft": "late_aircraft"}


def delay_causes(by_period: DataFrame) -> DataFrame:
    one = by_period.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ["_late", *CAUSE_COLUMNS]])
    long = one.select("_late", F.inline(F.array(*[F.struct(F.lit(n).alias("cause"), F.col(c).cast("long").alias("total_minutes"))
                                                  for c, n in CAUSE_NAMES.items()])))
    all_minutes = F.sum("total_minutes").over(Window.partitionBy())
    return long.select("cause", "total_minutes", pct(F.col("total_minutes"), all_minutes).alias("pct_of_delay_minutes"),
                       round_ratio("total_minutes", "_late").alias("avg_minutes_per_late_flight"))


def airline_airport(by_route: DataFrame, min_n: int = 500) -> DataFrame:
    m = measures()
    return (by_route.where(F.col("ORIGIN_AIRPORT").isNotNull())
            .groupBy(F.col("AIRLINE").alias("airline_code"), "airline_name", F.col("ORIGIN_AIRPORT").alias("airport_code"))
            .agg(*rolled_up()).where(F.col("_rows") >= min_n)
            .select("airline_code", "airline_name", "airport_code", m["total_flights"].alias("total_flights"),
                    m["avg_arr_delay"].alias("avg_delay"), m["delay_rate"].alias("delay_rate")))


def build_marts(summaries: dict[str, DataFrame], airports: DataFrame) -> dict[str, DataFrame]:
    """The eight marts of the reporting layer, from :func:`flight_summaries`."""
    by_route, by_period, by_delay = (summaries[name] for name in ("by_route", "by_period", "by_delay"))
    return {
        "overall_kpis": overall_kpis(by_route),
        "airline_metrics": airline_metrics(by_route, by_delay),
        "airport_metrics": airport_metrics(by_route, airports),
        "route_metrics": route_metrics(by_route, by_delay),
        "time_trends": time_trends(by_period),
        "delay_distribution": delay_distribution(by_period),
        "delay_causes": delay_causes(by_period),
        "airline_airport": airline_airport(by_route),
    }


def reconcile(fact: DataFrame, marts: dict[str, DataFrame], tol: float = 0.01) -> DataFrame:
    """(check, expected, actual, passed): mart totals against the fact table, KPIs against direct counts."""
    direct = fact.agg(F.count(F.lit(1)).alias("rows"), F.count_if(completed()).alias("completed"),
                      F.sum("is_delayed").alias("delayed"), F.count("is_delayed").alias("labelled"),
                      F.count_if(F.col("status") == "cancelled").alias("cancelled"))
    direct = direct.select(
        F.col("rows").cast("double").alias("rows"), F.col("completed").cast("double").alias("completed"),
        F.when(F.col("labelled") > 0, (F.col("delayed") * 100).cast("double") / F.col("labelled")).alias("delay_rate"),
        F.when(F.col("rows") > 0, (F.col("cancelled") * 100).cast("double") / F.col("rows")).alias("cancel_rate"))

    def total(name: str, col: str, where: Column | None = None) -> DataFrame:
        df = marts[name] if where is None else marts[name].where(where)
        return df.agg(F.coalesce(F.sum(col), F.lit(0)).cast("double").alias("v"))

    kpi = marts["overall_kpis"].select(F.col("total_flights").cast("double").alias("kt"),
                                       F.col("delay_rate").alias("kd"), F.col("cancellation_rate").alias("kc"))
    parts = {
        "airline_total": total("airline_metrics", "total_flights"),
        "airport_total": total("airport_metrics", "total_flights"),
        "route_total": total("route_metrics", "total_flights"),
        "monthly_total": total("time_trends", "total_flights", F.col("dimension") == "monthly"),
        "distribution_total": total("delay_distribution", "count"),
    }
    one = direct.crossJoin(kpi)
    for name, df in parts.items():
        one = one.crossJoin(df.withColumnRenamed("v", name))
    checks = [
        ("airline_total", "rows", "airline_total", False), ("airport_total", "rows", "airport_total", False),
        ("route_total", "rows", "route_total", False), ("monthly_total", "rows", "monthly_total", False),
        ("distribution_total", "completed", "distribution_total", False), ("kpi_total", "rows", "kt", False),
        ("kpi_delay_rate", "delay_rate", "kd", True), ("kpi_cancellation_rate", "cancel_rate", "kc", True),
    ]
    rows = [F.struct(F.lit(n).alias("check"), F.col(e).alias("expected"), F.col(a).cast("double").alias("actual"),
                     (F.abs(F.col(e) - F.col(a)) <= tol if is_rate else F.col(e) == F.col(a)).alias("passed"))
            for n, e, a, is_rate in checks]
    return one.select(F.inline(F.array(*rows))).withColumn("passed", F.coalesce("passed", F.lit(False)))


def severity_position(bucket: Column) -> Column:
    """Position of a delay band in severity order; NULL bands last."""
    return F.coalesce(F.array_position(F.array(*[F.lit(b) for b in DELAY_BAND_ORDER]), bucket).cast("int"),
                      F.lit(len(DELAY_BAND_ORDER) + 1))
