"""Report queries over the curated table and the marts: summaries, rankings, top-k and page reads.

Windows without a partition (global rankings) only ever run on aggregated inputs: one row per
carrier, airport, route or state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.domain import BUSINESS_KEY, DELAY_THRESHOLD
from tarmac.functions import flight as fx
from tarmac.functions.numeric import mean, pct, ratio, round_ratio
from tarmac.operators.enrich import sized_broadcast
from tarmac.operators.marts import completed, severity_position


def _rate_parts() -> list[Column]:
    return [F.count(F.lit(1)).alias("_n"), F.sum("is_delayed").alias("_d"), F.count("is_delayed").alias("_l")]


def airline_summary(fact: DataFrame) -> DataFrame:
    """Completed flights per carrier with mean delays and delay rate."""
    return (fact.where(completed()).groupBy(F.col("AIRLINE").alias("airline_code"))
            .agg(F.count(F.lit(1)).alias("flights"), mean("DEPARTURE_DELAY").alias("avg_dep_delay"),
                 mean("ARRIVAL_DELAY").alias("avg_arr_delay"), F.sum("is_delayed").alias("_d"),
                 F.count("is_delayed").alias("_l"))
            .select("airline_code", "flights", "avg_dep_delay", "avg_arr_delay", pct("_d", "_l").alias("delay_rate_pct")))


AIRLINE_SUMMARY_SPARK_SQL = """
SELECT AIRLINE AS airline_code, count(*) AS flights,
       CASE WHEN count(DEPARTURE_DELAY) > 0 THEN
         CAST(sign(sum(DEPARTURE_DELAY)) * ((abs(sum(DEPARTURE_DELAY)) * 200 + count(DEPARTURE_DELAY))
              div (count(DEPARTURE_DELAY) * 2)) AS DOUBLE) / 100.0 END AS avg_dep_delay,
       CASE WHEN count(ARRIVAL_DELAY) > 0 THEN
         CAST(sign(sum(ARRIVAL_DELAY)) * ((abs(sum(ARRIVAL_DELAY)) * 200 + count(ARRIVAL_DELAY))
              div (count(ARRIVAL_DELAY) * 2)) AS DOUBLE) / 100.0 END AS avg_arr_delay,
       CASE WHEN count(is_delayed) > 0 THEN
         CAST((abs(sum(is_delayed) * 100) * 200 + count(is_delayed)) div (count(is_delayed) * 2) AS DOUBLE) / 100.0
       END AS delay_rate_pct
FROM {view} WHERE status = 'completed' GROUP BY AIRLINE
"""


def airline_summary_sql(fact: DataFrame, view: str = "cleaned_flights") -> DataFrame:
    """The same summary written in Spark SQL over a temporary view."""
    fact.createOrReplaceTempView(view)
    out = fact.sparkSession.sql(AIRLINE_SUMMARY_SPARK_SQL.format(view=view))
    return out.select("airline_code", "flights", F.col("avg_dep_delay").cast("double"),
                      F.col("avg_arr_delay").cast("double"), F.col("delay_rate_pct").cast("double"))


def table_diff(a: DataFrame, b: DataFrame, left: str = "a_only", right: str = "b_only") -> DataFrame:
    """Rows of one result missing from the other, counted with multiplicity, tagged by side."""
    return (a.exceptAll(b).select(F.lit(left).alias("side"), "*")
            .unionByName(b.exceptAll(a).select(F.lit(right).alias("side"), "*")))


def worst_origins(fact: DataFrame, k: int = 5, min_n: int = 10000) -> DataFrame:
    per = (fact.where(completed()).groupBy(F.col("ORIGIN_AIRPORT").alias("origin")).agg(*_rate_parts())
           .select("origin", F.col("_n").alias("flights"), pct("_d", "_l").alias("delay_rate_pct")))
    order = [F.col("delay_rate_pct").desc_nulls_last(), F.col("origin").asc()]

    def top(df: DataFrame, variant: str) -> DataFrame:
        w = Window.orderBy(*order)
        return (df.withColumn("position", F.row_number().over(w)).where(F.col("position") <= k)
                .select(F.lit(variant).alias("variant"), "position", "origin", "flights", "delay_rate_pct"))
    return top(per, "unfiltered").unionByName(top(per.where(F.col("flights") >= min_n), "filtered"))


def airport_league(fact: DataFrame, airports: DataFrame, min_n: int = 10000, k: int = 10) -> DataFrame:
    dim = sized_broadcast(airports.select(F.col("IATA_CODE").alias("_code"), F.col("AIRPORT").alias("airport"),
                                          F.col("CITY").alias("city"), F.col("STATE").alias("state")))
    joined = fact.where(completed()).join(dim, F.col("ORIGIN_AIRPORT") == F.col("_code"), "inner")
    g = (joined.groupBy("airport", "city", "state")
         .agg(F.count(F.lit(1)).alias("departures"), mean("DEPARTURE_DELAY").alias("avg_dep_delay"),
              F.sum("is_delayed").alias("_d"), F.count("is_delayed").alias("_l"))
         .where(F.col("departures") >= min_n)
         .select("airport", "city", "state", "departures", "avg_dep_delay", pct("_d", "_l").alias("delay_rate_pct")))
    return g.orderBy(F.col("delay_rate_pct").desc_nulls_last(), "airport", "city", "state").limit(k)


def route_rank_both_ways(fact: DataFrame, min_n: int = 1000, k: int = 10) -> DataFrame:
    per = (fact.where(completed()).groupBy("route")
           .agg(F.min("ORIGIN_AIRPORT").alias("origin"), F.min("DESTINATION_AIRPORT").alias("destination"),
                F.count(F.lit(1)).alias("flights"), mean("ARRIVAL_DELAY").alias("avg_delay"),
                F.sum("is_delayed").alias("_d"), F.count("is_delayed").alias("_l"))
           .where(F.col("flights") >= min_n)
           .select("route", "origin", "destination", "flights", "avg_delay", pct("_d", "_l").alias("delay_rate_pct")))
    ranked = (per.withColumn("worst_rank", F.rank().over(Window.orderBy(F.col("delay_rate_pct").desc_nulls_last())))
              .withColumn("best_rank", F.rank().over(Window.orderBy(F.col("delay_rate_pct").asc_nulls_last()))))
    return ranked.orderBy("worst_rank", "route").limit(k)


def worst_airport_per_state(fact: DataFrame, airports: DataFrame, min_n: int = 5000, k: int = 10) -> DataFrame:
    dim = sized_broadcast(airports.select(F.col("IATA_CODE").alias("_code"), F.col("STATE").alias("state")))
    g = (fact.where(completed()).join(dim, F.col("ORIGIN_AIRPORT") == F.col("_code"), "inner")
         .groupBy("state", F.col("ORIGIN_AIRPORT").alias("origin"))
         .agg(F.count(F.lit(1)).alias("flights"), F.sum("is_delayed").alias("_d"), F.count("is_delayed").alias("_l"))
         .where(F.col("flights") >= min_n))
    rate = ratio("_d", "_l")
    w = Window.partitionBy("state").orderBy(rate.desc_nulls_last(), F.col("origin").asc())
    picks = g.withColumn("_r", F.row_number().over(w)).where("_r = 1")
    return (picks.select("state", "origin", "flights", pct("_d", "_l").alias("delay_rate_pct"))
            .orderBy(F.col("delay_rate_pct").desc_nulls_last(), "state").limit(k))


def cancellation_reason_share(fact: DataFrame) -> DataFrame:
    from tarmac.operators.clean import DECODED_REASON
    counts = (fact.where(F.col("status") == "cancelled").groupBy(F.col(DECODED_REASON).alias("cancellation_reason"))
              .agg(F.count(F.lit(1)).alias("cancellations")))
    return counts.select("cancellation_reason", "cancellations",
                         pct(F.col("cancellations"), F.sum("cancellations").over(Window.partitionBy()))
                         .alias("pct_of_cancellations"))


def hourly_profile(fact: DataFrame) -> DataFrame:
    return (fact.where(completed()).groupBy(F.col("sched_dep_hour").alias("hour"))
            .agg(F.count(F.lit(1)).alias("flights"), F.sum("is_delayed").alias("_d"), F.count("is_delayed").alias("_l"),
                 mean("DEPARTURE_DELAY").alias("avg_dep_delay"))
            .select("hour", "flights", pct("_d", "_l").alias("delay_rate_pct"), "avg_dep_delay"))


def season_weekday(fact: DataFrame) -> DataFrame:
    return (fact.where(completed()).groupBy("season", fx.weekday_label("DAY_OF_WEEK").alias("day"))
            .agg(F.sum("is_delayed").alias("_d"), F.count("is_delayed").alias("_l"))
            .select("season", "day", pct("_d", "_l").alias("delay_rate_pct")))


def cause_averages(fact: DataFrame) -> DataFrame:
    late = completed() & (F.col("ARRIVAL_DELAY") >= DELAY_THRESHOLD)
    from tarmac.operators.marts import CAUSE_NAMES
    one = fact.agg(F.count_if(late).alias("late_flights"),
                   *[F.sum(F.when(late, F.col(c))).alias(f"_{n}") for c, n in CAUSE_NAMES.items()])
    return one.select("late_flights", *[round_ratio(f"_{n}", "late_flights").alias(n) for n in CAUSE_NAMES.values()])


def late_counts(fact: DataFrame, threshold: int = DELAY_THRESHOLD) -> DataFrame:
    """Flights strictly more than ``threshold`` minutes late, per carrier (the map-reduce lesson's form)."""
    return (fact.where(F.col("ARRIVAL_DELAY") > threshold).groupBy(F.col("AIRLINE").alias("airline_code"))
            .agg(F.count(F.lit(1)).alias("late_flights"), mean("ARRIVAL_DELAY", None).alias("avg_arr_delay")))


def delay_stats_by_airline(fact: DataFrame, month: int | None = None) -> DataFrame:
    df = fact if month is None else fact.where(F.col("MONTH") == month)
    return (df.where(F.col("ARRIVAL_DELAY").isNotNull()).groupBy(F.col("AIRLINE").alias("airline_code"))
            .agg(F.count(F.lit(1)).alias("flights"), mean("ARRIVAL_DELAY", None).alias("mean_arr_delay"),
                 F.sum("ARRIVAL_DELAY").alias("sum_arr_delay"), F.max("ARRIVAL_DELAY").alias("max_arr_delay")))


def count_by(df: DataFrame, column: str) -> DataFrame:
    """Frequency of each exact value of a column (NULL is its own value)."""
    return df.groupBy(F.col(column).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("flights"))


def airline_origin_pairs(fact: DataFrame, min_n: int = 50) -> DataFrame:
    done = fact.where(completed())
    a = (done.groupBy(F.col("AIRLINE").alias("airline_code"), F.col("ORIGIN_AIRPORT").alias("place"))
         .agg(F.count(F.lit(1)).alias("flights"), mean("ARRIVAL_DELAY", None).alias("avg_delay"))
         .select(F.lit("airline_origin").alias("grain"), "airline_code", "place", "flights", "avg_delay",
                 F.lit(None).cast("int").alias("worst_dep_delay")))
    b = (done.groupBy(F.col("AIRLINE").alias("airline_code"), F.col("route").alias("place"))
         .agg(F.count(F.lit(1)).alias("flights"), mean("ARRIVAL_DELAY", None).alias("avg_delay"),
              F.max("DEPARTURE_DELAY").alias("worst_dep_delay"))
         .where(F.col("flights") >= min_n)
         .select(F.lit("route_airline").alias("grain"), "airline_code", "place", "flights", "avg_delay", "worst_dep_delay"))
    return a.unionByName(b)


def route_airline_cross(fact: DataFrame, min_n: int = 1000, max_carriers: int = 100_000) -> DataFrame:
    """Every busy route paired with every carrier's completed-flight summary.

    The product is the requested output; the carrier side has one row per carrier and is broadcast
    only after its size is checked.
    """
    routes = (fact.groupBy(F.col("ORIGIN_AIRPORT").alias("origin"), F.col("DESTINATION_AIRPORT").alias("destination"))
              .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_n))
    carriers = (fact.where(completed()).groupBy(F.col("AIRLINE").alias("airline_code"))
                .agg(F.count(F.lit(1)).alias("airline_flights"), mean("ARRIVAL_DELAY", None).alias("airline_avg_delay")))
    carriers = sized_broadcast(carriers, max_carriers)
    return routes.crossJoin(carriers)


def delay_quantiles_approx(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of arrival delay per carrier (mergeable sketches, no global sort)."""
    done = fact.where(completed() & F.col("ARRIVAL_DELAY").isNotNull())
    q = F.percentile_approx("ARRIVAL_DELAY", [0.25, 0.5, 0.75], accuracy)
    return (done.groupBy(F.col("AIRLINE").alias("airline_code")).agg(F.count(F.lit(1)).alias("flights"), q.alias("_q"))
            .select("airline_code", "flights", F.col("_q")[0].cast("double").alias("p25"),
                    F.col("_q")[1].cast("double").alias("median"), F.col("_q")[2].cast("double").alias("p75")))


def extreme_delays(fact: DataFrame, k: int = 10) -> DataFrame:
    ordered = fact.where(F.col("ARRIVAL_DELAY").isNotNull()).orderBy(
        F.col("ARRIVAL_DELAY").desc(), *[F.col(c).asc() for c in BUSINESS_KEY]).limit(k)
    w = Window.orderBy(F.col("ARRIVAL_DELAY").desc(), *[F.col(c).asc() for c in BUSINESS_KEY])
    return ordered.select(F.row_number().over(w).alias("position"), *BUSINESS_KEY, "DESTINATION_AIRPORT",
                          "ARRIVAL_DELAY", "DEPARTURE_DELAY")


def busiest(fact: DataFrame, k: int = 10) -> DataFrame:
    def top(kind: str, col: str) -> DataFrame:
        counts = fact.groupBy(F.col(col).alias("name")).agg(F.count(F.lit(1)).alias("flights"))
        w = Window.orderBy(F.col("flights").desc(), F.col("name").asc())
        best = counts.orderBy(F.col("flights").desc(), F.col("name").asc()).limit(k)
        return best.select(F.lit(kind).alias("kind"), F.row_number().over(w).alias("position"), "name", "flights")
    return top("airport", "ORIGIN_AIRPORT").unionByName(top("route", "route"))


def key_hash_sample(df: DataFrame, fraction: float = 0.1, seed: int = 42, key: list[str] = BUSINESS_KEY) -> DataFrame:
    """Bernoulli sample decided by a hash of the business key and the seed alone.

    The same rows come back on every run, partitioning and machine; a larger fraction keeps a superset.
    """
    return df.where(key_uniform(key, seed) < F.lit(fraction))


def key_uniform(key: list[str], seed: int) -> Column:
    """A uniform number in [0, 1) derived from the key columns and the seed (xxhash64)."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in key])
    return (F.pmod(h, F.lit(1 << 52)).cast("double") / float(1 << 52))


def best_and_worst(airports_mart: DataFrame, routes_mart: DataFrame, k: int = 10, metric: str = "delay_rate") -> DataFrame:
    def ends(df: DataFrame, entity: str, name: str) -> DataFrame:
        base = df.where(F.col("meets_min_sample") & F.col(metric).isNotNull()).select(
            F.col(name).alias("name"), "total_flights", F.col(metric).alias("delay_rate"))
        out = None
        for end, o in (("best", F.col("delay_rate").asc()), ("worst", F.col("delay_rate").desc())):
            w = Window.orderBy(o, F.col("name").asc())
            part = (base.withColumn("position", F.row_number().over(w)).where(F.col("position") <= k)
                    .select(F.lit(entity).alias("entity"), F.lit(end).alias("end"), "position", "name",
                            "total_flights", "delay_rate"))
            out = part if out is None else out.unionByName(part)
        return out
    return ends(airports_mart, "airport", "airport_code").unionByName(ends(routes_mart, "route", "route"))


LEADERBOARD_DIRECTION = {"delay_rate": "asc", "avg_arr_delay": "asc", "cancellation_rate": "asc",
                         "on_time_pct": "desc", "total_flights": "desc"}


def leaderboard(airline_mart: DataFrame, metric: str = "delay_rate") -> DataFrame:
    if metric not in LEADERBOARD_DIRECTION:
        raise ValueError(f"unknown leaderboard metric {metric!r}")
    v = F.col(metric).cast("double")
    o = v.asc_nulls_last() if LEADERBOARD_DIRECTION[metric] == "asc" else v.desc_nulls_last()
    w = Window.orderBy(o, F.col("airline_code").asc())
    return (airline_mart.select(F.row_number().over(w).alias("position"), "airline_code", "airline_name",
                                v.alias("value")).orderBy("position"))


COMPARE_METRICS = ["total_flights", "on_time_pct", "delay_rate", "avg_arr_delay", "cancellation_rate"]


def compare_airlines(airline_mart: DataFrame, a: str, b: str) -> DataFrame:
    def side(name: str, tag: str) -> DataFrame:
        row = airline_mart.where(F.col("airline_name") == name)
        return row.select(F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias(tag))
                                             for m in COMPARE_METRICS])))
    joined = side(a, "value_a").join(side(b, "value_b"), "metric")
    return joined.select("metric", "value_a", "value_b",
                         F.when(F.col("metric") != "total_flights", F.col("value_b") - F.col("value_a")).alias("delta"))


def airport_profile(airport_mart: DataFrame, route_mart: DataFrame, pair_mart: DataFrame, code: str) -> DataFrame:
    a = airport_mart.where(F.col("airport_code") == code).select(
        F.lit("airport").alias("part"), F.col("airport_code").alias("name"), "total_flights", "delay_rate", "avg_delay")
    d = route_mart.where(F.col("origin") == code).select(
        F.lit("destination").alias("part"), F.col("destination").alias("name"), "total_flights", "delay_rate", "avg_delay")
    p = pair_mart.where(F.col("airport_code") == code).select(
        F.lit("airline").alias("part"), F.col("airline_code").alias("name"), "total_flights", "delay_rate", "avg_delay")
    return a.unionByName(d).unionByName(p)


def ordered_trend_and_distribution(trends: DataFrame, distribution: DataFrame, dimension: str = "monthly") -> DataFrame:
    numeric = dimension in ("hourly", "day_of_week")
    t = trends.where(F.col("dimension") == dimension)
    t_order = [F.col("period").cast("int").asc(), F.col("period").asc()] if numeric else [F.col("period").asc()]
    trend = t.select(F.lit("trend").alias("part"), F.row_number().over(Window.orderBy(*t_order)).alias("position"),
                     F.col("period").alias("label"), F.col("delay_rate").cast("double").alias("value"))
    sev = severity_position(F.col("delay_bucket"))
    dist = distribution.select(F.lit("distribution").alias("part"),
                               F.row_number().over(Window.orderBy(sev, F.col("delay_bucket").asc_nulls_last())).alias("position"),
                               F.col("delay_bucket").alias("label"), F.col("percentage").cast("double").alias("value"))
    return trend.unionByName(dist)


def geo_points(airport_mart: DataFrame, clustered_only: bool = False) -> DataFrame:
    """Airports with coordinates, from a mart that has cluster columns."""
    df = airport_mart.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    if clustered_only:
        df = df.where(F.col("cluster_id").isNotNull())
    return df.select("airport_code", "airport_name", "lat", "lon", "total_flights", "delay_rate", "cluster_label")


def month_completeness(fact: DataFrame) -> DataFrame:
    return (fact.groupBy(F.col("MONTH").alias("month"))
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("ORIGIN_AIRPORT").alias("airports"),
                 F.count_if(F.col("origin_name").isNotNull()).alias("rows_with_metadata"),
                 F.sum("is_delayed").alias("_d"), F.count("is_delayed").alias("_l"))
            .select("month", "rows", "airports", "rows_with_metadata", pct("_d", "_l").alias("delay_rate")))
