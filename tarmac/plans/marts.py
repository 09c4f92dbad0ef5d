"""Mart and report jobs; each takes (spark, data folder) and returns a DataFrame.

The SQL constants state the same results for DuckDB over the raw tables; they share the cleaned
flights definition of :mod:`tarmac.plans.cleaning`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.domain import BUSINESS_KEY, MART_NAMES
from tarmac.functions.numeric import sql_mean, sql_pct, sql_ratio, sql_round_ratio
from tarmac.operators import marts as mart_ops
from tarmac.operators import reports
from tarmac.plans import pipeline
from tarmac.plans.cleaning import with_cleaned
from tarmac.session import work_dir
from tarmac.sources import marts as mart_io
from tarmac.sources.tables import read_table

_C = "status = 'completed'"
_KEY = ", ".join(BUSINESS_KEY)


def _sql_measures() -> dict[str, str]:
    dep_s, dep_n = f"sum(CASE WHEN {_C} THEN DEPARTURE_DELAY END)", f"count(CASE WHEN {_C} THEN DEPARTURE_DELAY END)"
    arr_s, arr_n = f"sum(CASE WHEN {_C} THEN ARRIVAL_DELAY END)", f"count(CASE WHEN {_C} THEN ARRIVAL_DELAY END)"
    return {
        "total_flights": "count(*)",
        "completed_flights": f"count(*) FILTER (WHERE {_C})",
        "on_time_pct": sql_pct("count(is_delayed) - sum(is_delayed)", "count(is_delayed)"),
        "avg_dep_delay": sql_round_ratio(dep_s, dep_n),
        "avg_arr_delay": sql_round_ratio(arr_s, arr_n),
        "cancellation_rate": sql_pct("count(*) FILTER (WHERE status = 'cancelled')", "count(*)"),
        "diversion_rate": sql_pct("count(*) FILTER (WHERE status = 'diverted')", "count(*)"),
        "delay_rate": sql_pct("sum(is_delayed)", "count(is_delayed)"),
    }


_M = _sql_measures()


def _flights(spark: SparkSession, root: str) -> DataFrame:
    return pipeline.cleaned_flights(spark, root)


# --- marts ------------------------------------------------------------------------------------

def overall_kpis(spark: SparkSession, root: str) -> DataFrame:
    """One headline row: volumes, punctuality, mean delays, rates and distinct carriers, origins and routes."""
    return pipeline.marts(spark, root)["overall_kpis"]


OVERALL_KPIS_SQL = with_cleaned(f"""
SELECT {_M['total_flights']} AS total_flights, {_M['completed_flights']} AS completed_flights,
       {_M['on_time_pct']} AS on_time_pct, {_M['avg_dep_delay']} AS avg_dep_delay,
       {_M['avg_arr_delay']} AS avg_arr_delay, {_M['cancellation_rate']} AS cancellation_rate,
       {_M['diversion_rate']} AS diversion_rate, {_M['delay_rate']} AS delay_rate,
       count(DISTINCT AIRLINE) AS airlines, count(DISTINCT ORIGIN_AIRPORT) AS airports, count(DISTINCT route) AS routes
FROM cleaned""")


def airline_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Reliability per carrier with median delay, mean distance, routes served and a delay-rate rank."""
    return pipeline.marts(spark, root)["airline_metrics"]


AIRLINE_METRICS_SQL = with_cleaned(f"""
SELECT *, CAST(rank() OVER (ORDER BY delay_rate ASC NULLS FIRST) AS INTEGER) AS rank_by_delay_rate FROM (
SELECT AIRLINE AS airline_code, min(airline_name) AS airline_name,
       {_M['total_flights']} AS total_flights, {_M['completed_flights']} AS completed_flights,
       {_M['on_time_pct']} AS on_time_pct, {_M['avg_dep_delay']} AS avg_dep_delay, {_M['avg_arr_delay']} AS avg_arr_delay,
       CAST(quantile_disc(ARRIVAL_DELAY, 0.5) FILTER (WHERE {_C}) AS DOUBLE) AS median_delay,
       {_M['cancellation_rate']} AS cancellation_rate, {_M['diversion_rate']} AS diversion_rate,
       {_M['delay_rate']} AS delay_rate, {sql_round_ratio('sum(DISTANCE)', 'count(DISTANCE)', 0)} AS avg_distance,
       count(DISTINCT route) AS routes_served
FROM cleaned GROUP BY AIRLINE)""")


def airport_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Departure performance per origin with metadata, peak delay hour, congestion and a sample flag."""
    return pipeline.marts(spark, root)["airport_metrics"]


AIRPORT_METRICS_SQL = with_cleaned(f"""
, hourly AS (
  SELECT ORIGIN_AIRPORT, sched_dep_hour AS h, count(*) AS n,
         CASE WHEN count(is_delayed) > 0 THEN CAST(sum(is_delayed) AS DOUBLE) / CAST(count(is_delayed) AS DOUBLE) END AS r
  FROM cleaned WHERE {_C} GROUP BY ALL HAVING count(*) >= 100),
peak AS (
  SELECT ORIGIN_AIRPORT, arg_max(h, (coalesce(r, -1.0), -h)) AS peak_delay_hour,
         {sql_round_ratio('max(n)', 'sum(n)', 4)} AS peak_hour_congestion_ratio
  FROM hourly GROUP BY ORIGIN_AIRPORT),
g AS (
  SELECT ORIGIN_AIRPORT, {_M['total_flights']} AS total_flights, {_M['avg_dep_delay']} AS avg_dep_delay,
         {_M['avg_arr_delay']} AS avg_delay, {_M['delay_rate']} AS delay_rate,
         {_M['cancellation_rate']} AS cancellation_rate, count(DISTINCT AIRLINE) AS airlines_served,
         count(DISTINCT DESTINATION_AIRPORT) AS destinations_served
  FROM cleaned GROUP BY ORIGIN_AIRPORT)
SELECT g.ORIGIN_AIRPORT AS airport_code, a.AIRPORT AS airport_name, a.CITY AS city, a.STATE AS state,
       a.LATITUDE AS lat, a.LONGITUDE AS lon, total_flights, avg_dep_delay, avg_delay, delay_rate, cancellation_rate,
       airlines_served, destinations_served, CAST(peak_delay_hour AS INTEGER) AS peak_delay_hour,
       peak_hour_congestion_ratio, total_flights >= 10000 AS meets_min_sample
FROM g LEFT JOIN peak p ON g.ORIGIN_AIRPORT = p.ORIGIN_AIRPORT LEFT JOIN airports a ON g.ORIGIN_AIRPORT = a.IATA_CODE""")


def route_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Reliability per directed route with median delay, distance, carriers and a rank among eligible routes."""
    return pipeline.marts(spark, root)["route_metrics"]


ROUTE_METRICS_SQL = with_cleaned(f"""
SELECT *, CASE WHEN meets_min_sample THEN CAST(rank() OVER (PARTITION BY meets_min_sample
                                              ORDER BY delay_rate ASC NULLS FIRST) AS INTEGER) END AS reliability_rank
FROM (
SELECT route, min(ORIGIN_AIRPORT) AS origin, min(DESTINATION_AIRPORT) AS destination, min(origin_city) AS origin_city,
       min(dest_city) AS dest_city, {_M['total_flights']} AS total_flights, {_M['avg_arr_delay']} AS avg_delay,
       CAST(quantile_disc(ARRIVAL_DELAY, 0.5) FILTER (WHERE {_C}) AS DOUBLE) AS median_delay,
       {_M['delay_rate']} AS delay_rate, {_M['cancellation_rate']} AS cancellation_rate,
       {sql_round_ratio('sum(DISTANCE)', 'count(DISTANCE)', 0)} AS distance, count(DISTINCT AIRLINE) AS airlines_serving,
       count(*) >= 1000 AS meets_min_sample
FROM cleaned GROUP BY route)""")


def time_trends(spark: SparkSession, root: str) -> DataFrame:
    """Delay and cancellation metrics by month, weekday, hour and season in one long table."""
    return pipeline.marts(spark, root)["time_trends"]


def _trend_sql(dimension: str, period: str) -> str:
    return (f"SELECT '{dimension}' AS dimension, {period} AS period, {_M['total_flights']} AS total_flights, "
            f"{_M['avg_arr_delay']} AS avg_delay, {_M['avg_dep_delay']} AS avg_dep_delay, "
            f"{_M['delay_rate']} AS delay_rate, {_M['cancellation_rate']} AS cancellation_rate FROM cleaned GROUP BY 2")


TIME_TRENDS_SQL = with_cleaned(" UNION ALL ".join([
    _trend_sql("monthly", "CAST(YEAR AS VARCHAR) || '-' || lpad(CAST(MONTH AS VARCHAR), 2, '0')"),
    _trend_sql("day_of_week", "CAST(DAY_OF_WEEK AS VARCHAR)"),
    _trend_sql("hourly", "CAST(sched_dep_hour AS VARCHAR)"),
    _trend_sql("seasonal", "season")]))


def delay_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Count and share of completed flights per arrival delay band."""
    return pipeline.marts(spark, root)["delay_distribution"]


DELAY_DISTRIBUTION_SQL = with_cleaned(f"""
SELECT delay_bucket, count, {sql_pct('count', 'sum(count) OVER ()')} AS percentage FROM (
  SELECT delay_category AS delay_bucket, count(*) AS count FROM cleaned WHERE {_C} GROUP BY 1)""")


def delay_causes(spark: SparkSession, root: str) -> DataFrame:
    """Minutes per delay cause over late flights, their share and minutes per late flight."""
    return pipeline.marts(spark, root)["delay_causes"]


DELAY_CAUSES_SQL = with_cleaned(f"""
, t AS (SELECT count(*) FILTER (WHERE {_C} AND ARRIVAL_DELAY >= 15) AS late,
          coalesce(sum(delay_carrier), 0) AS carrier, coalesce(sum(delay_weather), 0) AS weather,
          coalesce(sum(delay_nas), 0) AS nas, coalesce(sum(delay_security), 0) AS security,
          coalesce(sum(delay_late_aircraft), 0) AS late_aircraft FROM cleaned),
l AS (SELECT late, unnest([{{'cause': 'carrier', 'm': carrier}}, {{'cause': 'weather', 'm': weather}},
        {{'cause': 'nas', 'm': nas}}, {{'cause': 'security', 'm': security}},
        {{'cause': 'late_aircraft', 'm': late_aircraft}}], recursive := true) FROM t)
SELECT cause, CAST(m AS BIGINT) AS total_minutes, {sql_pct('m', 'sum(m) OVER ()')} AS pct_of_delay_minutes,
       {sql_round_ratio('m', 'late')} AS avg_minutes_per_late_flight FROM l""")


def airline_airport(spark: SparkSession, root: str) -> DataFrame:
    """Volume, mean arrival delay and delay rate per carrier and origin, for pairs of at least 500 flights."""
    return pipeline.marts(spark, root)["airline_airport"]


AIRLINE_AIRPORT_SQL = with_cleaned(f"""
SELECT AIRLINE AS airline_code, airline_name, ORIGIN_AIRPORT AS airport_code, count(*) AS total_flights,
       {_M['avg_arr_delay']} AS avg_delay, {_M['delay_rate']} AS delay_rate
FROM cleaned WHERE ORIGIN_AIRPORT IS NOT NULL GROUP BY ALL HAVING count(*) >= 500""")


def mart_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Mart totals against the cleaned table and headline rates against direct counts; fails on any mismatch."""
    report = mart_ops.reconcile(_flights(spark, root), pipeline.marts(spark, root))
    from tarmac.operators.quality import RuleViolation
    failed = report.where(~F.col("passed")).count()
    if failed:
        raise RuleViolation(f"{failed} mart reconciliation checks failed")
    return report


def export_mart_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every mart row as one flat JSON document in a collection named after its mart (full replace)."""
    target = f"{work_dir(spark)}/documents/{pipeline._root_id(root)}"
    return mart_io.export_documents(pipeline.marts(spark, root), target)


def mart_inventory(spark: SparkSession, root: str) -> DataFrame:
    """The stored marts with their row and column counts, as they were built."""
    return mart_io.discover_marts(spark, pipeline.mart_root(spark, root), MART_NAMES, pipeline.BUILT)


# --- report queries ---------------------------------------------------------------------------

def airline_summary(spark: SparkSession, root: str) -> DataFrame:
    """Completed flights per carrier with mean delays and delay rate (DataFrame form; the SQL form agrees)."""
    return reports.airline_summary(_flights(spark, root))


def airline_summary_sql(spark: SparkSession, root: str) -> DataFrame:
    """The Spark SQL form of :func:`airline_summary`."""
    return reports.airline_summary_sql(_flights(spark, root))


AIRLINE_SUMMARY_SQL = with_cleaned(f"""
SELECT AIRLINE AS airline_code, count(*) AS flights, {sql_mean('DEPARTURE_DELAY')} AS avg_dep_delay,
       {sql_mean('ARRIVAL_DELAY')} AS avg_arr_delay, {sql_pct('sum(is_delayed)', 'count(is_delayed)')} AS delay_rate_pct
FROM cleaned WHERE {_C} GROUP BY AIRLINE""")


def worst_origins(spark: SparkSession, root: str) -> DataFrame:
    """Origins with the highest delay rates, with and without a 10,000-flight floor (small-sample bias)."""
    return reports.worst_origins(_flights(spark, root))


WORST_ORIGINS_SQL = with_cleaned(f"""
, per AS (SELECT ORIGIN_AIRPORT AS origin, count(*) AS flights,
                 {sql_pct('sum(is_delayed)', 'count(is_delayed)')} AS delay_rate_pct
          FROM cleaned WHERE {_C} GROUP BY 1)
SELECT * FROM (
  SELECT 'unfiltered' AS variant, CAST(row_number() OVER (ORDER BY delay_rate_pct DESC NULLS LAST, origin) AS INTEGER)
         AS position, origin, flights, delay_rate_pct FROM per) WHERE position <= 5
UNION ALL
SELECT * FROM (
  SELECT 'filtered' AS variant, CAST(row_number() OVER (ORDER BY delay_rate_pct DESC NULLS LAST, origin) AS INTEGER)
         AS position, origin, flights, delay_rate_pct FROM per WHERE flights >= 10000) WHERE position <= 5""")


def airport_league(spark: SparkSession, root: str) -> DataFrame:
    """The ten airports with the worst departure delay rate among those with 10,000+ completed departures."""
    return reports.airport_league(_flights(spark, root), read_table(spark, root, "airports"))


AIRPORT_LEAGUE_SQL = with_cleaned(f"""
SELECT a.AIRPORT AS airport, a.CITY AS city, a.STATE AS state, count(*) AS departures,
       {sql_mean('DEPARTURE_DELAY')} AS avg_dep_delay, {sql_pct('sum(is_delayed)', 'count(is_delayed)')} AS delay_rate_pct
FROM cleaned c JOIN airports a ON c.ORIGIN_AIRPORT = a.IATA_CODE WHERE {_C}
GROUP BY 1, 2, 3 HAVING count(*) >= 10000 ORDER BY delay_rate_pct DESC NULLS LAST, 1, 2, 3 LIMIT 10""")


def route_rank_both_ways(spark: SparkSession, root: str) -> DataFrame:
    """Well-flown routes ranked from worst and from best; the ten worst with both ranks."""
    return reports.route_rank_both_ways(_flights(spark, root))


ROUTE_RANK_BOTH_WAYS_SQL = with_cleaned(f"""
, per AS (SELECT route, min(ORIGIN_AIRPORT) AS origin, min(DESTINATION_AIRPORT) AS destination, count(*) AS flights,
                 {sql_mean('ARRIVAL_DELAY')} AS avg_delay, {sql_pct('sum(is_delayed)', 'count(is_delayed)')} AS delay_rate_pct
          FROM cleaned WHERE {_C} GROUP BY route HAVING count(*) >= 1000)
SELECT *, CAST(rank() OVER (ORDER BY delay_rate_pct DESC NULLS LAST) AS INTEGER) AS worst_rank,
       CAST(rank() OVER (ORDER BY delay_rate_pct ASC NULLS LAST) AS INTEGER) AS best_rank
FROM per ORDER BY worst_rank, route LIMIT 10""")


def worst_airport_per_state(spark: SparkSession, root: str) -> DataFrame:
    """Per state, the origin with the worst delay rate among those with 5,000+ completed departures; top ten."""
    return reports.worst_airport_per_state(_flights(spark, root), read_table(spark, root, "airports"))


WORST_AIRPORT_PER_STATE_SQL = with_cleaned(f"""
, g AS (SELECT a.STATE AS state, c.ORIGIN_AIRPORT AS origin, count(*) AS flights, sum(is_delayed) AS d,
               count(is_delayed) AS l
        FROM cleaned c JOIN airports a ON c.ORIGIN_AIRPORT = a.IATA_CODE WHERE {_C} GROUP BY 1, 2
        HAVING count(*) >= 5000),
p AS (SELECT *, row_number() OVER (PARTITION BY state ORDER BY {sql_ratio('d', 'l')} DESC NULLS LAST, origin) AS rn
      FROM g)
SELECT state, origin, flights, {sql_pct('d', 'l')} AS delay_rate_pct FROM p WHERE rn = 1
ORDER BY delay_rate_pct DESC NULLS LAST, state LIMIT 10""")


def cancellation_reason_share(spark: SparkSession, root: str) -> DataFrame:
    """Cancellations by decoded reason as a share of all cancellations."""
    return reports.cancellation_reason_share(_flights(spark, root))


CANCELLATION_REASON_SHARE_SQL = with_cleaned(f"""
SELECT cancellation_reason, cancellations, {sql_pct('cancellations', 'sum(cancellations) OVER ()')} AS pct_of_cancellations
FROM (SELECT cancellation_reason_name AS cancellation_reason, count(*) AS cancellations FROM cleaned
      WHERE status = 'cancelled' GROUP BY 1)""")


def hourly_profile(spark: SparkSession, root: str) -> DataFrame:
    """Completed flights, delay rate and mean departure delay per scheduled departure hour."""
    return reports.hourly_profile(_flights(spark, root))


HOURLY_PROFILE_SQL = with_cleaned(f"""
SELECT sched_dep_hour AS hour, count(*) AS flights, {sql_pct('sum(is_delayed)', 'count(is_delayed)')} AS delay_rate_pct,
       {sql_mean('DEPARTURE_DELAY')} AS avg_dep_delay FROM cleaned WHERE {_C} GROUP BY 1""")


def season_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Delay rate per season and labelled weekday."""
    return reports.season_weekday(_flights(spark, root))


SEASON_WEEKDAY_SQL = with_cleaned(f"""
SELECT season, CASE DAY_OF_WEEK WHEN 1 THEN '1 Mon' WHEN 2 THEN '2 Tue' WHEN 3 THEN '3 Wed' WHEN 4 THEN '4 Thu'
                  WHEN 5 THEN '5 Fri' WHEN 6 THEN '6 Sat' ELSE '7 Sun' END AS day,
       {sql_pct('sum(is_delayed)', 'count(is_delayed)')} AS delay_rate_pct FROM cleaned WHERE {_C} GROUP BY 1, 2""")


def cause_averages(spark: SparkSession, root: str) -> DataFrame:
    """One row: late flights and the mean minutes of each delay cause over them."""
    return reports.cause_averages(_flights(spark, root))


CAUSE_AVERAGES_SQL = with_cleaned(f"""
SELECT count(*) AS late_flights, {sql_round_ratio('sum(delay_carrier)', 'count(*)')} AS carrier,
       {sql_round_ratio('sum(delay_weather)', 'count(*)')} AS weather, {sql_round_ratio('sum(delay_nas)', 'count(*)')} AS nas,
       {sql_round_ratio('sum(delay_security)', 'count(*)')} AS security,
       {sql_round_ratio('sum(delay_late_aircraft)', 'count(*)')} AS late_aircraft
FROM cleaned WHERE {_C} AND ARRIVAL_DELAY >= 15""")


def late_counts(spark: SparkSession, root: str) -> DataFrame:
    """Flights more than 15 minutes late per carrier, with their mean arrival delay (strict form)."""
    return reports.late_counts(_flights(spark, root))


LATE_COUNTS_SQL = with_cleaned(f"""
SELECT AIRLINE AS airline_code, count(*) AS late_flights, {sql_mean('ARRIVAL_DELAY', None)} AS avg_arr_delay
FROM cleaned WHERE ARRIVAL_DELAY > 15 GROUP BY 1""")


def delay_stats_by_airline(spark: SparkSession, root: str, month: int | None = None) -> DataFrame:
    """Mean, total and maximum arrival delay per carrier, over the year or one month."""
    return reports.delay_stats_by_airline(_flights(spark, root), month)


DELAY_STATS_BY_AIRLINE_SQL = with_cleaned(f"""
SELECT AIRLINE AS airline_code, count(*) AS flights, {sql_mean('ARRIVAL_DELAY', None)} AS mean_arr_delay,
       sum(ARRIVAL_DELAY) AS sum_arr_delay, max(ARRIVAL_DELAY) AS max_arr_delay
FROM cleaned WHERE ARRIVAL_DELAY IS NOT NULL GROUP BY 1""")


def flights_per_key(spark: SparkSession, root: str, column: str = "ORIGIN_AIRPORT") -> DataFrame:
    """Frequency of each raw value of a flight column (the word-count job)."""
    from tarmac.sources.tables import read_flights
    return reports.count_by(read_flights(spark, root), column)


FLIGHTS_PER_KEY_SQL = "SELECT CAST(ORIGIN_AIRPORT AS VARCHAR) AS value, count(*) AS flights FROM flights GROUP BY 1"


def airline_origin_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Completed flights and mean delay per carrier-origin, and per route-carrier (50+) with worst departure delay."""
    return reports.airline_origin_pairs(_flights(spark, root))


AIRLINE_ORIGIN_PAIRS_SQL = with_cleaned(f"""
SELECT 'airline_origin' AS grain, AIRLINE AS airline_code, ORIGIN_AIRPORT AS place, count(*) AS flights,
       {sql_mean('ARRIVAL_DELAY', None)} AS avg_delay, CAST(NULL AS INTEGER) AS worst_dep_delay
FROM cleaned WHERE {_C} GROUP BY 2, 3
UNION ALL
SELECT 'route_airline', AIRLINE, route, count(*), {sql_mean('ARRIVAL_DELAY', None)}, max(DEPARTURE_DELAY)
FROM cleaned WHERE {_C} GROUP BY 2, 3 HAVING count(*) >= 50""")


def route_airline_cross(spark: SparkSession, root: str) -> DataFrame:
    """Every route with 1,000+ flights paired with every carrier's completed-flight summary."""
    return reports.route_airline_cross(_flights(spark, root))


ROUTE_AIRLINE_CROSS_SQL = with_cleaned(f"""
, r AS (SELECT ORIGIN_AIRPORT AS origin, DESTINATION_AIRPORT AS destination, count(*) AS n FROM cleaned
        GROUP BY 1, 2 HAVING count(*) >= 1000),
c AS (SELECT AIRLINE AS airline_code, count(*) AS airline_flights, {sql_mean('ARRIVAL_DELAY', None)} AS airline_avg_delay
      FROM cleaned WHERE {_C} GROUP BY 1)
SELECT * FROM r CROSS JOIN c""")


def airline_delay_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles of arrival delay per carrier from mergeable sketches."""
    return reports.delay_quantiles_approx(_flights(spark, root))


def extreme_delays(spark: SparkSession, root: str) -> DataFrame:
    """The ten flights with the largest arrival delays."""
    return reports.extreme_delays(_flights(spark, root))


EXTREME_DELAYS_SQL = with_cleaned(f"""
SELECT CAST(row_number() OVER (ORDER BY ARRIVAL_DELAY DESC, {_KEY}) AS INTEGER) AS position, {_KEY},
       DESTINATION_AIRPORT, ARRIVAL_DELAY, DEPARTURE_DELAY
FROM cleaned WHERE ARRIVAL_DELAY IS NOT NULL ORDER BY ARRIVAL_DELAY DESC, {_KEY} LIMIT 10""")


def busiest_airports_and_routes(spark: SparkSession, root: str) -> DataFrame:
    """The ten busiest origins and the ten busiest directed routes."""
    return reports.busiest(_flights(spark, root))


BUSIEST_AIRPORTS_AND_ROUTES_SQL = with_cleaned("""
SELECT * FROM (SELECT 'airport' AS kind, CAST(row_number() OVER (ORDER BY count(*) DESC, ORIGIN_AIRPORT) AS INTEGER)
               AS position, ORIGIN_AIRPORT AS name, count(*) AS flights FROM cleaned GROUP BY ORIGIN_AIRPORT)
WHERE position <= 10
UNION ALL
SELECT * FROM (SELECT 'route' AS kind, CAST(row_number() OVER (ORDER BY count(*) DESC, route) AS INTEGER) AS position,
               route AS name, count(*) AS flights FROM cleaned GROUP BY route) WHERE position <= 10""")


def sample_flights(spark: SparkSession, root: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of cleaned flights, decided by business key and seed."""
    df = _flights(spark, root).select(*BUSINESS_KEY, "DEPARTURE_DELAY", "ARRIVAL_DELAY")
    return reports.key_hash_sample(df, fraction, seed)


def best_and_worst(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Both ends of the delay-rate ranking of eligible airports and routes."""
    m = pipeline.marts(spark, root)
    return reports.best_and_worst(m["airport_metrics"], m["route_metrics"], k)



def airline_leaderboard(spark: SparkSession, root: str, metric: str = "delay_rate") -> DataFrame:
    """Carriers ordered on one metric: delay and cancellation ascending, on-time share and volume descending."""
    return reports.leaderboard(pipeline.marts(spark, root)["airline_metrics"], metric)


def _busiest_carriers(spark: SparkSession, root: str, n: int) -> list[str]:
    top = (pipeline.marts(spark, root)["airline_metrics"]
           .orderBy(F.col("total_flights").desc(), "airline_code").limit(n).select("airline_name").collect())
    return [r["airline_name"] for r in top]


def airline_comparison(spark: SparkSession, root: str, a: str | None = None, b: str | None = None) -> DataFrame:
    """Two carriers side by side on five metrics (default: the two busiest carriers)."""
    if a is None or b is None:
        names = _busiest_carriers(spark, root, 2)
        a, b = (names + [None, None])[:2]
    return reports.compare_airlines(pipeline.marts(spark, root)["airline_metrics"], a, b)


def airport_profile(spark: SparkSession, root: str, code: str | None = None) -> DataFrame:
    """The airport page for one airport (default: the busiest origin): metrics, destinations, carriers."""
    m = pipeline.marts(spark, root)
    if code is None:
        top = m["airport_metrics"].orderBy(F.col("total_flights").desc(), "airport_code").limit(1).collect()
        code = top[0]["airport_code"] if top else ""
    return reports.airport_profile(m["airport_metrics"], m["route_metrics"], m["airline_airport"], code)


def ordered_trend_and_distribution(spark: SparkSession, root: str, dimension: str = "monthly") -> DataFrame:
    """One trend grain in natural order and the delay distribution in severity order."""
    m = pipeline.marts(spark, root)
    return reports.ordered_trend_and_distribution(m["time_trends"], m["delay_distribution"], dimension)


def month_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Per month of the cleaned table: rows, origins, rows with airport metadata and delay rate."""
    return reports.month_completeness(_flights(spark, root))


MONTH_COMPLETENESS_SQL = with_cleaned(f"""
SELECT MONTH AS month, count(*) AS rows, count(DISTINCT ORIGIN_AIRPORT) AS airports,
       count(*) FILTER (WHERE origin_name IS NOT NULL) AS rows_with_metadata,
       {sql_pct('sum(is_delayed)', 'count(is_delayed)')} AS delay_rate FROM cleaned GROUP BY 1""")


def airport_key_diff(spark: SparkSession, root: str) -> DataFrame:
    """Codes used by cleaned flights but missing from the airport dimension, and dimension codes never used."""
    from tarmac.operators.quality import key_diff
    f = _flights(spark, root)
    used = f.select(F.col("ORIGIN_AIRPORT").alias("code")).unionByName(f.select(F.col("DESTINATION_AIRPORT").alias("code")))
    dim = read_table(spark, root, "airports").select(F.col("IATA_CODE").alias("code"))
    return key_diff(used, dim)


AIRPORT_KEY_DIFF_SQL = with_cleaned("""
, used AS (SELECT ORIGIN_AIRPORT AS code FROM cleaned UNION SELECT DESTINATION_AIRPORT FROM cleaned),
dim AS (SELECT DISTINCT IATA_CODE AS code FROM airports WHERE IATA_CODE IS NOT NULL)
SELECT 'missing_from_dimension' AS side, code FROM used WHERE code IS NOT NULL AND code NOT IN (SELECT code FROM dim)
UNION ALL
SELECT 'never_used', code FROM dim WHERE code NOT IN (SELECT code FROM used WHERE code IS NOT NULL)""")

