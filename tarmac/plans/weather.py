"""Weather jobs: station map, parsed reports, hourly airport weather, enriched flights and their reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.domain import BUSINESS_KEY, WEATHER_COLUMNS, WEATHER_FLAGS
from tarmac.functions.numeric import sql_pct, sql_ratio
from tarmac.functions.text import WEATHER_PATTERNS
from tarmac.operators import quality, sequence
from tarmac.operators import weather as wx
from tarmac.plans import pipeline
from tarmac.plans.cleaning import with_cleaned
from tarmac.sources.tables import RowContractError, open_folders, read_table, small_reads

_KEY = ", ".join(BUSINESS_KEY)


def station_map(spark: SparkSession, root: str, top_n: int = 60) -> DataFrame:
    """Stage: one weather station per busiest airport."""
    def build(path: str) -> None:
        wx.resolve_stations(read_table(spark, root, "airports"), read_table(spark, root, "stations"),
                            pipeline.cleaned_flights(spark, root), top_n).repartition(1).write.mode("overwrite").parquet(path)
    return pipeline.stage(spark, root, f"station_map_{top_n}", build)


def parsed_reports(spark: SparkSession, root: str) -> DataFrame:
    """Stage: parsed FM-15 reports with their six text flags; stops if a sentinel survives."""
    def build(path: str) -> None:
        parsed = wx.parse_observations(read_table(spark, root, "observations"))
        flagged = parsed.select("*", *[wx.flag("REM", p).alias(n) for n, p in WEATHER_PATTERNS.items()])
        flagged.write.mode("overwrite").parquet(path)
        report = quality.rule_report(spark.read.parquet(path).agg(*wx.weather_rule_counts(spark.read.parquet(path))),
                                     list(wx.WEATHER_RULES))
        quality.enforce_rules(report)
    return pipeline.stage(spark, root, "parsed_reports", build)


def hourly_table(spark: SparkSession, root: str) -> DataFrame:
    """Stage: one weather row per (airport, date, hour)."""
    def build(path: str) -> None:
        wx.hourly_weather(parsed_reports(spark, root), station_map(spark, root)).write.mode("overwrite").parquet(path)
    return pipeline.stage(spark, root, "hourly_weather", build)


def weather_flights(spark: SparkSession, root: str) -> DataFrame:
    """Stage: curated flights plus the origin's weather at departure; row count must stay the same."""
    def build(path: str) -> None:
        from pyspark.sql import Observation
        fact = pipeline.cleaned_flights(spark, root)
        before, after = Observation("wx_before"), Observation("wx_after")
        joined = wx.attach_weather(fact.observe(before, F.count(F.lit(1)).alias("rows")), hourly_table(spark, root))
        with small_reads(spark), open_folders(spark):
            joined.observe(after, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").partitionBy("MONTH").parquet(path)
        if before.get["rows"] != after.get["rows"]:
            raise RowContractError(f"weather join changed the row count: {before.get['rows']} -> {after.get['rows']}")
        back = spark.read.parquet(path).count()
        if back != after.get["rows"]:
            raise RowContractError(f"weather table read back {back} rows, wrote {after.get['rows']}")
    return pipeline.stage(spark, root, "weather_flights", build)


# --- jobs ---------------------------------------------------------------------------------------

def resolve_weather_stations(spark: SparkSession, root: str) -> DataFrame:
    """The weather station of each of the 60 busiest airports: ICAO match, else the nearest active station."""
    return station_map(spark, root)


def parse_weather_observations(spark: SparkSession, root: str) -> DataFrame:
    """Routine hourly reports as typed readings with every sentinel mapped to NULL."""
    return parsed_reports(spark, root).select("station_id", "obs_ts", *wx.READINGS, "precip_mm", "REM")


def _part_sql(field: str, i: int) -> str:
    return f"try_cast(string_split({field}, ',')[{i + 1}] AS DOUBLE)"


def _reading_sql(field: str, i: int, sentinel: int, divisor: int) -> str:
    v = _part_sql(field, i)
    scaled = v if divisor == 1 else f"{v} / {float(divisor)}"
    return f"CASE WHEN {v} <> {float(sentinel)} THEN {scaled} END"


PARSED_SQL_CTE = """
parsed AS (
  SELECT STATION AS station_id, strptime(DATE, '%Y-%m-%dT%H:%M:%S') AS obs_ts, """ + ", ".join(
    f"{_reading_sql(*spec)} AS {name}" for name, spec in wx.READINGS.items()) + f""",
    CASE WHEN AA1 IS NULL THEN 0.0 ELSE {_reading_sql('AA1', 1, 9999, 10)} END AS precip_mm, REM,
    """ + ", ".join(f"coalesce(CAST(regexp_matches(REM, '{p}') AS INTEGER), 0) AS {n}"
                    for n, p in WEATHER_PATTERNS.items()) + """
  FROM observations WHERE REPORT_TYPE = 'FM-15')"""

PARSE_WEATHER_OBSERVATIONS_SQL = "WITH " + PARSED_SQL_CTE + """
SELECT station_id, obs_ts, wind_dir, wind_speed, temp_c, dewpoint_c, visibility_m, ceiling_m, precip_mm, REM FROM parsed"""


def weather_text_flags(spark: SparkSession, root: str) -> DataFrame:
    """Six weather-phenomenon flags per routine report, from its free-text remark."""
    return parsed_reports(spark, root).select("station_id", "obs_ts", *WEATHER_FLAGS)


WEATHER_TEXT_FLAGS_SQL = "WITH " + PARSED_SQL_CTE + f"\nSELECT station_id, obs_ts, {', '.join(WEATHER_FLAGS)} FROM parsed"


def weather_flag_prevalence(spark: SparkSession, root: str) -> DataFrame:
    """How often each weather flag occurs over all parsed reports (%)."""
    return wx.flag_prevalence(parsed_reports(spark, root))


_STATION_SQL_CTE = """
, busiest AS (SELECT ORIGIN_AIRPORT AS iata, count(*) AS flights FROM cleaned GROUP BY 1
              ORDER BY flights DESC, iata LIMIT 60),
active AS (SELECT USAF, WBAN, STATION_NAME AS station_name, trim(ICAO) AS icao, LAT, LON, "END" FROM stations
           WHERE BEGIN <= 20150101 AND "END" >= 20151231 AND LAT IS NOT NULL AND LON IS NOT NULL),
icao_best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY icao ORDER BY "END" DESC, USAF, WBAN) AS rn
              FROM active WHERE icao IS NOT NULL AND length(icao) > 0) WHERE rn = 1),
by_icao AS (SELECT b.iata, s.USAF AS usaf, s.WBAN AS wban, s.station_name, 'icao' AS method,
                   CAST(NULL AS DOUBLE) AS distance_km, b.flights
            FROM busiest b JOIN icao_best s ON s.icao = 'K' || b.iata),
rest AS (SELECT b.*, a.LATITUDE AS alat, a.LONGITUDE AS alon FROM busiest b JOIN airports a ON a.IATA_CODE = b.iata
         WHERE b.iata NOT IN (SELECT iata FROM by_icao) AND a.LATITUDE IS NOT NULL AND a.LONGITUDE IS NOT NULL),
dist AS (SELECT r.iata, r.flights, s.USAF, s.WBAN, s.station_name,
                2 * 6371.0 * asin(sqrt(pow(sin((radians(s.LAT) - radians(r.alat)) / 2), 2)
                  + cos(radians(r.alat)) * cos(radians(s.LAT)) * pow(sin((radians(s.LON) - radians(r.alon)) / 2), 2)))
                  AS distance_km
         FROM rest r CROSS JOIN active s),
nearest AS (SELECT iata, USAF AS usaf, WBAN AS wban, station_name, 'nearest' AS method, distance_km, flights FROM (
              SELECT *, row_number() OVER (PARTITION BY iata ORDER BY distance_km, USAF, WBAN) AS rn FROM dist)
            WHERE rn = 1),
station_map AS (SELECT iata, usaf, wban, usaf || wban AS station_id, station_name, method, distance_km, flights
                FROM (SELECT * FROM by_icao UNION ALL SELECT * FROM nearest))"""

RESOLVE_WEATHER_STATIONS_SQL = with_cleaned(_STATION_SQL_CTE + "\nSELECT * FROM station_map")

_HOURLY_SQL_CTE = _STATION_SQL_CTE + ", " + PARSED_SQL_CTE + """,
hourly AS (
  SELECT m.iata AS airport, CAST(p.obs_ts AS DATE) AS obs_date, CAST(hour(p.obs_ts) AS INTEGER) AS obs_hour,
         avg(temp_c) AS temp_c, avg(dewpoint_c) AS dewpoint_c, avg(wind_speed) AS wind_speed,
         min(visibility_m) AS visibility_m, min(ceiling_m) AS ceiling_m, max(precip_mm) AS precip_mm, """ + ", ".join(
    f"max({f}) AS {f}" for f in WEATHER_FLAGS) + """
  FROM parsed p JOIN station_map m ON p.station_id = m.station_id GROUP BY 1, 2, 3),
wflights AS (
  SELECT c.*, """ + ", ".join(f"h.{c}" for c in WEATHER_COLUMNS) + """
  FROM cleaned c LEFT JOIN hourly h
    ON c.ORIGIN_AIRPORT = h.airport AND c.flight_date = h.obs_date AND c.sched_dep_hour = h.obs_hour)"""


def with_weather(select: str) -> str:
    return with_cleaned(_HOURLY_SQL_CTE + "\n" + select)


def hourly_airport_weather(spark: SparkSession, root: str) -> DataFrame:
    """Parsed reports reduced to one weather row per airport, date and hour through the station map."""
    return hourly_table(spark, root)


HOURLY_AIRPORT_WEATHER_SQL = with_weather("SELECT * FROM hourly")


def enrich_flights_weather(spark: SparkSession, root: str) -> DataFrame:
    """Every cleaned flight with its origin's weather at the scheduled departure hour (row count unchanged)."""
    return weather_flights(spark, root).select(*BUSINESS_KEY, *WEATHER_COLUMNS)


ENRICH_FLIGHTS_WEATHER_SQL = with_weather(f"SELECT {_KEY}, {', '.join(WEATHER_COLUMNS)} FROM wflights")


def trip_weather(spark: SparkSession, root: str) -> DataFrame:
    """Every flight's scheduled times in UTC, and the latest weather report before them at both ends of the trip."""
    flights = pipeline.cleaned_flights(spark, root).select(
        *BUSINESS_KEY, "DESTINATION_AIRPORT", "flight_date", "sched_dep_min", "SCHEDULED_TIME")
    trips = wx.with_trip_times(flights, read_table(spark, root, "airport_zones"))
    for airport, at, prefix in (("ORIGIN_AIRPORT", "dep_utc", "origin"), ("DESTINATION_AIRPORT", "arr_utc", "dest")):
        trips = wx.latest_reports(trips, parsed_reports(spark, root), station_map(spark, root), airport, at, prefix)
    return trips.drop("DESTINATION_AIRPORT", "flight_date", "sched_dep_min", "SCHEDULED_TIME")


def missed_connections(spark: SparkSession, root: str) -> DataFrame:
    """Possible connections at each airport and carrier, and how many of them passengers would have missed."""
    flights = wx.with_trip_times(pipeline.cleaned_flights(spark, root), read_table(spark, root, "airport_zones"))
    return sequence.missed_connections(flights)


def weather_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of flights with a weather reading: overall, at mapped airports, and per mapped airport."""
    return wx.coverage(weather_flights(spark, root), station_map(spark, root))


WEATHER_COVERAGE_SQL = with_weather(f"""
, per AS (SELECT ORIGIN_AIRPORT, count(*) AS flights, count(temp_c) AS covered FROM wflights GROUP BY 1),
mapped AS (SELECT DISTINCT iata FROM station_map)
SELECT 'all' AS scope, CAST(NULL AS VARCHAR) AS airport, sum(flights) AS flights, sum(covered) AS covered,
       {sql_pct('sum(covered)', 'sum(flights)')} AS coverage_pct FROM per
UNION ALL
SELECT 'mapped', NULL, coalesce(sum(flights), 0), coalesce(sum(covered), 0),
       {sql_pct('coalesce(sum(covered), 0)', 'coalesce(sum(flights), 0)')} FROM per WHERE ORIGIN_AIRPORT IN (SELECT iata FROM mapped)
UNION ALL
SELECT 'airport', m.iata, coalesce(p.flights, 0), coalesce(p.covered, 0),
       {sql_pct('coalesce(p.covered, 0)', 'coalesce(p.flights, 0)')}
FROM mapped m LEFT JOIN per p ON p.ORIGIN_AIRPORT = m.iata""")


def metar_text_samples(spark: SparkSession, root: str, n: int = 500) -> DataFrame:
    """The first 500 routine reports whose remark holds a METAR text, by time, station and text."""
    return wx.metar_samples(parsed_reports(spark, root), n)


METAR_TEXT_SAMPLES_SQL = "WITH " + PARSED_SQL_CTE + """
SELECT station_id, obs_ts, REM FROM parsed WHERE contains(REM, 'METAR') ORDER BY obs_ts, station_id, REM LIMIT 500"""


def weather_flag_lift(spark: SparkSession, root: str) -> DataFrame:
    """Delay rate under each weather phenomenon against all weather-matched completed flights."""
    return wx.flag_lift(weather_flights(spark, root))


WEATHER_FLAG_LIFT_SQL = with_weather(f"""
, base AS (SELECT * FROM wflights WHERE status = 'completed' AND temp_c IS NOT NULL AND is_delayed IS NOT NULL),
b AS (SELECT {sql_ratio('100 * sum(is_delayed)', 'count(*)')} AS base_rate FROM base),
f AS (""" + " UNION ALL ".join(
    f"SELECT '{f}' AS flag, count(*) AS flights, {sql_ratio('100 * sum(is_delayed)', 'count(*)')} AS delay_rate "
    f"FROM base WHERE {f} = 1" for f in WEATHER_FLAGS) + """)
SELECT flag, flights, delay_rate, base_rate, delay_rate - base_rate AS lift_pts FROM f, b WHERE flights >= 500""")


def banded_weather_delay_rates(spark: SparkSession, root: str) -> DataFrame:
    """Delay rate of completed flights by departure visibility band and wind-speed band."""
    return wx.banded_rates(weather_flights(spark, root))


def _band_sql(measure: str, col: str, e: list[int]) -> str:
    order = (f"CASE WHEN {col} < {e[0]} THEN 1 WHEN {col} < {e[1]} THEN 2 WHEN {col} < {e[2]} THEN 3 "
             f"WHEN {col} IS NOT NULL THEN 4 END")
    labels = f"['<{e[0]}', '{e[0]}-{e[1]}', '{e[1]}-{e[2]}', '>={e[2]}']"
    return (f"SELECT '{measure}' AS measure, {labels}[{order}] AS band, CAST({order} AS INTEGER) AS band_order, "
            f"count(*) AS flights, {sql_ratio('100 * sum(is_delayed)', 'count(*)')} AS delay_rate "
            f"FROM wflights WHERE status = 'completed' AND is_delayed IS NOT NULL GROUP BY 1, 2, 3")


BANDED_WEATHER_DELAY_RATES_SQL = with_weather(_band_sql("visibility", "visibility_m", [1600, 4800, 9999])
                                              + " UNION ALL " + _band_sql("wind", "wind_speed", [3, 8, 13]))


def weather_climatology(spark: SparkSession, root: str) -> DataFrame:
    """Typical weather per origin and month (means over completed flights with a reading, 4 decimals)."""
    return wx.climatology(weather_flights(spark, root))


WEATHER_CLIMATOLOGY_SQL = with_weather("""
SELECT ORIGIN_AIRPORT AS origin, MONTH AS month, """ + ", ".join(
    f"round(avg(CAST({c} AS DOUBLE)), 4) AS {c}" for c in WEATHER_COLUMNS) + """
FROM wflights WHERE status = 'completed' AND temp_c IS NOT NULL GROUP BY 1, 2""")


FLIGHT_RULES = ["origin_code_length", "dest_code_length", "clock_minutes", "flight_date_valid"]


def rule_violations(spark: SparkSession, root: str) -> DataFrame:
    """Domain-rule violations on cleaned flights and parsed weather; stops the run when any rule fails."""
    f = pipeline.cleaned_flights(spark, root)
    mins = ["sched_dep_min", "actual_dep_min", "sched_arr_min", "actual_arr_min"]
    bad_clock = None
    for c in mins:
        cond = F.col(c).isNotNull() & ~F.col(c).between(0, 1439)
        bad_clock = cond if bad_clock is None else bad_clock | cond
    flights = f.agg(F.count_if(F.coalesce(F.length("ORIGIN_AIRPORT") != 3, F.lit(True))).alias("origin_code_length"),
                    F.count_if(F.coalesce(F.length("DESTINATION_AIRPORT") != 3, F.lit(True))).alias("dest_code_length"),
                    F.count_if(bad_clock).alias("clock_minutes"),
                    F.count_if(F.col("flight_date").isNull()).alias("flight_date_valid"))
    parsed = parsed_reports(spark, root)
    weather = parsed.agg(*wx.weather_rule_counts(parsed))
    report = quality.rule_report(flights.crossJoin(weather), FLIGHT_RULES + list(wx.WEATHER_RULES))
    return quality.enforce_rules(report)
