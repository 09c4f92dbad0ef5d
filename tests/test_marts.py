"""Marts with least group sizes, on made-up flights with known answers."""

import pytest
from pyspark.sql import functions as F

from tarmac.domain import CAUSE_COLUMNS
from tarmac.operators import marts

# carrier, origin, destination, arrival delay (None: cancelled)
FLIGHTS = [("AA", "AAA", "BBB", d) for d in (-5, 0, 10, 20)] + [("BB", "AAA", "BBB", d) for d in (30, None)] + \
          [("AA", "BBB", "AAA", d) for d in (1, 2, 3)] + [("BB", "BBB", None, 40)]


@pytest.fixture(scope="module")
def summaries(spark):
    flights = spark.createDataFrame(FLIGHTS, "AIRLINE string, ORIGIN_AIRPORT string, DESTINATION_AIRPORT string, ARRIVAL_DELAY int")
    flown = F.col("ARRIVAL_DELAY").isNotNull()
    number = {c: F.lit(1) for c in ("sched_dep_hour", "YEAR", "MONTH", "DAY_OF_WEEK", "DISTANCE", *CAUSE_COLUMNS)}
    name = {c: F.lit("x") for c in ("airline_name", "origin_city", "dest_city", "season", "delay_category")}
    return marts.flight_summaries(flights.withColumns(number | name | {
        "route": F.concat("ORIGIN_AIRPORT", F.lit("-"), "DESTINATION_AIRPORT"),
        "status": F.when(flown, "completed").otherwise("cancelled"), "DEPARTURE_DELAY": F.col("ARRIVAL_DELAY"),
        "is_delayed": (F.col("ARRIVAL_DELAY") >= 15).cast("int")}))


def test_routes_below_the_floor_have_no_rank(summaries):
    rows = marts.route_metrics(summaries["by_route"], summaries["by_delay"], min_n=3).collect()
    got = {r["route"]: (r["total_flights"], r["median_delay"], r["delay_rate"], r["reliability_rank"]) for r in rows}
    assert got == {"AAA-BBB": (6, 10.0, 40.0, 2), "BBB-AAA": (3, 2.0, 0.0, 1), None: (1, 40.0, 100.0, None)}


def test_carriers_at_small_airports_are_left_out(summaries):
    rows = marts.airline_airport(summaries["by_route"], min_n=3).collect()
    assert {(r["airline_code"], r["airport_code"], r["total_flights"]) for r in rows} == {("AA", "AAA", 4), ("AA", "BBB", 3)}


def test_totals_and_medians_of_carriers(summaries):
    rows = marts.airline_metrics(summaries["by_route"], summaries["by_delay"]).collect()
    got = {r["airline_code"]: (r["total_flights"], r["completed_flights"], r["median_delay"], r["routes_served"]) for r in rows}
    assert got == {"AA": (7, 7, 2.0, 2), "BB": (3, 2, 30.0, 1)}
