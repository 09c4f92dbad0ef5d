"""Flight times in UTC, the weather at both ends of a trip, and connections, on made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tarmac.functions.flight import local_to_utc
from tarmac.operators import sequence

UTC = dt.timezone.utc


@pytest.mark.parametrize("day,minutes,zone,want", [
    ((2015, 3, 8), 90, "America/New_York", (2015, 3, 8, 6, 30)),     # an hour before the clock goes forward
    ((2015, 3, 8), 150, "America/New_York", (2015, 3, 8, 7, 30)),    # a time that is skipped
    ((2015, 3, 8), 180, "America/New_York", (2015, 3, 8, 7, 0)),
    ((2015, 11, 1), 90, "America/Chicago", (2015, 11, 1, 6, 30)),    # a time that comes twice
    ((2015, 11, 1), 120, "America/Chicago", (2015, 11, 1, 8, 0)),
    ((2015, 7, 1), 1440, "America/Phoenix", (2015, 7, 2, 7, 0)),
    ((2015, 7, 1), 60, "Mars/Base", None), ((2015, 7, 1), 60, None, None)])
def test_local_times(spark, day, minutes, zone, want):
    row = spark.createDataFrame([(dt.date(*day), minutes, zone)], "day date, minutes int, zone string")
    got = row.select(F.unix_seconds(local_to_utc("day", "minutes", F.col("zone")))).first()[0]
    assert got == (want and dt.datetime(*want, tzinfo=UTC).timestamp())


def test_connections_equal_brute_force(spark):
    import random
    rng = random.Random(3)
    rows = [(rng.choice("XY"), *rng.sample(["A", "B", "C"], 2), dep, dep + rng.randint(40, 200), rng.choice([None, 0, 30, 60]),
             rng.choice([None, -5, 40]), rng.choice(["completed"] * 5 + ["cancelled"])) for dep in rng.choices(range(1500), k=150)]
    flights = spark.createDataFrame(rows, "AIRLINE string, ORIGIN_AIRPORT string, DESTINATION_AIRPORT string, d int, a int, "
                                          "ARRIVAL_DELAY int, DEPARTURE_DELAY int, status string").withColumns(
        {"dep_utc": F.timestamp_seconds(F.col("d") * 60), "arr_utc": F.timestamp_seconds(F.col("a") * 60)})
    want = {}
    for f in rows:
        for g in rows:
            if f[0] == g[0] and f[2] == g[1] and g[2] != f[1] and 45 <= g[3] - f[4] <= 180:
                n, missed = want.get((f[2], f[0]), (0, 0))
                late = f[7] != "completed" or g[7] != "completed" or g[3] + (g[6] or 0) - f[4] - (f[5] or 0) < 30
                want[f[2], f[0]] = n + 1, missed + late
    got = {(r[0], r[1]): (r[2], r[3]) for r in sequence.missed_connections(flights).collect()}
    assert got == want
