"""Flight status from movement messages: order, repeats, batches and restarts don't change it."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tarmac.streaming import movements


def _messages():
    """Made-up messages of two flights: one with a corrected arrival, one cancelled after it left the gate."""
    day, key = dt.date(2015, 3, 1), lambda number: ("XX", number, dt.date(2015, 3, 1), "AAA", 800)
    at = lambda hour: dt.datetime.combine(day, dt.time(hour))
    return [(1, at(8), *key(1), "out", 4), (2, at(10), *key(1), "in", 30), (3, at(11), *key(1), "in", 12), (4, at(11), *key(1), "out", None),
            (4, at(11), *key(1), "out", None), (5, at(12), *key(1), "in", None), (6, at(8), *key(2), "out", 7), (7, at(9), *key(2), "cancel", None),
            (8, at(13), *key(1), "OUT", 99), (9, at(13), *key(3), "taxi", 1)]


def test_status_is_the_same_in_any_order_and_after_restarts(spark, tmp_path):
    rows = _messages()
    want = {(1, "arrived", 4, 12, 12), (2, "cancelled", 7, None, 9)}
    for order in range(3):
        random.Random(order).shuffle(rows)
        folder, work = f"{tmp_path}/messages{order}", f"{tmp_path}/work{order}"
        for part in (rows[:3], rows[3:], rows[:2]):  # the last file repeats messages
            spark.createDataFrame(part, movements.MESSAGES).repartition(2).write.mode("append").parquet(folder)
            movements.follow(spark, folder, work)
        got = movements.flight_status(spark, work)
        assert {(r["FLIGHT_NUMBER"], r["status"], r["departure_delay"], r["arrival_delay"], r["hour"])
                for r in got.withColumn("hour", F.hour("last_sent_at")).collect()} == want


def test_agreement_needs_one_equal_record(spark, tmp_path):
    status = spark.createDataFrame([("XX", n, dt.date(2015, 3, 1), "AAA", 800, s, d, None, None) for n, s, d in
                                    ((1, "arrived", 5), (2, "departed", 5), (3, "cancelled", None), (4, "arrived", 5))],
                                   "AIRLINE string, FLIGHT_NUMBER long, flight_date date, ORIGIN_AIRPORT string, SCHEDULED_DEPARTURE int, "
                                   "status string, departure_delay int, arrival_delay int, last_sent_at timestamp")
    record = lambda n, cancelled, delay: ("XX", n, dt.date(2015, 3, 1), "AAA", 800, cancelled, 0, delay, None)
    flights = spark.createDataFrame([record(1, 0, 9), record(1, 0, 5), record(1, 0, 5), record(2, 0, 5), record(3, 1, None)],
                                    "AIRLINE string, FLIGHT_NUMBER long, flight_date date, ORIGIN_AIRPORT string, SCHEDULED_DEPARTURE int, "
                                    "CANCELLED int, DIVERTED int, DEPARTURE_DELAY int, ARRIVAL_DELAY int")
    got = movements.with_agreement(status, flights).select("FLIGHT_NUMBER", "agrees").collect()
    assert sorted(map(tuple, got)) == [(1, True), (2, False), (3, True), (4, False)]
