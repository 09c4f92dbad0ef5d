"""Forecasts, input drift and row accounting on small made-up flights with known answers."""

import datetime

import pytest
from tarmac.operators.features import attach_rates, rates_by_fold
from tarmac.plans import pipeline
from tarmac.sources.tables import RowContractError


def _days(spark, rows):
    return spark.createDataFrame([(a, datetime.date(2015, m, d), y) for a, m, d, y in rows],
                                 "ORIGIN_AIRPORT string, flight_date date, is_delayed int")


def test_training_rows_never_see_their_own_label(spark):
    one = {"ORIGIN_AIRPORT": "AAA", "DESTINATION_AIRPORT": "BBB", "AIRLINE": "XX", "route": "AAA-BBB", "sched_dep_hour": 8}
    rows = [(*one.values(), fold, label) for fold, label in ((0, 1), (1, 0), (2, 0), (-1, 1))]
    df = spark.createDataFrame(rows, "ORIGIN_AIRPORT string, DESTINATION_AIRPORT string, AIRLINE string, route string, "
                                     "sched_dep_hour int, fold int, is_delayed int")
    rates = rates_by_fold(df.where("fold >= 0"), m=1)
    got = {r["fold"]: r["origin_delay_rate"] for r in attach_rates(df, rates).collect()}
    prior = 1 / 3
    assert got == pytest.approx({0: prior / 3, 1: (1 + prior) / 3, 2: (1 + prior) / 3, -1: (1 + prior) / 4})


def test_a_step_that_loses_rows_stops_the_run():
    good = [(1, "raw", 10, 0), (2, "deduplicated", 8, -2), (3, "outcomes", 8, 0)]
    pipeline.check_ledger(good)
    with pytest.raises(RowContractError, match="outcomes"):
        pipeline.check_ledger([*good[:2], (3, "outcomes", 7, 0)])
    with pytest.raises(RowContractError, match="deduplicated"):
        pipeline.check_ledger([good[0], (2, "deduplicated", 7, -2)])
