"""Hypothetical flights with known answers, and the split's report, on made-up rows."""

import pytest
from tarmac.operators import features

REQUEST = "scenario_id long, airline string, origin string, destination string, month int, weekday int, hour int, condition string, wind double, temperature double"


def _codes(spark, *codes):
    return spark.createDataFrame([(c,) for c in codes], "IATA_CODE string")


def test_parts_of_a_split_are_reported(spark):
    rows = spark.createDataFrame([("train", 0), ("train", 1), ("test", 1)], "split string, is_delayed int")
    assert sorted(map(tuple, features.positive_rates(rows).collect())) == [("test", 1, 1.0), ("train", 2, 0.5)]
