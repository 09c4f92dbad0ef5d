"""Tables replaced in one step, the marts kept in them, and flight corrections."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tarmac.plans import corrections
from tarmac.sources import versions
from tests.conftest import assert_same_rows, data_root, duck_for


def _ids(df):
    return sorted(r["id"] for r in df.select("id").collect())


def test_table_is_made_from_itself(spark, tmp_path):
    path = f"{tmp_path}/t"
    assert versions.current_version(spark, path) == 0
    with pytest.raises(versions.NoSuchVersionError):
        versions.read_version(spark, path)
    versions.replace_table(spark.range(4), path)
    begun = versions.read_version(spark, path)
    assert versions.replace_table(begun.where("id > 1"), path, made_from=1) == 2
    assert _ids(versions.read_version(spark, path)) == [2, 3]
    assert _ids(begun) == _ids(versions.read_version(spark, path, 1)) == [0, 1, 2, 3]


def test_stopped_write_leaves_the_old_version(spark, tmp_path):
    path = f"{tmp_path}/t"
    versions.replace_table(spark.range(100), path)
    # Some partitions are written before the last one fails.
    failing = versions.read_version(spark, path).repartition(8, "id").select(
        F.when(F.col("id") == 99, F.raise_error(F.lit("stop")).cast("long")).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="stop"):
        versions.replace_table(failing, path)
    assert _ids(versions.read_version(spark, path)) == list(range(100))
    (tmp_path / "t" / "versions" / "00000002").touch()  # a run that ended while marking its version
    assert versions.current_version(spark, path) == 1 and versions.replace_table(spark.range(1), path) == 3


def test_second_writer_is_refused(spark, tmp_path):
    path = f"{tmp_path}/t"
    versions.replace_table(spark.range(3), path)
    versions.replace_table(spark.range(2), path, made_from=1)
    with pytest.raises(versions.TableReplacedError):
        versions.replace_table(spark.range(1), path, made_from=1)
    assert _ids(versions.read_version(spark, path)) == [0, 1]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_corrections_match_sql(spark, scale):
    for _ in range(2):  # again, from the corrected table
        got = corrections.apply_flight_corrections(spark, data_root(scale))
        assert_same_rows(got, duck_for(data_root(scale)), corrections.APPLY_FLIGHT_CORRECTIONS_SQL)


def test_rejected_corrections_have_a_reason(spark, tmp_path):
    day, hour = dt.date(2015, 3, 1), lambda h: dt.datetime(2015, 3, 2, h)
    flights = spark.createDataFrame([(2015, 3, 1, "AA", n, "AAA", 900, d, 5) for n, d in ((1, 5), (1, None), (2, 7), (3, 9))],
                                    "YEAR int, MONTH int, DAY int, AIRLINE string, FLIGHT_NUMBER int, ORIGIN_AIRPORT string, "
                                    "SCHEDULED_DEPARTURE int, DEPARTURE_DELAY int, ARRIVAL_DELAY int")
    # Made-up corrections: number, hour, flight, action and both delays as typed.
    typed = [(1, 1, 1, " Amend", " +8", "-3 "), (2, 1, 1, "amend", "1", "2"), (3, 5, 1, "amend", "1.5", "2"), (4, 1, 2, "REMOVE", None, "x"),
             (5, 9, 3, "void", "1", "1"), (6, 9, 3, "amend", "99999999999", "1"), (7, 9, 4, "amend", "1", "1"), (8, 9, 3, "amend", "", "1")]
    given = spark.createDataFrame([(i, hour(h), "AA", n, day, "AAA", 900, a, d, r) for i, h, n, a, d, r in typed],
                                  "correction_id long, received_at timestamp, AIRLINE string, FLIGHT_NUMBER long, flight_date date, "
                                  "ORIGIN_AIRPORT string, SCHEDULED_DEPARTURE int, action string, DEPARTURE_DELAY string, ARRIVAL_DELAY string")
    versions.replace_table(flights, f"{tmp_path}/flights")
    table = corrections.correct_table(spark, f"{tmp_path}/flights", given, f"{tmp_path}/judged")
    assert sorted(((r["FLIGHT_NUMBER"], r["DEPARTURE_DELAY"], r["ARRIVAL_DELAY"]) for r in table.collect()), key=str) == [
        (1, 1, 2), (1, None, 2), (3, 9, 5)]
    reasons = {r["correction_id"]: r["reason"] for r in versions.read_version(spark, f"{tmp_path}/judged").collect()}
    assert reasons == {1: None, 2: None, 3: "delay is no whole number", 4: None, 5: "unknown action",
                       6: "delay is no whole number", 7: "unknown flight", 8: "delay is no whole number"}
