"""Column rules on small hand-made rows, including edge cases."""

from fractions import Fraction

from pyspark.sql import functions as F

from tarmac.functions import flight as fx
from tarmac.functions.numeric import round_ratio
from tarmac.functions.text import WEATHER_PATTERNS, flag


def _half_away(num: int, den: int, scale: int) -> float:
    q = Fraction(abs(num), den) * 10 ** scale
    whole = int(q + Fraction(1, 2))
    return (1 if num >= 0 else -1) * whole / 10 ** scale


def test_round_ratio_is_exact_half_away_from_zero(spark):
    cases = [(1, 8, 2), (-1, 8, 2), (5, 1000, 2), (-5, 1000, 2), (2, 3, 2), (-2, 3, 4), (0, 7, 2),
             (1005, 1000, 2), (123456789, 1000, 0), (-15, 10, 0), (7, 0, 2)]
    df = spark.createDataFrame([(n, d) for n, d, _ in cases], "n long, d long")
    got = list(df.limit(1).select(
        *[round_ratio(F.lit(n), F.lit(d), s).alias(f"c{i}") for i, (n, d, s) in enumerate(cases)]).collect()[0])
    want = [None if d == 0 else _half_away(n, d, s) for n, d, s in cases]
    assert got == want


def test_hhmm_to_minutes_and_calendar(spark):
    df = spark.createDataFrame([(2400,), (0,), (1,), (1359,), (None,), (2359,)], "v int")
    got = [r[0] for r in df.select(fx.hhmm_to_minutes("v")).collect()]
    assert got == [0, 0, 1, 839, None, 1439]
    seasons = spark.createDataFrame([(m,) for m in range(1, 13)], "m int").select(fx.season("m")).collect()
    assert [r[0] for r in seasons] == ["winter", "winter", "spring", "spring", "spring", "summer", "summer",
                                       "summer", "autumn", "autumn", "autumn", "winter"]


def test_delay_band_left_closed_and_null(spark):
    df = spark.createDataFrame([(-1,), (0,), (14,), (15,), (59,), (60,), (119,), (120,), (None,)], "d int")
    got = [r[0] for r in df.select(fx.band("d")).collect()]
    assert got == ["early", "on_time", "on_time", "15-30 min", "30-60 min", "1-2 hours", "1-2 hours", "2+ hours", None]


def test_weather_text_flags(spark):
    # Remarks below are made up for the test; they mimic METAR weather groups.
    remarks = {
        "METAR KXYZ 251351Z TSRA BKN020": {"wx_thunderstorm": 1, "wx_rain": 0},
        "METAR KXYZ -SHRA FEW010": {"wx_rain": 0},
        "METAR KXYZ RASN OVC008": {"wx_rain": 0, "wx_snow": 0},
        "METAR KXYZ BLSN": {"wx_snow": 0},
        "METAR KXYZ VCTS": {"wx_thunderstorm": 0},
        "METAR KXYZ -RA BR": {"wx_rain": 1, "wx_fog": 1},
        "METAR KXYZ +SN FZFG": {"wx_snow": 1, "wx_freezing": 1},
        "METAR KXYZ HZ": {"wx_haze_smoke": 1},
        "RA": {"wx_rain": 1},
        None: {n: 0 for n in WEATHER_PATTERNS},
    }
    df = spark.createDataFrame([(k,) for k in remarks], "rem string")
    rows = df.select("rem", *[flag("rem", p).alias(n) for n, p in WEATHER_PATTERNS.items()]).collect()
    for r in rows:
        for name, want in remarks[r["rem"]].items():
            assert r[name] == want, (r["rem"], name)
