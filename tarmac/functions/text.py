"""Weather phenomenon patterns for free-text METAR/SPECI remarks.

Matching is case-sensitive.  A word boundary lies between a letter, digit or underscore and any
other character or either end of the text; the patterns spell the boundary out as character
classes so that they behave the same in every regex engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_START = "(^|[^A-Za-z0-9_])"
_END = "([^A-Za-z0-9_]|$)"


def whole_word(*tokens: str) -> str:
    return _START + "(" + "|".join(tokens) + ")" + _END


def signed_token(token: str) -> str:
    """Token with an optional + or - sign, no capital letter right before it, and a boundary after."""
    return "(^|[^A-Z])[+-]?" + token + _END


# Phenomenon flag -> pattern.  Thunderstorm TS, TSRA, TSSN, TSGR; snow SN and rain RA with an
# optional intensity sign; fog FG, BR; freezing FZRA, FZDZ, FZFG; haze or smoke HZ, FU.
WEATHER_PATTERNS = {
    "wx_thunderstorm": whole_word("TS", "TSRA", "TSSN", "TSGR"),
    "wx_snow": signed_token("SN"),
    "wx_rain": signed_token("RA"),
    "wx_fog": whole_word("FG", "BR"),
    "wx_freezing": whole_word("FZRA", "FZDZ", "FZFG"),
    "wx_haze_smoke": whole_word("HZ", "FU"),
}


def flag(text: Column | str, pattern: str) -> Column:
    """1 when the text matches the pattern, else 0 (also for NULL text)."""
    t = F.col(text) if isinstance(text, str) else text
    return F.coalesce(t.rlike(pattern).cast("int"), F.lit(0))
