"""Column rules of the flight domain: outcome, delay flags and bands, clock minutes, calendar fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.domain import CANCELLATION_REASONS, DELAY_BANDS, DELAY_THRESHOLD


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def outcome(cancelled: Column | str = "CANCELLED", diverted: Column | str = "DIVERTED") -> Column:
    """'cancelled', else 'diverted', else 'completed'."""
    return (F.when(_col(cancelled) == 1, "cancelled")
            .when(_col(diverted) == 1, "diverted")
            .otherwise("completed"))


def decode_reason(reason: Column | str = "CANCELLATION_REASON") -> Column:
    """Cancellation reason code to its meaning; unknown codes give NULL."""
    mapping = F.create_map(*[F.lit(x) for kv in CANCELLATION_REASONS.items() for x in kv])
    return F.try_element_at(mapping, _col(reason))


def late_flag(delay: Column | str, completed: Column, threshold: int = DELAY_THRESHOLD) -> Column:
    """1 when delay >= threshold on a completed flight, 0 when below; NULL otherwise or on NULL delay."""
    d = _col(delay)
    return F.when(completed & d.isNotNull(), (d >= threshold).cast("int"))


def band(value: Column | str, bands=DELAY_BANDS) -> Column:
    """Left-closed banding: the first band whose upper edge exceeds the value; NULL stays NULL."""
    v = _col(value)
    expr = None
    for upper, label in bands:
        if upper is None:
            expr = expr.when(v.isNotNull(), label) if expr is not None else F.when(v.isNotNull(), label)
        else:
            expr = expr.when(v < upper, label) if expr is not None else F.when(v < upper, label)
    return expr


def hhmm_to_minutes(c: Column | str) -> Column:
    """HHMM clock value to minutes since midnight: (v div 100) * 60 + v mod 100; 2400 gives 0."""
    v = _col(c)
    hours = ((v - v % 100) / 100).cast("int")
    return F.when(v == 2400, F.lit(0)).otherwise(hours * 60 + v % 100)


def time_of_day(hour: Column | str) -> Column:
    h = _col(hour)
    return (F.when(h < 6, "night").when(h < 12, "morning").when(h < 18, "afternoon")
            .when(h.isNotNull(), "evening"))


def season(month: Column | str) -> Column:
    m = _col(month)
    return (F.when(m.isin(12, 1, 2), "winter").when(m.isin(3, 4, 5), "spring")
            .when(m.isin(6, 7, 8), "summer").when(m.isNotNull(), "autumn"))


def is_weekend(day_of_week: Column | str) -> Column:
    return _col(day_of_week).isin(6, 7)


def route_key(origin: Column | str = "ORIGIN_AIRPORT", dest: Column | str = "DESTINATION_AIRPORT") -> Column:
    """Directed route key ORIGIN-DEST."""
    return F.concat(_col(origin), F.lit("-"), _col(dest))


def weekday_label(day_of_week: Column | str) -> Column:
    """'1 Mon' .. '6 Sat' for 1..6 and '7 Sun' otherwise."""
    d = _col(day_of_week)
    names = {1: "1 Mon", 2: "2 Tue", 3: "3 Wed", 4: "4 Thu", 5: "5 Fri", 6: "6 Sat"}
    expr = None
    for k, label in names.items():
        expr = F.when(d == k, label) if expr is None else expr.when(d == k, label)
    return expr.otherwise("7 Sun")


#: Zones in which airports may lie; others are treated as unknown.
TIME_ZONES = ["America/New_York", "America/Chicago", "America/Denver", "America/Phoenix", "America/Los_Angeles"]


def local_to_utc(date: str, minutes: str, zone: Column) -> Column:
    """The moment of a local date and clock minutes in a time zone; NULL if the zone is none of ``TIME_ZONES``.

    Of a clock hour that comes twice it is the first pass; one that is skipped counts by the offset before it.
    """
    local = F.timestamp_seconds(F.unix_date(F.col(date)).cast("long") * 86400 + F.col(minutes) * 60)
    return F.when(zone.isin(TIME_ZONES), F.to_utc_timestamp(local, F.when(zone.isin(TIME_ZONES), zone).otherwise("UTC")))
