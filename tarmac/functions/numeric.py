"""Exact ratio and rounding expressions.

Rates and means are computed from integer sums and counts, then rounded half away from zero with
integer arithmetic.  The result is the correctly rounded value of the exact ratio, independent of
partitioning or summation order, and equal to what any SQL engine gives with the same formula.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(a: Column, b: Column) -> Column:
    """Exact integer division ``a div b`` for non-negative ``a`` and positive ``b`` (longs)."""
    exact_multiple = (a - F.pmod(a, b)).cast("decimal(38,0)")
    return (exact_multiple / b.cast("decimal(38,0)")).cast("long")


def round_ratio(num: Column | str, den: Column | str, scale: int = 2) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` decimals, as double; NULL when den is 0 or NULL."""
    num, den = _col(num).cast("long"), _col(den).cast("long")
    p = 10 ** scale
    quotient = floor_div(F.abs(num) * (2 * p) + den, den * 2)
    signed = F.signum(num).cast("long") * quotient
    return F.when(den > 0, signed.cast("double") / F.lit(float(p)))


def ratio(num: Column | str, den: Column | str) -> Column:
    """Unrounded ``num / den`` as double; NULL when den is 0 or NULL."""
    num, den = _col(num), _col(den)
    return F.when(den > 0, num.cast("double") / den.cast("double"))


def pct(num: Column | str, den: Column | str, scale: int | None = 2) -> Column:
    """``100 * num / den``; rounded half away from zero when ``scale`` is given."""
    scaled = _col(num).cast("long") * 100
    return ratio(scaled, den) if scale is None else round_ratio(scaled, den, scale)


def mean(c: Column | str, scale: int | None = 2) -> Column:
    """Aggregate: mean of an integer column over non-NULL values, exactly rounded (or unrounded)."""
    c = _col(c)
    total, n = F.sum(c), F.count(c)
    return ratio(total, n) if scale is None else round_ratio(total, n, scale)


def round_half_away(c: Column | str, scale: int) -> Column:
    """Round a double half away from zero (decimal string semantics, as Spark's ``round``)."""
    return F.round(_col(c), scale)


# SQL twins used by the DuckDB cross-checks.

def sql_round_ratio(num: str, den: str, scale: int = 2) -> str:
    p = 10 ** scale
    n, d = f"CAST(({num}) AS BIGINT)", f"CAST(({den}) AS BIGINT)"
    return (f"(CASE WHEN {d} > 0 THEN CAST(sign({n}) * ((abs({n}) * {2 * p} + {d}) // ({d} * 2)) "
            f"AS DOUBLE) / {float(p)} END)")


def sql_ratio(num: str, den: str) -> str:
    return f"(CASE WHEN ({den}) > 0 THEN CAST(({num}) AS DOUBLE) / CAST(({den}) AS DOUBLE) END)"


def sql_pct(num: str, den: str, scale: int | None = 2) -> str:
    scaled = f"CAST(({num}) AS BIGINT) * 100"
    return sql_ratio(scaled, den) if scale is None else sql_round_ratio(scaled, den, scale)


def sql_mean(col: str, scale: int | None = 2) -> str:
    return (sql_ratio(f"sum({col})", f"count({col})") if scale is None
            else sql_round_ratio(f"sum({col})", f"count({col})", scale))
