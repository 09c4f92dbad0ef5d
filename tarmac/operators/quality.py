"""Profiling and data-quality checks.  Each check is one or two aggregations returning a report frame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.domain import BUSINESS_KEY, CLOCK_COLUMNS
from tarmac.functions.numeric import pct, ratio
from tarmac.operators.enrich import sized_broadcast

DIGITS = "^[0-9]+$"


def _stack(pairs: list[tuple[str, Column]], name_col: str, value_col: str) -> Column:
    """inline(array(struct(name, value), ...)): one output row per pair."""
    return F.inline(F.array(*[F.struct(F.lit(n).alias(name_col), v.alias(value_col)) for n, v in pairs]))


def missingness(df: DataFrame) -> DataFrame:
    """Per column: NULL count and NULL % (2 dp), worst first then by name."""
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    long = counts.select("_rows", _stack([(c, F.col(c)) for c in df.columns], "column", "null_count"))
    return (long.select("column", "null_count", pct("null_count", "_rows").alias("null_pct"))
            .orderBy(F.col("null_pct").desc(), F.col("column").asc()))


def null_profile(df: DataFrame, outcome: Column, columns: list[str]) -> DataFrame:
    """Per outcome and profiled column: rows, NULL count and non-NULL count."""
    grouped = df.groupBy(outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return (grouped.select("outcome", "rows", _stack([(c, F.col(c)) for c in columns], "column", "nulls"))
            .select("outcome", "column", "rows", "nulls", (F.col("rows") - F.col("nulls")).alias("non_nulls")))


def key_groups(df: DataFrame, key: list[str] = BUSINESS_KEY) -> DataFrame:
    """Per key value: rows and distinct full rows.

    First distinct full rows (spread evenly, since repeats are rare), then a partially aggregated
    count per key, so even a key holding a large share of the table is reduced map-side.
    """
    full = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return full.groupBy(*key).agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))


def duplicate_audit(df: DataFrame, key: list[str] = BUSINESS_KEY) -> DataFrame:
    """Keys occurring on more than one row, with rows, distinct full rows and surplus."""
    return (key_groups(df, key).where(F.col("rows") > 1)
            .select(*key, "rows", "distinct_rows", (F.col("rows") - 1).alias("surplus")))


def raw_feed_audit(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Ten volume and validity metrics of the raw feed as (metric, value) rows."""
    codes = sized_broadcast(airports.select(F.col("IATA_CODE").alias("_code")).where("_code IS NOT NULL").distinct())
    bad_clock = sum((F.col(c).isNotNull() & ((F.col(c) < 0) | (F.col(c) > 2400) | (F.col(c) % 100 > 59)))
                    .cast("long") for c in CLOCK_COLUMNS)
    numeric = F.col("ORIGIN_AIRPORT").rlike(DIGITS) | F.col("DESTINATION_AIRPORT").rlike(DIGITS)
    scan = (flights.join(codes, F.col("ORIGIN_AIRPORT") == F.col("_code"), "left")
            .agg(F.count(F.lit(1)).alias("total_rows"),
                 F.count_if(F.coalesce(numeric, F.lit(False))).alias("numeric_code_rows"),
                 F.count_if(F.col("_code").isNull()).alias("origin_join_loss"),
                 F.count_if(F.col("TAIL_NUMBER").isNull()).alias("null_tail_rows"),
                 F.coalesce(F.sum(bad_clock), F.lit(0)).alias("bad_clock_values"),
                 F.count_if(F.col("CANCELLED") == 1).alias("cancelled_rows"),
                 F.count_if(F.col("DIVERTED") == 1).alias("diverted_rows")))
    groups = key_groups(flights).agg(F.coalesce(F.sum("distinct_rows"), F.lit(0)).alias("distinct_rows"),
                                     F.count(F.lit(1)).alias("distinct_keys"))
    coords = airports.agg(F.count_if(F.col("LATITUDE").isNull() | F.col("LONGITUDE").isNull())
                          .alias("airports_without_coordinates"))
    one = scan.crossJoin(groups).crossJoin(coords)
    metrics = [
        ("total_rows", F.col("total_rows")),
        ("exact_repeat_rows", F.col("total_rows") - F.col("distinct_rows")),
        ("key_surplus", F.col("total_rows") - F.col("distinct_keys")),
        ("numeric_code_rows", F.col("numeric_code_rows")),
        ("origin_join_loss", F.col("origin_join_loss")),
        ("null_tail_rows", F.col("null_tail_rows")),
        ("bad_clock_values", F.col("bad_clock_values")),
        ("cancelled_rows", F.col("cancelled_rows")),
        ("diverted_rows", F.col("diverted_rows")),
        ("airports_without_coordinates", F.col("airports_without_coordinates")),
    ]
    return one.select(_stack([(n, v.cast("long")) for n, v in metrics], "metric", "value"))


def code_format_profile(df: DataFrame, column: str = "ORIGIN_AIRPORT", by: str = "MONTH") -> DataFrame:
    """Per (month, code length): rows, and whether every value is all digits."""
    c = F.col(column)
    return (df.groupBy(F.col(by).alias("month"), F.length(c).alias("code_length"))
            .agg(F.count(F.lit(1)).alias("rows"), F.bool_and(F.coalesce(c.rlike(DIGITS), F.lit(False))).alias("numeric")))


def join_loss(flights: DataFrame, airports: DataFrame, airlines: DataFrame) -> DataFrame:
    """Per role (origin, destination, airline): rows an inner join would drop, their %, distinct lost codes."""
    roles = flights.select(F.inline(F.array(
        F.struct(F.lit("origin").alias("role"), F.lit("airport").alias("dim"), F.col("ORIGIN_AIRPORT").alias("code")),
        F.struct(F.lit("destination").alias("role"), F.lit("airport").alias("dim"), F.col("DESTINATION_AIRPORT").alias("code")),
        F.struct(F.lit("airline").alias("role"), F.lit("airline").alias("dim"), F.col("AIRLINE").alias("code")),
    )))
    per_code = roles.groupBy("role", "dim", "code").agg(F.count(F.lit(1)).alias("n"))
    dims = sized_broadcast(
        airports.select(F.lit("airport").alias("dim"), F.col("IATA_CODE").alias("code"))
        .unionByName(airlines.select(F.lit("airline").alias("dim"), F.col("IATA_CODE").alias("code")))
        .where("code IS NOT NULL").distinct().withColumn("_hit", F.lit(True)))
    judged = per_code.join(dims, ["dim", "code"], "left")
    lost = F.col("_hit").isNull()
    out = judged.groupBy("role").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(lost, F.col("n"))), F.lit(0)).alias("lost_rows"),
        F.count_if(lost & F.col("code").isNotNull()).alias("lost_codes"))
    return out.select("role", F.col("rows").cast("long"), F.col("lost_rows").cast("long"),
                      pct("lost_rows", "rows").alias("lost_pct"), F.col("lost_codes").cast("long"))


def dimension_audit(airports: DataFrame, flights: DataFrame) -> DataFrame:
    """Airport dimension: rows, distinct keys, missing coordinates, flights touching such airports."""
    dim = airports.agg(F.count(F.lit(1)).alias("airports"), F.countDistinct("IATA_CODE").alias("distinct_codes"),
                       F.count_if(F.col("LATITUDE").isNull() | F.col("LONGITUDE").isNull()).alias("missing_coordinates"))
    missing = sized_broadcast(airports.where(F.col("LATITUDE").isNull() | F.col("LONGITUDE").isNull())
                              .select(F.col("IATA_CODE").alias("_code")).where("_code IS NOT NULL").distinct())
    o = missing.select(F.col("_code").alias("_o"), F.lit(True).alias("_ho"))
    d = missing.select(F.col("_code").alias("_d"), F.lit(True).alias("_hd"))
    touched = (flights.select("ORIGIN_AIRPORT", "DESTINATION_AIRPORT")
               .join(o, F.col("ORIGIN_AIRPORT") == F.col("_o"), "left")
               .join(d, F.col("DESTINATION_AIRPORT") == F.col("_d"), "left")
               .agg(F.count_if(F.col("_ho").isNotNull() | F.col("_hd").isNotNull()).alias("flights_affected")))
    return (dim.crossJoin(touched)
            .select("airports", "distinct_codes", "missing_coordinates", "flights_affected",
                    (F.col("distinct_codes") == F.col("airports")).alias("key_unique")))


def numeric_summary(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: non-NULL count, mean, sample stddev, min and max as typed numbers."""
    aggs = []
    for c in columns:
        aggs += [F.count(c).alias(f"{c}__n"), F.sum(c).alias(f"{c}__s"), F.stddev_samp(c).alias(f"{c}__sd"),
                 F.min(c).alias(f"{c}__lo"), F.max(c).alias(f"{c}__hi")]
    one = df.agg(*aggs)
    rows = F.inline(F.array(*[F.struct(
        F.lit(c).alias("column"), F.col(f"{c}__n").alias("count"),
        ratio(F.col(f"{c}__s"), F.col(f"{c}__n")).alias("mean"),
        F.when(F.col(f"{c}__n") >= 2, F.col(f"{c}__sd")).alias("stddev"),
        F.col(f"{c}__lo").cast("int").alias("min"), F.col(f"{c}__hi").cast("int").alias("max")) for c in columns]))
    return one.select(rows)


def clock_audit(df: DataFrame, columns: list[str] = CLOCK_COLUMNS) -> DataFrame:
    """Per HHMM column: min, max, values outside 0-2400, minutes >= 60, values equal to 2400, NULLs."""
    aggs = []
    for c in columns:
        v = F.col(c)
        aggs += [F.min(v).alias(f"{c}__lo"), F.max(v).alias(f"{c}__hi"),
                 F.count_if((v < 0) | (v > 2400)).alias(f"{c}__oor"), F.count_if(v % 100 >= 60).alias(f"{c}__bm"),
                 F.count_if(v == 2400).alias(f"{c}__24"), F.count_if(v.isNull()).alias(f"{c}__null")]
    one = df.agg(*aggs)
    rows = F.inline(F.array(*[F.struct(
        F.lit(c).alias("column"), F.col(f"{c}__lo").alias("min"), F.col(f"{c}__hi").alias("max"),
        F.col(f"{c}__oor").alias("out_of_range"), F.col(f"{c}__bm").alias("bad_minutes"),
        F.col(f"{c}__24").alias("eq_2400"), F.col(f"{c}__null").alias("nulls")) for c in columns]))
    return one.select(rows)


def class_balance(df: DataFrame, column: str = "DEPARTURE_DELAY") -> DataFrame:
    """Early (< 0), on time (0-15) and late (> 15) shares, and the majority-class accuracy."""
    d = F.col(column)
    one = df.where(d.isNotNull()).agg(F.count(F.lit(1)).alias("_all"), F.count_if(d < 0).alias("early"),
                                      F.count_if((d >= 0) & (d <= 15)).alias("on_time"), F.count_if(d > 15).alias("late"))
    long = one.select("_all", _stack([(n, F.col(n)) for n in ("early", "on_time", "late")], "class", "flights"))
    with_pct = long.select("class", "flights", pct("flights", "_all").alias("pct"))
    return with_pct.withColumn("majority_accuracy", F.max("pct").over(_whole()))


def _whole():
    from pyspark.sql import Window
    return Window.partitionBy()


def cardinality(df: DataFrame) -> DataFrame:
    """Exact distinct values per column, NULL counted as one value, and whether the column has a NULL.

    Values are stacked as (column, value) pairs and reduced with a partial distinct, so
    low-cardinality columns shrink map-side before the shuffle.
    """
    pairs = df.select(_stack([(c, F.col(c).cast("string")) for c in df.columns], "column", "value"))
    distinct = pairs.groupBy("column", "value").agg(F.lit(1).alias("_one"))
    return distinct.groupBy("column").agg(F.count(F.lit(1)).alias("distinct_values"),
                                          F.bool_or(F.col("value").isNull()).alias("has_null"))


def value_counts(df: DataFrame, column: str, source: str) -> DataFrame:
    """Frequencies of the exact raw values of a column; NULL forms its own row."""
    return df.groupBy(F.col(column).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("count")) \
        .select(F.lit(source).alias("source"), "value", "count")


def key_diff(used: DataFrame, dimension: DataFrame) -> DataFrame:
    """Codes used but absent from the dimension, and dimension codes never used (exact comparison)."""
    u = used.where("code IS NOT NULL").distinct().withColumn("_u", F.lit(True))
    d = dimension.where("code IS NOT NULL").distinct().withColumn("_d", F.lit(True))
    both = u.join(d, "code", "full")
    return both.where(F.col("_u").isNull() | F.col("_d").isNull()).select(
        F.when(F.col("_d").isNull(), "missing_from_dimension").otherwise("never_used").alias("side"), "code")


def rule_report(counts: DataFrame, rules: list[str]) -> DataFrame:
    """One (rule, violations, passed) row per rule from a one-row frame of violation counts."""
    return counts.select(_stack([(r, F.col(r).cast("long")) for r in rules], "rule", "violations")) \
        .withColumn("passed", F.col("violations") == 0)


class RuleViolation(AssertionError):
    """A domain rule was broken."""


def enforce_rules(report: DataFrame) -> DataFrame:
    """Raise :class:`RuleViolation` when any rule of a rule report failed; return the report otherwise."""
    broken = [r["rule"] for r in report.where(~F.col("passed")).select("rule").collect()]
    if broken:
        raise RuleViolation(f"domain rules broken: {broken}")
    return report

