"""Feature engineering for the planning-time delay model.

Only facts known before departure enter the model.  Historical rates are smoothed target
encodings fitted on training rows; weather gaps are filled with training means.  Lookup tables
hold one row per key (carrier, airport, route, ...) and are broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.domain import BUSINESS_KEY, WEATHER_COLUMNS
from tarmac.operators.enrich import sized_broadcast
from tarmac.operators.reports import key_uniform

# Lookup name -> key columns of the cleaned table (second key optional).
LOOKUPS = {
    "origin": ("ORIGIN_AIRPORT", None),
    "destination": ("DESTINATION_AIRPORT", None),
    "airline": ("AIRLINE", None),
    "route": ("route", None),
    "origin_hour": ("ORIGIN_AIRPORT", "sched_dep_hour"),
    "airline_origin": ("AIRLINE", "ORIGIN_AIRPORT"),
}
RATE_FEATURES = {name: f"{'dest' if name == 'destination' else name}_delay_rate" for name in LOOKUPS}
BASE_RATES = ["origin", "destination", "airline", "route"]
INTERACTION_RATES = ["origin_hour", "airline_origin"]
CATEGORICAL = ["AIRLINE", "time_of_day", "season"]
SCHEDULE = ["MONTH", "DAY_OF_WEEK", "sched_dep_hour", "DISTANCE", "SCHEDULED_TIME", "weekend"]
ROTATION = ["prev_delay", "turnaround", "leg", "inbound"]
# Everything a model may learn from: the schedule, historical rates, the weather, and how the aircraft came in.
KNOWN_BEFORE_DEPARTURE = [*CATEGORICAL, *SCHEDULE, *RATE_FEATURES.values(), *WEATHER_COLUMNS, *ROTATION]


class LeakageError(ValueError):
    """A column that is not known before departure was offered to a delay model."""


def assert_no_leakage(features: list[str]) -> None:
    """Fail unless every feature is known before departure."""
    bad = sorted(set(features) - set(KNOWN_BEFORE_DEPARTURE))
    if bad:
        raise LeakageError(f"not known before departure, so no features: {bad}")


def labelled(fact: DataFrame) -> DataFrame:
    """Completed flights with a known label."""
    return fact.where((F.col("status") == "completed") & F.col("is_delayed").isNotNull())


def split_column(key: list[str] = BUSINESS_KEY, train: float = 0.8, seed: int = 42) -> Column:
    """'train' or 'test' from a hash of the business key and seed: reproducible on any partitioning."""
    return F.when(key_uniform(key, seed) < F.lit(train), "train").otherwise("test")


def positive_rates(rows: DataFrame) -> DataFrame:
    """Size and share of late flights of each part of a split: ``split, flights, positive_rate``."""
    return rows.groupBy("split").agg(F.count(F.lit(1)).alias("flights"), F.avg("is_delayed").alias("positive_rate"))


def _key_cols(name: str):
    k1, k2 = LOOKUPS[name]
    return F.col(k1).cast("string").alias("key1"), (F.col(k2).cast("string") if k2 else F.lit(None).cast("string")).alias("key2")


def smoothed_prior(rows: DataFrame) -> DataFrame:
    """The share of delayed flights over all rows, as the lookup ``prior``."""
    prior = rows.agg(F.count(F.lit(1)).alias("flights"), F.sum("is_delayed").cast("long").alias("delayed"))
    return prior.select(F.lit("prior").alias("lookup"), F.lit(None).cast("string").alias("key1"),
                        F.lit(None).cast("string").alias("key2"), "flights", "delayed",
                        (F.col("delayed").cast("double") / F.col("flights").cast("double")).alias("rate"))


def smoothed_rates(rows: DataFrame, m: int = 100) -> DataFrame:
    """(lookup, key1, key2, flights, delayed, rate) with rate = (delayed + m * prior) / (n + m), plus the prior row."""
    prior = smoothed_prior(rows)
    parts = []
    for name in LOOKUPS:
        k1, k2 = _key_cols(name)
        parts.append(rows.groupBy(F.lit(name).alias("lookup"), k1, k2)
                     .agg(F.count(F.lit(1)).alias("flights"), F.sum("is_delayed").cast("long").alias("delayed")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    p = F.broadcast(prior.select(F.col("rate").alias("_prior")))
    rates = out.crossJoin(p).withColumn(
        "rate", (F.col("delayed").cast("double") + F.lit(float(m)) * F.col("_prior")) /
        (F.col("flights").cast("double") + F.lit(float(m)))).drop("_prior")
    return rates.unionByName(prior)


FOLDS = 5


def fold_column() -> Column:
    """A training row's fold, from its business key; -1 for all other rows."""
    return F.when(F.col("split") == "train", F.floor(key_uniform(BUSINESS_KEY, 11) * FOLDS).cast("int")).otherwise(F.lit(-1))


def rates_by_fold(train: DataFrame, m: int = 100) -> DataFrame:
    """Smoothed rates of all training rows (fold -1), and for each fold those of the other folds.

    A training row that takes the rates of the other folds never sees its own label in them; with
    rates of all rows a model learns to trust rare keys that tell it nothing about new flights.
    """
    parts = []
    for name in LOOKUPS:
        parts.append(train.groupBy(F.lit(name).alias("lookup"), *_key_cols(name), F.col("fold").alias("own"))
                     .agg(F.count(F.lit(1)).alias("flights"), F.sum("is_delayed").cast("long").alias("delayed")))
    counts = parts[0]
    for part in parts[1:]:
        counts = counts.unionByName(part)
    prior = smoothed_prior(train)
    return (counts.withColumn("fold", F.explode(F.sequence(F.lit(-1), F.lit(FOLDS - 1)))).where("fold != own")
            .groupBy("lookup", "key1", "key2", "fold").agg(F.sum("flights").alias("flights"), F.sum("delayed").alias("delayed"))
            .join(F.broadcast(prior.select(F.col("rate").alias("_prior"))))
            .withColumn("rate", (F.col("delayed") + m * F.col("_prior")) / (F.col("flights") + m)).drop("_prior")
            .unionByName(prior.withColumn("fold", F.lit(-1))))


def attach_rates(df: DataFrame, rates: DataFrame, names=tuple(LOOKUPS)) -> DataFrame:
    """One rate column per lookup, those of the row's ``fold``; unseen keys take the prior."""
    prior = rates.where(F.col("lookup") == "prior").select(F.col("rate").alias("_prior"))
    out = df.crossJoin(F.broadcast(prior))
    for name in names:
        k1, k2 = LOOKUPS[name]
        table = rates.where(F.col("lookup") == name).select(
            F.col("key1").alias("_k1"), F.col("key2").alias("_k2"), F.col("fold").alias("_f"), F.col("rate").alias("_r"))
        table = sized_broadcast(table)
        cond = (F.col(k1).cast("string") == F.col("_k1")) & (F.col("fold") == F.col("_f"))
        if k2:
            cond = cond & (F.col(k2).cast("string") == F.col("_k2"))
        out = (out.join(table, cond, "left").withColumn(RATE_FEATURES[name], F.coalesce("_r", "_prior"))
               .drop("_k1", "_k2", "_f", "_r"))
    return out.drop("_prior")


# Inputs that can be missing although the flight itself is known.
FILLED = ["DAY_OF_WEEK", "sched_dep_hour", "DISTANCE", "SCHEDULED_TIME", *WEATHER_COLUMNS]


def training_means(train: DataFrame, columns: list[str] = FILLED) -> dict[str, float]:
    """Training means of the inputs that can be missing (0 when a column is all NULL)."""
    row = train.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in columns]).first()
    return {c: (float(row[c]) if row[c] is not None else 0.0) for c in columns}


def model_frame(df: DataFrame, fills: dict[str, float], rotation: bool = False) -> DataFrame:
    """Schedule, weather and optional rotation features as doubles, gaps filled, ready for assembly."""
    out = df.withColumns({
        "weekend": F.coalesce(F.col("is_weekend").cast("double"), F.lit(0.0)),
        "MONTH": F.col("MONTH").cast("double"),
        **{c: F.coalesce(F.col(c).cast("double"), F.lit(v)) for c, v in fills.items()},
        "label": F.col("is_delayed").cast("double"),
    })
    if rotation:
        out = out.withColumns({
            "prev_delay": F.coalesce(F.col("prev_arr_delay").cast("double"), F.lit(0.0)),
            "turnaround": F.coalesce(F.col("turnaround_min").cast("double"), F.lit(120.0)),
            "leg": F.coalesce(F.col("leg_number").cast("double"), F.lit(1.0)),
            "inbound": F.coalesce(F.col("has_inbound").cast("double"), F.lit(0.0)),
        })
    return out


def with_class_weight(train: DataFrame) -> tuple[DataFrame, float]:
    """Positives weigh (1 - p) / p, negatives 1; p is the training positive rate."""
    p = train.agg(F.avg("label")).first()[0] or 0.5
    w = (1.0 - p) / p if 0 < p < 1 else 1.0
    return train.withColumn("weight", F.when(F.col("label") == 1.0, F.lit(w)).otherwise(F.lit(1.0))), p
