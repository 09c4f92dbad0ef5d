"""Enrichment joins that never change the row count of the fact table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A dimension is broadcast only after its row count is checked against this bound.
MAX_BROADCAST_ROWS = 2_000_000


def sized_broadcast(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(dim)`` when the dimension has at most ``max_rows`` rows.

    Beyond the bound both sides are dealt out by key and each task holds its part of the dimension, so that the many
    wide rows of the other side are never sorted in memory.
    """
    return F.broadcast(dim) if dim.count() <= max_rows else dim.hint("shuffle_hash")


def unique_dimension(dim: DataFrame, key: str) -> DataFrame:
    """One row per key value, so a join can never multiply fact rows (smallest row kept on repeats)."""
    others = [c for c in dim.columns if c != key]
    if not others:
        return dim.select(key).distinct()
    return (dim.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.min(F.struct(*others)).alias("_d")).select(key, *[F.col(f"_d.{c}").alias(c) for c in others]))


def enrich(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, columns: dict[str, str]) -> DataFrame:
    """Left join of a dimension; ``columns`` maps dimension column -> new fact column."""
    d = unique_dimension(dim.select(dim_key, *columns.keys()), dim_key)
    d = sized_broadcast(d.select(F.col(dim_key).alias("_dim_key"), *[F.col(s).alias(t) for s, t in columns.items()]))
    return fact.join(d, F.col(fact_key) == F.col("_dim_key"), "left").drop("_dim_key")


def enrich_airlines(fact: DataFrame, airlines: DataFrame) -> DataFrame:
    """Carrier name."""
    return enrich(fact, airlines, "AIRLINE", "IATA_CODE", {"AIRLINE": "airline_name"})


def enrich_airports(fact: DataFrame, airports: DataFrame) -> DataFrame:
    """Origin and destination airport name, city, state and coordinates."""
    out = fact
    for role, col in (("origin", "ORIGIN_AIRPORT"), ("dest", "DESTINATION_AIRPORT")):
        out = enrich(out, airports, col, "IATA_CODE", {
            "AIRPORT": f"{role}_name", "CITY": f"{role}_city", "STATE": f"{role}_state",
            "LATITUDE": f"{role}_lat", "LONGITUDE": f"{role}_lon"})
    return out


def unmatched_counts(df: DataFrame) -> list[Column]:
    """Aggregates counting flights with no airline, origin or destination match after enrichment."""
    return [F.count_if(F.col("airline_name").isNull()).alias("no_airline"),
            F.count_if(F.col("origin_name").isNull()).alias("no_origin"),
            F.count_if(F.col("dest_name").isNull()).alias("no_destination")]


ENRICH_COLUMNS = ["airline_name", "origin_name", "origin_city", "origin_state", "origin_lat", "origin_lon",
                  "dest_name", "dest_city", "dest_state", "dest_lat", "dest_lon"]
