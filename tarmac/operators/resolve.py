"""Recovery of a broken identifier space: numeric airport codes mapped back to letter codes.

One month of the feed carries numeric codes.  Each code gets a signature over both of its roles
(origin and destination): the set of distances it is flown over, and a volume normalised by the
months its kind of code covers.  Every numeric code ``u`` and letter code ``k`` score

    score(u, k) = 0.6 * |dist(u) & dist(k)| / |dist(u)| + 0.4 * min(vol) / max(vol)

and pairs are matched greedily, best score first (ties by ``u`` then ``k``), one to one.

Scale design
------------
* The only pass over the flights is one partial aggregation to (kind, code, distance, month);
  everything afterwards works on code-level tables whose size is bounded by the number of
  airports, not by the number of flights.
* Candidate pairs that share a distance are produced by an equi-join on distance.  Pairs that
  share none score exactly ``0.4 * volume ratio``; they are never materialised.  For any code the
  best such partner is its nearest neighbour by volume.  Because a sharing pair always scores above
  its own volume-only value, taking the best of the shared pairs and the volume-only neighbour
  gives the exact best partner.
* Greedy matching takes *mutually best* pairs (locally dominant edges), round after round.  Under a
  strict total order every such pair is one the sequential greedy accepts, so the rounds reproduce
  it exactly.  All rounds run inside one task, on the code-level tables.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.session import work_dir

DIGITS = "^[0-9]+$"
LETTERS = "^[A-Za-z]{3}$"
CONTAINMENT_WEIGHT = 0.6
VOLUME_WEIGHT = 0.4


def code_kind(code):
    return F.when(code.rlike(DIGITS), F.lit("unknown")).when(code.rlike(LETTERS), F.lit("known"))


def code_distance_counts(flights: DataFrame) -> DataFrame:
    """(kind, code, DISTANCE, MONTH, n): one partial aggregation over both code roles of every row."""
    roles = flights.select(F.inline(F.array(
        F.struct(F.col("ORIGIN_AIRPORT").alias("code"), F.col("DISTANCE"), F.col("MONTH")),
        F.struct(F.col("DESTINATION_AIRPORT").alias("code"), F.col("DISTANCE"), F.col("MONTH")),
    )))
    return (roles.withColumn("kind", code_kind(F.col("code")))
            .where(F.col("kind").isNotNull())
            .groupBy("kind", "code", "DISTANCE", "MONTH")
            .agg(F.count(F.lit(1)).alias("n")))


def signatures(counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per code: its distinct distances, and (appearances, n_dist, volume)."""
    months = counts.groupBy("kind").agg(F.countDistinct("MONTH").alias("months"))
    dist = counts.groupBy("kind", "code", "DISTANCE").agg(F.sum("n").alias("n"))
    sig = (dist.groupBy("kind", "code")
           .agg(F.sum("n").alias("appearances"), F.count(F.lit(1)).alias("n_dist"))
           .join(F.broadcast(months), "kind")
           .withColumn("volume", F.col("appearances").cast("double") / F.col("months").cast("double")))
    return dist, sig


def volume_ratio(a, b):
    return F.least(a, b) / F.greatest(a, b)


def sharing_pairs(dist: DataFrame, sig: DataFrame) -> DataFrame:
    """Scored (u, k) pairs that share at least one distance."""
    du = dist.where(F.col("kind") == "unknown").select(F.col("code").alias("u"), "DISTANCE")
    dk = dist.where(F.col("kind") == "known").select(F.col("code").alias("k"), "DISTANCE")
    su = sig.where(F.col("kind") == "unknown").select(F.col("code").alias("u"), F.col("n_dist").alias("u_dist"),
                                                      F.col("volume").alias("vu"))
    sk = sig.where(F.col("kind") == "known").select(F.col("code").alias("k"), F.col("volume").alias("vk"))
    shared = du.join(dk, "DISTANCE").groupBy("u", "k").agg(F.count(F.lit(1)).alias("shared"))
    containment = F.col("shared").cast("double") / F.col("u_dist").cast("double")
    return (shared.join(su, "u").join(sk, "k")
            .select("u", "k", (F.lit(CONTAINMENT_WEIGHT) * containment
                               + F.lit(VOLUME_WEIGHT) * volume_ratio(F.col("vu"), F.col("vk"))).alias("score")))


def greedy_match(pairs: DataFrame, unknown: DataFrame, known: DataFrame) -> DataFrame:
    """One-to-one greedy matching by (score desc, u asc, k asc), as rounds of mutually best pairs.

    ``pairs`` holds scored sharing pairs (u, k, score); ``unknown``/``known`` hold (code, volume)
    for every code of each side; a pair not in ``pairs`` scores ``0.4 * volume ratio``.  One task
    matches them all: the tables are bounded by the number of airports.
    """
    def nearest(seekers: pd.DataFrame, targets: pd.DataFrame, names: list[str]) -> list[pd.DataFrame]:
        """For each seeker the targets next below and above it by volume, the smaller code on equal volume."""
        targets = targets.sort_values(["volume", "code"]).drop_duplicates("volume")
        above, found = np.searchsorted(targets["volume"], seekers["volume"]), []
        for at in (above - 1, above):
            there = (at >= 0) & (at < len(targets))
            mine, other = seekers[there], targets.iloc[at[there]]
            a, b = mine["volume"].to_numpy(), other["volume"].to_numpy()
            found.append(pd.DataFrame({names[0]: mine["code"].to_numpy(), names[1]: other["code"].to_numpy(),
                                       "score": VOLUME_WEIGHT * (np.minimum(a, b) / np.maximum(a, b))}))
        return found

    def match(shared: pd.DataFrame, codes: pd.DataFrame) -> pd.DataFrame:
        us, ks = codes[codes["unknown"]], codes[~codes["unknown"]]
        accepted = [shared.iloc[:0]]
        while len(us) and len(ks):
            ranked = pd.concat([shared, *nearest(us, ks, ["u", "k"]), *nearest(ks, us, ["k", "u"])]).sort_values(
                ["score", "u", "k"], ascending=[False, True, True])
            chosen = ranked.drop_duplicates("u").merge(ranked.drop_duplicates("k"), on=["u", "k", "score"])
            accepted.append(chosen)
            us, ks = us[~us["code"].isin(chosen["u"])], ks[~ks["code"].isin(chosen["k"])]
            shared = shared[~shared["u"].isin(chosen["u"]) & ~shared["k"].isin(chosen["k"])]
        return pd.concat(accepted).set_axis(["numeric_code", "iata_code", "score"], axis=1)

    codes = unknown.select("code", "volume", F.lit(True).alias("unknown")).union(
        known.select("code", "volume", F.lit(False)))
    everything = F.lit(0).alias("all")
    return pairs.select("u", "k", "score").groupBy(everything).cogroup(codes.groupBy(everything)).applyInPandas(
        match, "numeric_code string, iata_code string, score double")


def recover_codes(flights: DataFrame) -> DataFrame:
    """The numeric-to-letter code map of a raw flight feed: (numeric_code, iata_code, score)."""
    work_dir(flights.sparkSession)  # points checkpoints to the shared folder
    counts = code_distance_counts(flights).checkpoint()
    dist, sig = signatures(counts)
    sig = sig.checkpoint()
    pairs = sharing_pairs(dist, sig)
    unknown = sig.where(F.col("kind") == "unknown").select("code", "volume")
    known = sig.where(F.col("kind") == "known").select("code", "volume")
    return greedy_match(pairs, unknown, known)


def apply_mapping(flights: DataFrame, mapping: DataFrame, columns=("ORIGIN_AIRPORT", "DESTINATION_AIRPORT"),
                  max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Replace mapped codes in the given columns; other codes pass through.  Column order is kept.

    The map has at most one row per airport code; its size is checked before it is broadcast.
    """
    m = mapping.select("numeric_code", "iata_code")
    if m.count() <= max_broadcast_rows:
        m = F.broadcast(m)
    out = flights
    for c in columns:
        tmp = f"_mapped_{c}"
        out = (out.join(m.select(F.col("numeric_code").alias(c), F.col("iata_code").alias(tmp)), c, "left")
               .withColumn(c, F.coalesce(F.col(tmp), F.col(c))).drop(tmp))
    return out.select(flights.columns)


def mapping_agreement(flights: DataFrame, mapping: DataFrame, tolerance: int = 1) -> DataFrame:
    """Per mapped origin of the numeric-code rows: flights, routed_flights, agreeing_flights.

    A row agrees when its mapped (origin, destination) is a route of the letter-coded rows whose
    minimum distance is within ``tolerance`` miles of the row's distance.
    """
    is_num = F.col("ORIGIN_AIRPORT").rlike(DIGITS) | F.col("DESTINATION_AIRPORT").rlike(DIGITS)
    routes = (flights.where(~is_num).groupBy("ORIGIN_AIRPORT", "DESTINATION_AIRPORT")
              .agg(F.min("DISTANCE").alias("_route_distance")))
    october = apply_mapping(flights.where(is_num).select("ORIGIN_AIRPORT", "DESTINATION_AIRPORT", "DISTANCE"),
                            mapping)
    joined = october.join(routes, ["ORIGIN_AIRPORT", "DESTINATION_AIRPORT"], "left")
    routed = F.col("_route_distance").isNotNull()
    agrees = routed & (F.abs(F.col("DISTANCE") - F.col("_route_distance")) <= tolerance)
    return (joined.groupBy(F.col("ORIGIN_AIRPORT").alias("origin"))
            .agg(F.count(F.lit(1)).alias("flights"),
                 F.count_if(routed).alias("routed_flights"),
                 F.count_if(agrees).alias("agreeing_flights")))


def validate_mapping(agreement: DataFrame, min_pct: float = 99.0) -> DataFrame:
    """One row: october_rows, agreeing_rows, unknown_route_rows, agreement_pct, passed (> min_pct)."""
    totals = agreement.agg(
        F.coalesce(F.sum("flights"), F.lit(0)).cast("long").alias("october_rows"),
        F.coalesce(F.sum("agreeing_flights"), F.lit(0)).cast("long").alias("agreeing_rows"),
        F.coalesce(F.sum(F.col("flights") - F.col("routed_flights")), F.lit(0)).cast("long").alias("unknown_route_rows"))
    pct = F.when(F.col("october_rows") > 0,
                 (F.col("agreeing_rows") * 100).cast("double") / F.col("october_rows").cast("double"))
    return (totals.withColumn("agreement_pct", pct)
            .withColumn("passed", F.coalesce(F.col("agreement_pct") > F.lit(min_pct), F.lit(False))))


def weak_mappings(agreement: DataFrame, min_pct: float = 95.0) -> DataFrame:
    """Mapped origins whose agreement is below ``min_pct`` or undefined (no known route)."""
    pct = F.when(F.col("routed_flights") > 0,
                 (F.col("agreeing_flights") * 100).cast("double") / F.col("routed_flights").cast("double"))
    return (agreement.withColumn("agreement_pct", pct)
            .where(F.col("agreement_pct").isNull() | (F.col("agreement_pct") < F.lit(min_pct)))
            .select("origin", "flights", "routed_flights", "agreeing_flights", "agreement_pct"))
