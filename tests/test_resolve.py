"""Greedy code matching equals the sequential greedy on small random cases with ties."""

import random

from pyspark.sql import functions as F

from tarmac.operators import resolve


def _sequential(unknown, known, shared):
    pairs = []
    for u, vu, nd in unknown:
        for k, vk in known:
            c = shared.get((u, k), 0)
            score = 0.6 * (c / nd) + 0.4 * (min(vu, vk) / max(vu, vk)) if c else 0.4 * (min(vu, vk) / max(vu, vk))
            pairs.append((-score, u, k, score))
    pairs.sort()
    used_u, used_k, out = set(), set(), {}
    for _, u, k, s in pairs:
        if u not in used_u and k not in used_k:
            used_u.add(u)
            used_k.add(k)
            out[u] = (k, s)
    return out


def test_rounds_equal_sequential_greedy(spark):
    rng = random.Random(7)
    for case in range(3):
        nu, nk = rng.randint(3, 9), rng.randint(3, 9)
        unknown = [(f"{10000 + i}", float(rng.choice([1, 2, 2, 4, 6])), rng.randint(1, 4)) for i in range(nu)]
        known = [(f"K{chr(65 + i)}X", float(rng.choice([1, 2, 4, 4, 5]))) for i in range(nk)]
        shared = {(u, k): rng.randint(1, nd) for u, _, nd in unknown for k, _ in known if rng.random() < 0.3}
        pairs = spark.createDataFrame(
            [(u, k, 0.6 * (c / nd) + 0.4 * (min(vu, vk) / max(vu, vk)))
             for (u, k), c in shared.items() for uu, vu, nd in unknown if uu == u for kk, vk in known if kk == k],
            "u string, k string, score double")
        um = spark.createDataFrame([(u, v) for u, v, _ in unknown], "code string, volume double")
        km = spark.createDataFrame(known, "code string, volume double")
        got = {r["numeric_code"]: (r["iata_code"], r["score"]) for r in resolve.greedy_match(pairs, um, km).collect()}
        want = _sequential(unknown, known, shared)
        assert set(got) == set(want), case
        for u in want:
            assert got[u][0] == want[u][0], (case, u)
            assert abs(got[u][1] - want[u][1]) < 1e-12


def test_apply_mapping_keeps_other_codes(spark):
    flights = spark.createDataFrame([("10001", "ABC", 1), ("XYZ", "10002", 2), ("99999", "XYZ", 3)],
                                    "ORIGIN_AIRPORT string, DESTINATION_AIRPORT string, n int")
    mapping = spark.createDataFrame([("10001", "AAA", 1.0), ("10002", "BBB", 1.0)],
                                    "numeric_code string, iata_code string, score double")
    got = sorted(tuple(r) for r in resolve.apply_mapping(flights, mapping).collect())
    assert got == sorted([("AAA", "ABC", 1), ("XYZ", "BBB", 2), ("99999", "XYZ", 3)])
    assert resolve.apply_mapping(flights, mapping).columns == flights.columns
    assert F is not None
