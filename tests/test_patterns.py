"""Tests for patterns in residuals, against all deals, against each other, and on the given tables."""

import math
import random
from itertools import permutations

from linkflow.plans import patterns as P


def test_p_value_equals_the_share_of_all_deals(spark):
    r = [0.1, 0.4, 0.35, 1.0, 0.9, -0.2]
    rows = spark.createDataFrame([(f"t{i}", v, float(i)) for i, v in enumerate(r)], "trp_id string, r double, at double")
    n, k, p = P.k_index_test(rows.select("trp_id", "r"), P.neighbours_in_order(rows, "at"))
    index = lambda x: sum((a - b) ** 2 for a, b in zip(x, x[1:]))
    every = [index(x) <= index(r) + 1e-12 for x in permutations(r)]
    mean = sum(r) / 6
    assert n == 6 and math.isclose(k, index(r) / 5 / (2 * sum((v - mean) ** 2 for v in r) / 5), rel_tol=1e-12)
    assert abs(p - sum(every) / len(every)) < 0.04
    assert P.k_index_test(rows.select("trp_id", "r").limit(2), P.neighbours_in_order(rows.limit(2), "at")) == (2, None, None)


def test_places_pair_with_the_nearest_other_and_both_ways_to_a_p_value_agree(spark):
    rng = random.Random(8)
    spots = [(float(rng.randrange(60)), float(rng.randrange(60))) for _ in range(400)]
    spots[:3] = [(5.0, 5.0)] * 3
    table = [(f"t{i:03}", rng.gauss(0, 1) + 0.004 * x, x, y) for i, (x, y) in enumerate(spots)]
    rows = spark.createDataFrame(table, "trp_id string, r double, x double, y double")
    pairs = P.nearest_others(rows)
    want = {a[0]: min((math.dist(a[2:], b[2:]), b[0]) for b in table if b[0] != a[0])[1] for a in table}
    assert dict(map(tuple, pairs.collect())) == want and pairs.count() == len(table)
    dealt = P.k_index_test(rows.select("trp_id", "r"), pairs)
    again = P.k_index_test(rows.select("trp_id", "r").repartition(3), pairs.repartition(5))
    assert again[0] == dealt[0] and math.isclose(again[1], dealt[1], rel_tol=1e-12) and again[2] == dealt[2]
    normal = P.k_index_test(rows.select("trp_id", "r"), pairs, dealt_at_most=0)
    assert math.isclose(dealt[1], normal[1], rel_tol=1e-12) and abs(dealt[2] - normal[2]) < 0.04


def test_given_counters(spark, sf001):
    rows = {r["pattern"]: r for r in P.residual_pattern_tests(spark, sf001).collect()}
    assert rows.keys() == {"log_length_km", "urban_ratio", "place"}
    assert all(r["counters"] > 2 and r["k_index"] > 0 and 0 <= r["p_value"] <= 1 for r in rows.values())
