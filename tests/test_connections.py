"""Gaps of the road network, on made-up networks and on the given ones, against plain versions."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from linkflow.operators.nearest import nearest
from linkflow.plans import connections as C
from linkflow.sources.tables import SCHEMAS, Tables


def links_table(spark, rows):
    """Links from (link_id, start_node, end_node, direction, is_ferry, geometry)."""
    point = lambda p: {"x": float(p[0]), "y": float(p[1]), "z": None}
    full = [(i, a, b, d, None, None, "F", 50.0 + d, 2, 4, ferry, 10.0, [[point(p) for p in part] for part in g]) for i, a, b, d, ferry, g in rows]
    return spark.createDataFrame(full, SCHEMAS["road_links"])


def test_nearest_equals_all_pairs(spark):
    rng = random.Random(4)
    spot = lambda size: (float(rng.randrange(size)), float(rng.randrange(size)))
    # a dense town, a wide plain, repeated places, and points far outside
    targets = [spot(40) for _ in range(700)] + [spot(100_000) for _ in range(300)] + [(5.0, 5.0)] * 50
    points = [spot(60) for _ in range(100)] + [spot(200_000) for _ in range(100)] + [(-1e7, 3e6), (5.0, 5.0)]
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate([*points, (None, 1.0)])], "id long, x double, y double")
    other = spark.createDataFrame([(i, *p) for i, p in enumerate([*targets, (None, None)])], "to long, x double, y double")
    found = {r["id"]: (r["gap"], r["to"]) for r in nearest(rows, ["id"], other, "to").collect()}
    want = {i: min((math.dist(p, q), j) for j, q in enumerate(targets)) for i, p in enumerate(points)}
    assert found.keys() == want.keys()
    assert all(math.isclose(found[i][0], want[i][0], rel_tol=1e-12) and found[i][1] == want[i][1] for i in want)
    assert nearest(rows, ["id"], other.limit(0), "to").count() == 0


@pytest.mark.parametrize("tables", ["odd", "sf0001"])
def test_gaps_and_unknown_nodes_equal_plain_versions(spark, tables, request, tmp_path):
    root = request.getfixturevalue(tables)
    t = Tables(spark, root)
    links = {r["link_id"]: r for r in t.road_links.collect()}
    nodes = {r["node_id"]: (r["geometry"]["x"], r["geometry"]["y"]) for r in t.road_nodes.collect()}
    part = {n: n for n in [*nodes, *(r[s] for r in links.values() for s in ("start_node", "end_node"))]}

    def find(n):
        while part[n] != n:
            part[n] = part[part[n]]
            n = part[n]
        return n

    for r in links.values():
        a, b = sorted((find(r["start_node"]), find(r["end_node"])))
        part[b] = a
    members = defaultdict(list)
    for n in part:
        members[find(n)].append(n)
    main = min(members, key=lambda c: (-len(members[c]), c))
    held = Counter(find(r["start_node"]) for r in links.values())
    want = {}
    for c in held.keys() - {main}:
        gap = min(((math.dist(nodes[n], nodes[m]), n, m) for n in members[c] if n in nodes for m in members[main] if m in nodes), default=(None,) * 3)
        want[c] = (len(members[c]), held[c], gap[1], gap[2], gap[0] if gap[0] is None else round(gap[0], 6))
    found = {r[0]: (*r[1:5], r[5] if r[5] is None else round(r[5], 6)) for r in C.loose_component_gaps(spark, root).collect()}
    assert found == want

    want = {}
    for i, r in links.items():
        for side, at in (("start", 0), ("end", -1)):
            if r[f"{side}_node"] not in nodes:
                g = r["geometry"]
                p = g[at][at] if g and g[at] else None
                gap = min((math.dist((p["x"], p["y"]), q), n) for n, q in nodes.items()) if p else (None, None)
                want[i, side] = r[f"{side}_node"], gap[1]
    found = {(r["link_id"], r["side"]): (r["old_node"], r["new_node"]) for r in C.reattach_dangling_links(spark, root, str(tmp_path)).collect()}
    assert found == want
    fixed = {r["link_id"]: r for r in spark.read.parquet(f"{tmp_path}/links").collect()}
    assert fixed.keys() == links.keys()
    for i, r in fixed.items():
        for side in ("start", "end"):
            assert r[f"{side}_node"] == (want.get((i, side), (None, None))[1] or links[i][f"{side}_node"])


def test_nodes_are_swapped_around_links_without_direction(spark):
    line = [[(0, 0), (1, 1)]]
    rows = [("a", 1, 2, 3, False, line), ("z1", 2, 3, 0, False, line), ("z2", 3, 4, 0, False, line), ("b", 4, 5, 1, False, line), ("c", 3, 9, 1, False, line),
            ("z3", 20, 21, 0, False, line),                                     # no neighbour
            ("d", 30, 39, 1, False, line), ("z4", 30, 31, 0, False, line), ("z5", 30, 32, 0, False, line),   # two ways from 30
            ("e", 40, 49, 1, False, line), ("f", 41, 48, 1, False, line), ("z6", 40, 41, 0, False, line), ("z7", 41, 40, 0, False, line),   # a ring
            ("g", 50, 59, 1, False, line), ("z8", 50, 50, 0, False, line)]
    links = links_table(spark, [*rows, rows[1]])
    refs = spark.createDataFrame([(r[0], "e2" if r[0] == "c" else "e1", 0.0, 1.0) for r in rows] * 2, SCHEMAS["linear_refs"])
    found = {r["link_id"]: tuple(r)[1:] for r in C.node_swaps(links, refs).collect()}
    assert found == {
        "z1": (["a"], 2, 3, False), "z2": (["b"], 4, 3, False), "z3": ([], None, None, True), "z4": (["d"], 30, None, True), "z5": (["d"], 30, None, True),
        "z6": (["e", "f"], 40, None, True), "z7": (["e", "f"], 41, None, True), "z8": (["g"], 50, None, True)}


def test_long_ways_are_followed_to_their_end(spark):
    steps = [(i, i + 1) for i in range(100)] + [(200, 201), (201, 202), (202, 200), (203, 202), (300, 301), (301, 5), (301, 6)]
    found = dict(map(tuple, C.follow(spark.createDataFrame(steps, "old_node long, to long")).collect()))
    assert found == {**dict.fromkeys(range(100), 100), **dict.fromkeys((200, 201, 202, 203, 300, 301))}


def test_written_links_have_swapped_nodes(spark, sf0001, tmp_path):
    swaps = C.zero_link_node_swaps(spark, sf0001, str(tmp_path)).collect()
    new = {r["old_node"]: r["new_node"] for r in swaps if not r["manual"]}
    before = {r["link_id"]: r for r in Tables(spark, sf0001).road_links.where("direction <> 0").collect()}
    after = {r["link_id"]: r for r in spark.read.parquet(f"{tmp_path}/links").collect()}
    assert new and before.keys() == after.keys()
    assert all(after[i][s] == new.get(r[s], r[s]) for i, r in before.items() for s in ("start_node", "end_node"))
    assert {r["link_id"] for r in spark.read.parquet(f"{tmp_path}/without_neighbour").collect()} == {r["link_id"] for r in swaps if not r["neighbours"]}


def test_parts_join_in_any_order_and_direction(spark):
    rng = random.Random(5)
    rows, want = [], []
    for _ in range(60):
        points = [(float(i), float(rng.randrange(9))) for i in range(rng.randrange(3, 40))]
        cuts = sorted({0, len(points) - 1, *(rng.randrange(len(points)) for _ in range(5))})
        parts = [points[a:b + 1][::rng.choice((1, -1))] for a, b in zip(cuts, cuts[1:])]
        rng.shuffle(parts)
        rows.append(parts)
        want.append({tuple(points), tuple(points[::-1])})
    kind = "id long, geometry array<array<struct<x: double, y: double>>>"
    lines = {r["id"]: [[tuple(p) for p in line] for line in r["geometry"]] for r in C.join_parts(spark.createDataFrame(list(enumerate(rows)), kind)).collect()}
    assert all(len(lines[i]) == 1 and tuple(lines[i][0]) in want[i] for i in lines)
    odd = {1: [], 2: [[]], 3: [[(0.0, 0.0), (1.0, 0.0)], [(0.0, 0.0), (0.0, 1.0)], [(0.0, 0.0), (5.0, 5.0)]],   # three ends meet: nothing is joined
           4: [[(0.0, 0.0), (1.0, 0.0)], [(0.0, 0.0), (1.0, 1.0), (1.0, 0.0)]], 5: [[(2.0, 2.0)]]}
    lines = {r["id"]: r["geometry"] for r in C.join_parts(spark.createDataFrame(list(odd.items()), kind)).collect()}
    assert {i: sorted(map(len, g)) for i, g in lines.items()} == {1: [], 2: [], 3: [2, 2, 2], 4: [4], 5: [1]}


def test_sections_end_at_junctions_and_at_other_kinds_of_links(spark):
    go = lambda a, b: [[(a, 0), (b, 0)]]
    rows = [("a", 1, 2, 3, False, go(1, 2)), ("b", 3, 2, 3, False, go(3, 2)), ("c", 3, 4, 3, False, go(3, 4)),   # one section, b runs against it
            ("d", 4, 5, 3, True, go(4, 5)), ("e", 5, 6, 1, True, go(5, 6)),                                # a ferry, a one-way link
            ("f", 10, 11, 3, False, go(10, 11)), ("g", 11, 10, 3, False, [[(11, 0), (10, 5), (10, 0)]]),      # a ring
            ("h", 20, 20, 3, False, [[(20, 0), (21, 1), (20, 0)]])]
    found = {r["section_id"]: r for r in C.road_sections(links_table(spark, [*rows, rows[0]])).collect()}
    assert {i: (r["links"], r["node_a"], r["node_b"], r["length_m"], r["lines"]) for i, r in found.items()} == {
        "c": (3, 1, 4, 30.0, 1), "d": (1, 4, 5, 10.0, 1), "e": (1, 5, 6, 10.0, 1), "g": (2, None, None, 20.0, 1), "h": (1, None, None, 10.0, 1)}
    assert sorted(p["x"] for p in found["c"]["geometry"][0]) == [1, 2, 3, 4]


def test_sections_keep_every_link(spark, odd):
    links = Tables(spark, odd).road_links.dropDuplicates(["link_id"])
    total = C.merged_road_sections(spark, odd).agg(F.sum("links"), F.round(F.sum("length_m"), 3)).first()
    assert tuple(total) == tuple(links.agg(F.count("*"), F.round(F.sum("length_m"), 3)).first())
