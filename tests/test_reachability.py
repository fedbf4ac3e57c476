"""Reachability along the roads against plain versions, on random graphs and on the given tables."""

import heapq
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from linkflow.plans import reachability as RE
from linkflow.plans.counters import counter_on_link
from linkflow.plans.network import directed_links
from linkflow.sources.tables import Tables


def reached(ways, start):
    seen, todo = {start}, [start]
    while todo:
        for n in ways[todo.pop()]:
            if n not in seen:
                seen.add(n)
                todo.append(n)
    return seen


def plain_cuts(links):
    """``links``: {link_id: (a, b)}"""
    out = {}
    for i, (a, b) in links.items():
        if None in (a, b) or a == b:
            continue
        ways = defaultdict(list)
        for j, (c, d) in links.items():
            if j != i and None not in (c, d):
                ways[c].append(d)
                ways[d].append(c)
        sides = [reached(ways, n) for n in (a, b)]
        if b not in sides[0]:
            side = min(sides, key=lambda s: (len(s), min(s)))
            out[i] = len(side), min(side)
    return out


def plain_traps(edges):
    ways, back = defaultdict(set), defaultdict(set)
    nodes = {n for e in edges for n in e if n is not None}
    for a, b in edges:
        if None not in (a, b):
            ways[a].add(b)
            back[b].add(a)
    to, of = {n: reached(ways, n) for n in nodes}, {n: reached(back, n) for n in nodes}
    part = {n: min(to[n] & of[n]) for n in nodes}
    size = Counter(part.values())
    main = min(size, key=lambda p: (-size[p], p))
    held = Counter(part[a] for a, b in edges if None not in (a, b) and part[a] == part[b])
    return {p: (size[p], held[p], p in to[main], p in of[main]) for p in size if p != main}


def plain_nearest(links, counters):
    """``links``: {link_id: (a, b, km)}, ``counters``: {link_id: smallest counter}"""
    ways = defaultdict(list)
    for a, b, km in links.values():
        if None not in (a, b, km):
            ways[a].append((b, km))
            ways[b].append((a, km))
    away = defaultdict(dict)  # by counter
    for name in set(counters.values()):
        todo = [(0.0, n) for i, c in counters.items() if c == name for n in links[i][:2] if n is not None]
        while todo:
            km, n = heapq.heappop(todo)
            if n not in away or name not in away[n]:
                away[n][name] = km
                for m, more in ways[n]:
                    heapq.heappush(todo, (km + more, m))
    out = {}
    for i, (a, b, _) in links.items():
        found = [(km, c) for n in (a, b) if n in away for c, km in away[n].items()]
        best = min(found, default=(None, None))[0]
        out[i] = (counters[i], 0.0) if i in counters else (min((c for km, c in found if km <= best * (1 + 1e-10)), default=None), best)
    return out


def same_nearest(rows, want):
    found = {r["link_id"]: (r["trp_id"], r["km"]) for r in rows}
    assert found.keys() == want.keys()
    assert all(found[i][0] == c and (found[i][1] == km or math.isclose(found[i][1], km, rel_tol=1e-9)) for i, (c, km) in want.items())


def test_random_graphs_in_many_blocks(spark):
    rng = random.Random(3)
    ids = [rng.randrange(10**12) for _ in range(60)]
    # few edges leave cuts and traps; some repeat, some are loops, some have an unknown end
    pairs = [(rng.choice(ids), rng.choice(ids)) for _ in range(75)]
    pairs += [pairs[0], pairs[1][::-1], (ids[0], ids[0]), (ids[1], None)]
    links = {f"l{i:02}": p for i, p in enumerate(pairs)}
    km = {i: rng.randrange(4) / 1.0 for i in links}  # whole lengths tie often, and some are 0
    table = spark.createDataFrame([(i, a, b, [[{"x": 0.0, "y": 0.0}, {"x": km[i] * 1000, "y": 0.0}]]) for i, (a, b) in [*links.items(), *list(links.items())[:5]]],
                                  "link_id string, start_node long, end_node long, geometry array<array<struct<x: double, y: double>>>")
    cuts = {r["link_id"]: (r["nodes_cut"], r["cut_node"]) for r in RE.cutting_links(table, block_nodes=20).collect()}
    assert cuts and cuts == plain_cuts(links)
    edges = spark.createDataFrame(pairs, "u long, v long")
    traps = {r[0]: tuple(r)[1:] for r in RE.cut_off_parts(edges, block_nodes=20).collect()}
    assert traps and traps == plain_traps(pairs)
    counted = {"l03": "b", "l10": "a", "l20": "c"}
    rows = spark.createDataFrame([*counted.items(), ("l03", "z")], "link_id string, trp_id string")
    same_nearest(RE.nearest_by_road(table, rows, block_nodes=20).collect(), plain_nearest({i: (*p, km[i]) for i, p in links.items()}, counted))
    same_nearest(RE.nearest_by_road(table, rows.limit(0)).collect(), {i: (None, None) for i in links})
    assert RE.cutting_links(table.limit(0)).count() == RE.cut_off_parts(edges.limit(0)).count() == 0


def test_long_one_way_chain_is_many_parts(spark):
    edges = spark.range(300).select(F.col("id").alias("u"), (F.col("id") + 1).alias("v"))
    parts = RE.cut_off_parts(edges, block_nodes=50).collect()
    assert {r["part_id"] for r in parts} == set(range(1, 301))
    assert all((r["nodes"], r["links"], r["can_enter"], r["can_leave"]) == (1, 0, True, False) for r in parts)


@pytest.mark.parametrize("tables", ["odd", "sf0001"])
def test_given_networks(spark, tables, request):
    root = request.getfixturevalue(tables)
    t = Tables(spark, root)
    rows = t.road_links.select("link_id", "start_node", "end_node", RE.length_km(F.col("geometry"))).collect()
    links = {r[0]: tuple(r)[1:] for r in rows}
    listed = {r["link_id"] for r in t.removed_links.collect()}
    found = {r["link_id"]: r for r in RE.critical_links(spark, root).collect()}
    assert all(r["listed"] == (i in listed) for i, r in found.items())
    if tables == "sf0001":
        assert {i: (r["nodes_cut"], r["cut_node"]) for i, r in found.items()} == plain_cuts({i: p[:2] for i, p in links.items()})
    traps = {r[0]: tuple(r)[1:] for r in RE.one_way_traps(spark, root).collect()}
    assert traps == plain_traps([(r["from_node"], r["to_node"]) for r in directed_links(spark, root).collect()])
    counters = {}
    for r in counter_on_link(spark, root).collect():
        if r["link_id"] in links:
            counters[r["link_id"]] = min(r["trp_id"], counters.get(r["link_id"], r["trp_id"]))
    same_nearest(RE.nearest_counter_by_road(spark, root).collect(), plain_nearest(links, counters))


def test_searches_use_few_blocks(spark):
    from linkflow.operators.reach import Reach

    assert Reach(spark.range(5_000).toDF("node")).blocks.select("block").distinct().count() == 1


def test_cuts_of_a_large_network_need_no_search_across_it(spark, monkeypatch):
    """A street grid in many blocks, with dead ends: its links are settled while it shrinks."""
    monkeypatch.setattr(RE, "Reach", None)
    wide = 40
    pairs = {f"{n}-{m}": (n, m) for n in range(wide * wide) for m in (n + 1, n + wide) if m < wide * wide and (m % wide or m == n + wide)}
    pairs |= {f"end{n}": (n, 10_000 + n) for n in range(0, wide * wide, 97)} | {f"far{n}": (10_000 + n, 20_000 - n) for n in range(0, wide * wide, 194)}
    links = spark.createDataFrame([(i, a, b) for i, (a, b) in pairs.items()], "link_id string, start_node long, end_node long")
    places = spark.createDataFrame([(n, 1000.0 * (n % wide), 1000.0 * (n // wide)) for n in range(wide * wide)], "node long, x double, y double")
    cuts = {r["link_id"]: (r["nodes_cut"], r["cut_node"]) for r in RE.cutting_links(links, places, block_nodes=200).collect()}
    ends = {f"end{n}": (2 - n // 97 % 2, 10_000 + n) for n in range(0, wide * wide, 97)}
    ends |= {f"far{n}": (1, 20_000 - n) for n in range(0, wide * wide, 194)}
    assert cuts == ends
