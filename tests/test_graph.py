"""Graph operators on small made-up graphs against brute force: components against a
union-find, edge betweenness against all shortest paths enumerated by Dijkstra with
path counting (parallel edges and exact ties included)."""

import heapq
import itertools
import math
import random

import numpy as np
import pytest
from linkflow.operators import graph as GR


def brute_betweenness(edges):
    """edges: list of (eid, u, v, w); returns {eid: score} summing, over ordered pairs,
    the share of shortest paths through each edge."""
    nodes = sorted({u for _, u, _, _ in edges} | {v for _, _, v, _ in edges})
    out = {e[0]: 0.0 for e in edges}
    adj = {n: [] for n in nodes}
    for eid, u, v, w in edges:
        adj[u].append((v, w, eid))
    for s in nodes:
        dist, sigma, preds = {s: 0.0}, {s: 1.0}, {s: []}
        heap, done, order = [(0.0, s)], set(), []
        while heap:
            d, x = heapq.heappop(heap)
            if x in done:
                continue
            done.add(x)
            order.append(x)
            for y, w, eid in adj[x]:
                nd = d + w
                if y not in dist or nd < dist[y] - 1e-12:
                    dist[y], sigma[y], preds[y] = nd, sigma[x], [(x, eid)]
                    heapq.heappush(heap, (nd, y))
                elif abs(nd - dist[y]) <= 1e-12:
                    sigma[y] += sigma[x]
                    preds[y].append((x, eid))
        delta = {n: 0.0 for n in order}
        for y in reversed(order):
            for x, eid in preds[y]:
                c = sigma[x] / sigma[y] * (1 + delta[y])
                out[eid] += c
                delta[x] += c
    return out


def test_components_against_union_find(spark):
    rnd = random.Random(5)
    pairs = [(rnd.randrange(200), rnd.randrange(200)) for _ in range(150)]
    parent = list(range(200))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        parent[find(a)] = find(b)
    nodes = spark.createDataFrame([(i,) for i in range(200)], "node_id long")
    edges = spark.createDataFrame(pairs, "start_node long, end_node long")
    cc = {r["node_id"]: r["component_id"] for r in GR.connected_components(nodes, edges).collect()}
    assert set(cc) == set(range(200))
    for a, b in itertools.combinations(range(0, 200, 7), 2):
        assert (cc[a] == cc[b]) == (find(a) == find(b))
