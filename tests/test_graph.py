"""PageRank and connected components against brute-force versions on small built graphs and on
the small citation table."""

import os

import numpy as np

from quire.operators import graph


def brute_pagerank(pairs, damping=0.85, iters=500):
    both = [(a, b) for a, b in pairs if a is not None and b is not None]
    nodes = sorted({x for e in both for x in e})
    idx = {v: i for i, v in enumerate(nodes)}
    edges = sorted({(a, b) for a, b in both if a != b})
    n = len(nodes)
    out = np.zeros(n)
    for a, _ in edges:
        out[idx[a]] += 1
    r = np.full(n, 1.0 / n)
    src = np.array([idx[a] for a, _ in edges], dtype=int)
    dst = np.array([idx[b] for _, b in edges], dtype=int)
    for _ in range(iters):
        share = np.zeros(n)
        np.add.at(share, dst, r[src] / out[src])
        r = (1 - damping) / n + damping * (share + r[out == 0].sum() / n)
    return dict(zip(nodes, r))


def brute_components(pairs):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        if a is None or b is None:
            continue
        parent.setdefault(a, a)
        parent.setdefault(b, b)
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in parent}


# A small graph with a cycle, a dangling node, a self-citation-only node, a repeated edge and NULLs.
EDGES = [(1, 2), (2, 3), (3, 1), (3, 4), (5, 4), (5, 4), (6, 6), (7, 8), (None, 9), (9, None), (10, 7)]


def test_pagerank_small_graph(spark):
    df = spark.createDataFrame(EDGES, "citing bigint, cited bigint")
    got = {r["node"]: r["rank"] for r in graph.pagerank(df, "citing", "cited", tol=1e-12).collect()}
    want = brute_pagerank(EDGES)
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for k, v in want.items():
        assert abs(got[k] - v) <= 1e-6 * v


def test_components_small_graph(spark):
    df = spark.createDataFrame(EDGES, "citing bigint, cited bigint")
    got = {r["node"]: r["component"] for r in graph.connected_components(df, "citing", "cited").collect()}
    assert got == brute_components(EDGES)


def test_components_long_chain(spark):
    chain = [(i + 1, i) for i in range(1, 60)] + [(1000, 999)]
    df = spark.createDataFrame(chain, "citing bigint, cited bigint")
    got = {r["node"]: r["component"] for r in graph.connected_components(df, "citing", "cited").collect()}
    assert got == brute_components(chain)


def test_components_with_hub_and_popular_label(spark):
    # A hub with most edges, a chain hanging off it and a separate pair: both lookup paths run.
    star = [(100 + i, 1) for i in range(40)] + [(i + 1, i) for i in range(200, 215)] + [(214, 139), (7, 8)]
    df = spark.createDataFrame(star, "citing bigint, cited bigint")
    got = {r["node"]: r["component"] for r in graph.connected_components(df, "citing", "cited", hot_fraction=0.3).collect()}
    assert got == brute_components(star)


def test_pagerank_with_hub_source(spark):
    # One source cites most nodes: its shares take the broadcast path.
    pairs = [(1, 10 + i) for i in range(50)] + [(10 + i, 11 + i) for i in range(0, 49, 7)] + [(3, 1), (4, 3)]
    df = spark.createDataFrame(pairs, "citing bigint, cited bigint")
    got = {r["node"]: r["rank"] for r in graph.pagerank(df, "citing", "cited", tol=1e-12, hot_fraction=0.3).collect()}
    want = brute_pagerank(pairs)
    assert set(got) == set(want)
    for k, v in want.items():
        assert abs(got[k] - v) <= 1e-6 * v


def test_rounds_do_not_sort_edges(spark, monkeypatch):
    plans, keep = [], graph._iteration_checkpoint

    def kept(df, *how):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return keep(df, *how)

    monkeypatch.setattr(graph, "_iteration_checkpoint", kept)
    edges = spark.createDataFrame(EDGES, "citing bigint, cited bigint")
    graph.pagerank(edges, "citing", "cited", tol=1e-2)
    assert "ShuffledHashJoin" in plans[-1] and "SortMergeJoin" not in plans[-1]
    graph.connected_components(edges, "citing", "cited")
    assert "ShuffledHashJoin" in plans[-2] and "SortMergeJoin" not in plans[-2]
