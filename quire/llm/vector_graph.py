"""Nearest vectors by inner product, found with a pruned neighbour graph in every shard.

Every shard holds a directed graph over its vectors. A vector is added by a greedy search that
proposes neighbours; of these, one is kept only if no kept neighbour lies clearly closer to it than
the vector itself does, which leaves edges in all directions. Queries walk each graph with a beam.

Inner products become distances by one more component that gives all vectors of a shard the same
length. Vectors are dealt to shards by length first, so that a few long ones do not press all
others together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.llm.storage import saved

DEGREE = 32  # edges that pruning leaves a vector
ROOM = 56  # edges that a vector may gather before it is pruned
BEAM = 64  # vectors that a search for neighbours keeps
SLACK = 1.2  # an edge is dropped if a kept neighbour is closer to its end by this factor
AT_ONCE = 256  # searches that one step advances together
SHARD_VALUES = 1_000_000  # components that the vectors of a shard hold together
QUERY_ROWS = 4_000  # queries that walk a graph in one task


def _search(points: np.ndarray, edges: np.ndarray, entry: int, queries: np.ndarray, beam: int, width: int = 4) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest points found for each query, their squared distances, and all points passed on the way.

    Missing places hold -1. Every step expands the ``width`` nearest points not expanded yet.
    """
    n, own = len(points), np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), n), bool)
    seen[:, entry] = True
    turn = np.zeros(seen.size, "i4")
    ids = np.full((len(queries), beam), -1)
    far = np.full((len(queries), beam), np.inf, "f4")
    ids[:, 0], far[:, 0] = entry, ((queries - points[entry]) ** 2).sum(1)
    fresh, passed = ids >= 0, []
    while fresh.any():
        chosen = fresh & (np.cumsum(fresh, 1) <= width)
        row, at = np.nonzero(chosen)
        fresh &= ~chosen
        step = np.full((len(queries), width), -1)
        step[row, np.cumsum(chosen, 1)[row, at] - 1] = ids[row, at]
        passed.append(step)
        ends = edges[ids[row, at]]
        keys = (row[:, None] * n + ends)[ends >= 0]
        keys = keys[~seen.ravel()[keys]]
        turn[keys] = np.arange(len(keys))
        keys = keys[turn[keys] == np.arange(len(keys))]  # each once
        if not len(keys):
            continue
        seen.ravel()[keys] = True
        row, end = keys // n, keys % n
        place = np.arange(len(keys)) - np.searchsorted(row, np.arange(len(queries)))[row]
        more = np.full((len(queries), place.max() + 1), -1)
        more_far = np.full(more.shape, np.inf, "f4")
        more[row, place] = end
        between = queries[row] - points[end]
        more_far[row, place] = np.einsum("ij,ij->i", between, between)
        ids, far = np.concatenate([ids, more], 1), np.concatenate([far, more_far], 1)
        fresh = np.concatenate([fresh, more >= 0], 1)
        order = np.argsort(far, 1, kind="stable")[:, :beam]
        ids, far, fresh = ids[own, order], far[own, order], fresh[own, order]
    return ids, far, np.concatenate(passed, 1)


def _prune(points: np.ndarray, centres: np.ndarray, found: np.ndarray) -> np.ndarray:
    """For every centre, up to ``DEGREE`` of the points proposed, nearest first, none shielded by one kept before."""
    found = np.where(found == centres[:, None], -1, found)
    found = np.sort(found, 1)
    found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
    spots = points[found]
    far = np.where(found >= 0, ((spots - points[centres][:, None]) ** 2).sum(2), np.inf)
    order = np.argsort(far, 1, kind="stable")[:, : 4 * DEGREE]
    own = np.arange(len(centres))[:, None]
    found, far, spots = found[own, order], far[own, order], spots[own, order]
    squares = (spots**2).sum(2)
    apart = squares[:, :, None] + squares[:, None] - 2 * spots @ spots.transpose(0, 2, 1)
    alive, kept = found >= 0, np.zeros(found.shape, bool)
    for at in range(found.shape[1]):
        take = alive[:, at] & (kept.sum(1) < DEGREE)
        kept[:, at] = take
        alive &= ~(take[:, None] & (SLACK**2 * apart[:, at] <= far))
    edges = np.full((len(centres), ROOM), -1)
    row, at = np.nonzero(kept)
    edges[row, np.cumsum(kept, 1)[row, at] - 1] = found[row, at]
    return edges


def neighbour_graph(points: np.ndarray) -> tuple[np.ndarray, int]:
    """Edges leaving every point (-1: none), and the point where searches enter. All points can be reached."""
    n = len(points)
    edges = np.full((n, ROOM), -1)
    entry = int(((points - points.mean(0)) ** 2).sum(1).argmin())
    order = np.concatenate([[entry], np.delete(np.arange(n), entry)])
    done = 1
    while done < n:
        new = order[done : done + min(done, AT_ONCE)]
        near, _, passed = _search(points, edges, entry, points[new], BEAM)
        edges[new] = _prune(points, new, np.concatenate([near, passed], 1))
        _link_back(points, edges, new)
        done += len(new)
    return _reach_all(points, edges, entry), entry


def _link_back(points: np.ndarray, edges: np.ndarray, new: np.ndarray) -> None:
    """Adds the edges that lead back to new points, and prunes where there are too many."""
    row, at = np.nonzero(edges[new] >= 0)
    start, end = edges[new][row, at], new[row]
    order = np.argsort(start, kind="stable")
    start, end = start[order], end[order]
    nodes, first, count = np.unique(start, return_index=True, return_counts=True)
    back = np.full((len(nodes), count.max()), -1)
    back[np.repeat(np.arange(len(nodes)), count), np.arange(len(start)) - np.repeat(first, count)] = end
    both = np.concatenate([edges[nodes], back], 1)
    full = (both >= 0).sum(1) > ROOM
    edges[nodes[~full]] = np.take_along_axis(both[~full], np.argsort(both[~full] < 0, 1, kind="stable"), 1)[:, :ROOM]
    nodes, both = nodes[full], both[full]
    for at in range(0, len(nodes), AT_ONCE):
        edges[nodes[at : at + AT_ONCE]] = _prune(points, nodes[at : at + AT_ONCE], both[at : at + AT_ONCE])


def _reached(edges: np.ndarray, seen: np.ndarray, start: int) -> None:
    """Marks in ``seen`` every point that edges lead to from ``start``."""
    seen[start] = True
    front = np.array([start])
    while len(front):
        ends = np.unique(edges[front])
        front = ends[(ends >= 0) & ~seen[ends]]
        seen[front] = True


def _reach_all(points: np.ndarray, edges: np.ndarray, entry: int) -> np.ndarray:
    """The edges with one more column, which leads to points that no search could reach."""
    edges = np.concatenate([edges, np.full((len(points), 1), -1)], 1)
    seen = np.zeros(len(points), bool)
    _reached(edges, seen, entry)
    last = entry
    for lost in range(len(points)):
        if seen[lost]:
            continue
        near = _search(points, edges, entry, points[lost : lost + 1], BEAM)[0][0]
        free = [x for x in near if x >= 0 and edges[x, -1] < 0] or [last]
        edges[free[0], -1] = last = lost
        _reached(edges, seen, lost)
    return edges


def _build(group: pd.DataFrame) -> pd.DataFrame:
    """One row with the graph of a shard."""
    vectors = np.stack(group["vector"].to_numpy()).astype("f8")
    copies = group["ids"].str.len().to_numpy()
    ids = np.full((len(group), copies.max()), -1)
    ids[np.arange(copies.max()) < copies[:, None]] = np.concatenate(group["ids"].to_numpy())
    kept = np.arange(copies.max()) < copies[:, None]
    edges, entry = neighbour_graph(_lifted(vectors))
    arrays = [vectors, ids, kept, edges.astype("i4")]
    return pd.DataFrame([(group["shard"].iat[0], len(group), entry, *(a.tobytes() for a in arrays))], columns=["shard", "n", "entry", "vectors", "ids", "kept", "edges"])


def _lifted(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to a length of 1 at most, with a last component that makes it 1."""
    squares = (vectors**2).sum(1)
    scale = squares.max()
    return np.concatenate([vectors / np.sqrt(scale), np.sqrt(np.maximum(0, 1 - squares / scale))[:, None]], 1).astype("f4")


def _nearest(k: int, beam: int):
    def nearest(graphs: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = [np.zeros(0, "i8"), np.zeros(0, "i8"), np.zeros(0)]
        if len(graphs) and len(queries):
            found = [np.concatenate(x) for x in zip(*_walk(graphs.iloc[0], queries, k, beam))]
        return pd.DataFrame(dict(zip(["query_id", "vec_id", "score"], found)))

    return nearest


def _walk(graph: pd.Series, queries: pd.DataFrame, k: int, beam: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Query ids, ids found and inner products, the ``k`` best of one shard for each query."""
    n = graph["n"]
    vectors = np.frombuffer(graph["vectors"]).reshape(n, -1)
    ids, edges = np.frombuffer(graph["ids"], "i8").reshape(n, -1), np.frombuffer(graph["edges"], "i4").reshape(n, -1)
    kept = np.frombuffer(graph["kept"], bool).reshape(n, -1)
    points = _lifted(vectors)
    for at in range(0, len(queries), AT_ONCE):
        some = queries.iloc[at : at + AT_ONCE]
        wanted = np.stack(some["vector"].to_numpy()).astype("f8")
        lengths = np.linalg.norm(wanted, axis=1, keepdims=True)
        aims = np.concatenate([wanted / lengths, np.zeros((len(some), 1))], 1).astype("f4")
        near = _search(points, edges, graph["entry"], aims, beam)[0]
        row, place = np.nonzero(near >= 0)
        near = near[row, place]
        score = np.concatenate([np.einsum("ij,ij->i", wanted[row[s : s + 5000]], vectors[near[s : s + 5000]]) for s in range(0, len(row), 5000)])
        own = some["query_id"].to_numpy()
        which, copy = np.nonzero(kept[near])
        row, score, ids_found = row[which], score[which], ids[near[which], copy]
        other = ids_found != own[row]
        row, score, ids_found = row[other], score[other], ids_found[other]
        order = np.lexsort((ids_found, -score, row))
        row, score, ids_found = row[order], score[order], ids_found[order]
        top = np.arange(len(row)) - np.searchsorted(row, np.arange(len(some)))[row] < k
        yield own[row[top]], ids_found[top], score[top]


def _usable(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id, vector`` of the rows that take part."""
    rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return rows.where(F.col("id").isNotNull() & ~bad & F.exists("vector", lambda x: x != 0))


def _level(vector: Column) -> Column:
    """Vectors of about the same length have the same number."""
    squares = F.aggregate(vector, F.lit(0.0), lambda total, x: total + x * x)
    return F.round(4 * F.log2(squares)).cast("long")


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, beam: int = 128, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` rows of ``vectors`` found with the largest inner product for each query.

    Both tables hold ``id_col`` and ``vector_col``; other columns are ignored. A query never finds rows
    with its own id. Ties go to the smaller id. Rows without id, and vectors that are null, zero or
    hold null or non-finite components take no part; vectors meet only others of their length.
    Equal vectors are one point of a graph; as more can't be among a result, the ``k + 1`` smallest of
    their ids are kept. Repeated rows of a query count once. All points of a shard can be reached, so
    with at most ``beam`` distinct vectors a shard the result is exact.
    """
    if beam <= k:
        raise ValueError("beam must be larger than k")
    spark = vectors.sparkSession
    rows, wanted = (_usable(df, id_col, vector_col) for df in (vectors, queries))
    same = Window.partitionBy("hash", "vector").orderBy("id")
    classes = saved(
        rows.distinct().withColumn("hash", F.xxhash64("vector")).withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1)
        .groupBy("hash", "vector").agg(F.collect_list("id").alias("ids"))
        .withColumn("size", F.size("vector")).withColumn("level", _level(F.col("vector"))),
        "distinct-vectors",
    )
    # A row per vector length and step of the norm; there are at most some 16,000 steps in double precision.
    kinds = sorted(classes.groupBy("size", "level").count().collect())
    first, shards, spans = 0, [], {}
    for size, level, count in kinds:
        parts = -(-count * size // SHARD_VALUES)
        shards.append((size, level, first, parts))
        spans[size] = (spans.get(size, (first,))[0], first + parts - 1)
        first += parts
    shards = spark.createDataFrame(shards, "size int, level long, first long, parts long")
    spans = spark.createDataFrame([(size, *span) for size, span in spans.items()], "size int, low long, high long")
    shard = F.col("first") + F.pmod("hash", F.col("parts"))
    graphs = saved(
        classes.join(F.broadcast(shards), ["size", "level"]).select(shard.alias("shard"), "ids", "vector").groupBy("shard")
        .applyInPandas(_build, "shard long, n long, entry long, vectors binary, ids binary, kept binary, edges binary"),
        "vector-graphs",
    )
    blocks = max(1, -(-wanted.count() // QUERY_ROWS))
    asked = (
        wanted.groupBy("id").agg(F.min("vector").alias("vector")).withColumn("size", F.size("vector")).join(F.broadcast(spans), "size")
        .select(F.explode(F.sequence("low", "high")).alias("shard"), F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"), F.col("id").alias("query_id"), "vector")
    )
    dealt = graphs.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    found = dealt.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInPandas(_nearest(k, beam), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
