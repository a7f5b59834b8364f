"""Near-duplicate vectors by counting collisions of one-dimensional projections.

Vectors of one label are projected on many random directions. Two vectors collide in a projection
when one lies in the window around the other; a pair that collides often enough is checked by its
exact cosine. Window and count are set so that a pair at the similarity limit passes with the
given recall.

The first projections also deal out the work: rows are sorted along them and cut where they lie
sparsest, and the part above a cut also gets the rows whose window reaches over it. Parts that stay large
(families of near-copies) are compared block by block, so no task holds more than two blocks and
no pair is ever written out: a task returns counts and a spanning set of links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.components import link_components
from quire.llm.storage import saved

PROJECTIONS = 24
CUTS = 12  # projections that may deal out rows
WIDTH = 3.0  # half window, in standard deviations of a projected difference at the limit
RECALL = 0.9999
BLOCK = 2000
QUERIES = 250  # rows compared with a block at once


def directions(size: int) -> np.ndarray:
    """Random unit vectors, the same in every task."""
    rows = np.random.default_rng(11).standard_normal((PROJECTIONS, size))
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def half_window(similarity: float, size: int) -> float:
    return WIDTH * math.sqrt((2 - 2 * similarity) / size)


def least_collisions() -> int:
    """The largest count that a pair at the similarity limit reaches with probability ``RECALL``."""
    p = math.erf(WIDTH / math.sqrt(2))
    missed = 0.0
    for k in range(PROJECTIONS + 1):
        missed += math.comb(PROJECTIONS, k) * p**k * (1 - p) ** (PROJECTIONS - k)
        if missed > 1 - RECALL:
            return k
    return PROJECTIONS


def _unit(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    rows = np.array(vectors.to_pylist(), "f8")
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _usable(vector: Column) -> Column:
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def _components(size: int, i: np.ndarray, j: np.ndarray, root: np.ndarray) -> np.ndarray:
    """Smallest reachable row for every row, given the roots so far and new links."""
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, root[i], low)
        np.minimum.at(new, root[j], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _compare(similarity: float):
    def compare(group: pd.DataFrame) -> pd.DataFrame:
        vectors = np.stack([np.frombuffer(v, "f8") for v in group["vector"]])
        ways = directions(vectors.shape[1])
        order = np.argsort(vectors @ ways[0], kind="stable")
        group, vectors = group.iloc[order], vectors[order]
        ids, copies, over, block = (group[c].to_numpy() for c in ("id", "copies", "over", "block"))
        spots = (vectors @ ways.T).astype("f4")
        window, least = half_window(similarity, vectors.shape[1]), least_collisions()
        one_block = bool(group["lo"].iat[0] == group["hi"].iat[0])
        links, root = np.zeros(len(ids), "i8"), np.arange(len(ids))
        for at in range(0, len(ids), QUERIES):
            rows = slice(at, min(at + QUERIES, len(ids)))
            # Sorted along the first projection, all partners of these rows lie in one run ahead of them.
            end = int(np.searchsorted(spots[:, 0], spots[rows.stop - 1, 0] + window, "right"))
            hits = np.zeros((rows.stop - at, end - at), "i1")
            for k in range(PROJECTIONS):
                hits += np.abs(spots[rows, k, None] - spots[None, at:end, k]) <= window
            i, j = np.nonzero(hits >= least)
            i, j = i + at, j + at
            # Each pair counts once: in order, across blocks, and not where both only reach over a cut.
            keep = (i < j) & ((over[i] & over[j]) == 0) & (one_block | (block[i] != block[j]))
            i, j = i[keep], j[keep]
            close = np.concatenate(
                [np.einsum("ij,ij->i", vectors[i[s : s + 50_000]], vectors[j[s : s + 50_000]]) for s in range(0, len(i), 50_000)] or [np.zeros(0)]
            ) >= similarity
            i, j = i[close], j[close]
            links += np.bincount(i, copies[j], len(ids)).astype("i8") + np.bincount(j, copies[i], len(ids)).astype("i8")
            if len(i):
                root = _components(len(ids), i, j, root)
        found = links > 0
        return pd.DataFrame({"id": ids[found], "links": links[found], "root": ids[root[found]]})

    return compare


def _deal(similarity: float):
    """Places rows in the parts of their label's cuts, also above cuts that their window reaches over."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            sizes, cuts = batch.column(4).to_numpy(), batch.column(5).to_pylist()
            for size in np.unique(sizes):
                own = np.flatnonzero(sizes == size)
                vectors = _unit(batch.column(3).take(pa.array(own)))
                spots, window = vectors @ directions(int(size))[:CUTS].T, half_window(similarity, int(size))
                row, part, over = np.arange(len(own)), np.zeros(len(own), "i8"), np.zeros(len(own), "i8")
                limits = np.full((len(own), CUTS), np.inf)
                for r, i in enumerate(own):
                    for cut in cuts[i] or []:
                        limits[r, cut["level"]] = cut["cut"]
                for level in range(CUTS):
                    x, cut = spots[row, level], limits[row, level]
                    above = np.isfinite(cut) & (x >= cut)
                    reach = np.isfinite(cut) & ~above & (x >= cut - window)
                    bit = 1 << level
                    row = np.concatenate([row, row[reach]])
                    part, over = np.concatenate([part + above * bit, part[reach] + bit]), np.concatenate([over, over[reach] | bit])
                source = pa.array(own[row])
                data = pa.array([v.tobytes() for v in vectors], pa.binary()).take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(source), batch.column(1).take(source), batch.column(2).take(source), pa.array(part), pa.array(over), data],
                    names=["label", "id", "copies", "part", "over", "vector"],
                )

    return deal


def _cuts(classes: DataFrame, part_rows: int) -> DataFrame:
    """Per label and vector length, where to cut the rows along each projection, and none where few rows need none.

    A cut is put where neighbouring percentiles between the 30th and 70th lie farthest apart.
    """
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(2).to_numpy()
            for size in np.unique(sizes):
                own = pa.array(np.flatnonzero(sizes == size))
                spots = _unit(batch.column(1).take(own)) @ directions(int(size))[:CUTS].T
                columns = [pa.array(np.ascontiguousarray(spots[:, k])) for k in range(CUTS)]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(own), batch.column(2).take(own), *columns], names=["label", "size", *names])

    names = [f"p{k}" for k in range(CUTS)]
    label = classes.schema["label"].dataType.simpleString()
    spots = classes.select("label", "vector", "size").mapInArrow(project, f"label {label}, size int, " + ", ".join(f"{n} double" for n in names))
    steps = [q / 100 for q in range(30, 75, 5)]
    levels = []
    for k, name in enumerate(names):
        at = F.percentile_approx(name, steps, 1000)
        gaps = F.transform(F.sequence(F.lit(1), F.lit(len(steps) - 1)), lambda i: F.struct(
            (F.element_at(at, i + 1) - F.element_at(at, i)).alias("gap"), ((F.element_at(at, i + 1) + F.element_at(at, i)) / 2).alias("cut")
        ))
        levels.append(F.struct(F.lit(k).alias("level"), F.array_max(gaps)["cut"].alias("cut")))
    needed = F.greatest(F.lit(0), F.ceil(F.log2(F.count(F.lit(1)) / part_rows))).cast("int")
    return spots.groupBy("label", "size").agg(F.slice(F.array(*levels), F.lit(1), F.least(needed, F.lit(CUTS))).alias("cuts"))


def linked_vectors(
    vectors: DataFrame, similarity: float = 0.98, part_rows: int = BLOCK, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row; links join equal labels at a cosine of ``similarity`` or more.

    Vectors that are null, zero, or hold null or non-finite components, vectors of other lengths and
    rows without label link with nothing. Equal vectors are linked to each other and compared with
    others once. ``component_id`` is the smallest id reachable, ``kept`` marks the row that has it. Other
    columns are ignored; rows that repeat an id count as further vectors.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector"))
    keys = [F.xxhash64("vector").alias("h1"), F.xxhash64(F.lit(1), "vector").alias("h2")]
    usable = _usable(F.col("vector")) & F.col("label").isNotNull()
    classes = saved(
        rows.where(usable).select("id", "label", "vector", F.size("vector").alias("size"), *keys)
        .groupBy("label", "h1", "h2").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector"), F.first("size").alias("size"))
        .withColumn("number", F.monotonically_increasing_id()),  # rows can repeat an id with another vector
        "vector-classes",
    )
    label = classes.schema["label"].dataType.simpleString()
    dealt = saved(
        classes.join(_cuts(classes, part_rows), ["label", "size"]).select("label", F.col("number").alias("id"), "copies", "vector", "size", "cuts")
        .mapInArrow(_deal(similarity), f"label {label}, id long, copies long, part long, over long, vector binary")
        .withColumn("size", F.octet_length("vector")),
        "vector-parts",
    )
    part = ["label", "size", "part"]
    blocks = dealt.groupBy(*part).agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    meetings = (
        dealt.join(blocks, part)
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"lo": F.least("block", "other"), "hi": F.greatest("block", "other")})
        .select(*part, "lo", "hi", "block", "id", "copies", "over", "vector")
    )
    found = saved(meetings.groupBy(*part, "lo", "hi").applyInPandas(_compare(similarity), "id long, links long, root long"), "vector-links")
    counts = found.groupBy(F.col("id").alias("number")).agg(F.sum("links").alias("links"))
    families = link_components(found.select(F.col("id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "number")
    known = (
        classes.join(counts, "number", "left").join(families, "number", "left")
        .select("label", "h1", "h2", "id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "number").alias("family"))
    )
    known = known.join(known.groupBy("family").agg(F.min("id").alias("component")), "family").drop("family", "id")
    return (
        rows.select("id", F.when(usable, F.col("label")).alias("label"), *keys)
        .join(known, ["label", "h1", "h2"], "left")
        .select(F.col("id").alias("vec_id"), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )
