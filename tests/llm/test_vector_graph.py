"""Nearest vectors against brute force, over vectors made up for these tests."""

import numpy as np
import pytest

from quire.llm import queries, vector_graph

SCHEMA = "vec_id long, embedding array<double>, label int"


def nearest(vectors, wanted, k):
    """The exact answer: ``{query: [ids]}`` with ties to the smaller id."""
    return {q: [i for _, i in sorted((-float(np.dot(vectors[q], v)), i) for i, v in vectors.items() if i != q)][:k] for q in wanted}


def found(df):
    got = {}
    for r in sorted(df.collect(), key=lambda r: (r["query_id"], r["rank"])):
        got.setdefault(r["query_id"], []).append(r["vec_id"])
        assert r["rank"] == len(got[r["query_id"]])
    return got


def test_few_vectors_are_found_exactly(spark):
    rng = np.random.default_rng(1)
    vectors = {i: rng.normal(size=8) * (1 + i % 3) for i in range(70)}
    vectors |= {i: vectors[3] for i in range(100, 140)}  # copies
    odd = [(200, None), (201, [0.0] * 8), (202, [None] + [1.0] * 7), (203, [float("nan")] * 8), (None, [9.0] * 8), (204, []), (205, [1.0])]
    df = spark.createDataFrame([(i, [float(x) for x in v], 0) for i, v in vectors.items()] + [(i, v, 0) for i, v in odd], SCHEMA)
    wanted = [i for i in vectors if i % 5 == 0]
    got = found(vector_graph.nearest_vectors(df, df.where("vec_id % 5 = 0"), k=20))
    assert got == nearest(vectors, wanted, 20)


def test_fewer_candidates_than_wanted_and_empty_tables(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0], 1), (1, [0.5, 0.5], 1), (2, [-1.0, 0.0], None)], SCHEMA)
    assert found(vector_graph.nearest_vectors(df, df.where("vec_id = 0"))) == {0: [1, 2]}
    assert vector_graph.nearest_vectors(df.limit(0), df).count() == 0
    assert vector_graph.nearest_vectors(df, df.limit(0)).count() == 0
    with pytest.raises(ValueError):
        vector_graph.nearest_vectors(df, df, k=20, beam=20)


@pytest.mark.parametrize("hot", [False, True])
def test_recall_over_several_shards(spark, monkeypatch, hot):
    monkeypatch.setattr(vector_graph, "SHARD_VALUES", 16_000)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 16))
    vectors = {i: centres[0] + rng.normal(size=16) * 0.01 if hot and i % 3 == 0 else centres[i % 6] + rng.normal(size=16) * 0.5 for i in range(3000)}
    df = spark.createDataFrame([(i, v.tolist(), 0) for i, v in vectors.items()], SCHEMA)
    want = nearest(vectors, range(0, 3000, 50), 20)
    got = found(vector_graph.nearest_vectors(df, df.where("vec_id % 50 = 0"), k=20))
    assert np.mean([len(set(got[q]) & set(want[q])) / 20 for q in want]) >= 0.95


def test_every_point_can_be_reached():
    rng = np.random.default_rng(3)
    points = vector_graph._lifted(np.concatenate([rng.normal(size=(300, 4)) * 1e-3 + c for c in np.eye(4)]))
    edges, entry = vector_graph.neighbour_graph(points)
    seen = np.zeros(len(points), bool)
    vector_graph._reached(edges, seen, entry)
    assert seen.all()


def test_embeddings_table(spark, small):
    rows = {r["vec_id"]: np.array(r["embedding"], "f8") for r in spark.read.parquet(f"{small}/embeddings.parquet").where("embedding is not null").collect()}
    want = nearest(rows, [i for i in rows if i % 20 == 0], 20)
    df = queries.nearest_embeddings(spark, small)
    assert df.columns == ["query_id", "rank", "vec_id", "score"]
    for r in df.collect():
        assert r["score"] == pytest.approx(float(np.dot(rows[r["query_id"]], rows[r["vec_id"]])), abs=1e-12)
    got = found(df)
    assert got.keys() == want.keys()
    assert np.mean([len(set(got[q]) & set(want[q])) / 20 for q in want]) >= 0.95
