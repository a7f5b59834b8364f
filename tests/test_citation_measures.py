"""Citation measures with hand-worked and brute-force rows."""

import math
import random
from itertools import combinations

from pyspark.sql import functions as F

from quire.plans import citation_measures as measures


def test_h_index(spark):
    members = [("g", i) for i in range(6)] + [("g", 0), ("uncited", 70), ("hot", 50)]
    values = [(0, 10_000), (1, 4), (2, 3), (3, 3), (4, 1), (50, 1_000_000)]
    found = measures.h_index(spark.createDataFrame(members, "g string, p bigint").distinct(), spark.createDataFrame(values, "p bigint, n bigint"), ["g"], "p", "n")
    assert {tuple(r) for r in found.collect()} == {("g", 6, 3), ("uncited", 1, 0), ("hot", 1, 1)}


def best_runs(gains, cost):
    """Tries every set of members."""
    best = (0.0, 0)
    for size in range(1, len(gains) + 1):
        for chosen in combinations(range(len(gains)), size):
            runs = sum(i - 1 not in chosen for i in chosen)
            best = max(best, (round(sum(gains[i] for i in chosen) - cost * runs, 9), -size))
    return best


def test_bursts():
    rng = random.Random(2)
    for _ in range(150):
        gains = [rng.choice([-3, -2, -1, -0.5, 0, 0.5, 1, 2, 4]) for _ in range(rng.randint(0, 8))]
        found = measures.bursts(gains, 1.5)
        chosen = [i for first, last in found for i in range(first, last + 1)]
        assert all(a[1] + 1 < b[0] for a, b in zip(found, found[1:]))
        assert (round(sum(gains[i] for i in chosen) - 1.5 * len(found), 9), -len(chosen)) == best_runs(gains, 1.5)
    assert measures.bursts([], 1.0) == []


def test_bursts_by_class(spark, scratch):
    """Class 1 gets one citation in ten, but half of them in 1980 and 1981."""
    years = range(1975, 1990)
    patents = [(1000 + y, y, 9) for y in years] + [(1, None, 1), (2, None, 2), (3, 1970, None), (None, 1980, 1)]
    counts = {y: (50, 50) if y in (1980, 1981) else (10, 90) for y in years}
    edges = [(1000 + y, p) for y in years for p, n in zip((1, 2), counts[y]) for _ in range(n)] + [(None, 1), (1980, 3), (5, 1)]
    spark.createDataFrame(patents, "patent bigint, gyear int, nclass int").write.parquet(f"{scratch}/patents.parquet")
    spark.createDataFrame(edges, "citing bigint, cited bigint").write.parquet(f"{scratch}/citations.parquet")
    found = measures.citation_bursts_by_class(spark, scratch).where("nclass = 1").collect()
    assert [tuple(r)[:4] for r in found] == [(1, 1980, 1981, 100)]
    share = sum(c[0] for c in counts.values()) / 1500
    assert math.isclose(found[0]["strength"], 100 * math.log(2) - 200 * math.log1p(share))


def test_nearest_in_class(spark):
    rng = random.Random(3)
    rows = [(p, rng.randrange(4)) for p in rng.sample(range(3000), 300)] + [(5000, 9)]
    want = {}
    for p, k in rows:
        others = [(abs(p - q), q) for q, other in rows if other == k and q != p]
        want |= {p: min(others)[1]} if others else {}
    facts = spark.createDataFrame(rows, "patent bigint, nclass int")
    for bits in (3, 7, 16):
        assert {r["patent"]: r["control"] for r in measures.nearest_in_class(facts, bits).collect()} == want


def test_measures_of_one_patent(spark, scratch):
    patents = [(1, 1980, 7), (1, 1979, 8), (2, 1990, 5), (3, 1991, 5), (4, 1992, 6), (5, None, None)]
    edges = [(2, 1), (3, 1), (3, 1), (4, 1), (5, 1), (99, 1), (1, 5), (1, 98), (None, 1)]
    spark.createDataFrame(patents, "patent bigint, gyear int, nclass int").write.parquet(f"{scratch}/patents.parquet")
    spark.createDataFrame(edges, "citing bigint, cited bigint").write.parquet(f"{scratch}/citations.parquet")
    found = measures.patent_citation_measures(spark, scratch)
    row = found.where(F.col("patent") == 1).first()
    assert tuple(row)[:4] == (1, 2, 6, 0.5)
    assert math.isclose(row["generality"], 1 - (3**2 + 1) / 16)
    assert row["originality"] is None and row["backward_lag"] is None
    assert math.isclose(row["forward_lag"], (1990 + 2 * 1991 + 1992) / 4 - 1979)
    assert found.count() == 5
