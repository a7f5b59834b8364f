"""Runs of repeated words against a brute-force version, over texts made up for these tests."""

import random

import numpy as np
import pytest

from quire.llm import word_runs


def all_runs(words, copies, length):
    """Every maximal run by trying all periods; the smallest period of a stretch comes first."""
    found = {}
    for period in range(1, len(words)):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i > start and i + period - start >= max(length, copies * period):
                found.setdefault((start, i + period - start), period)
            i += 1
    return [(start, n, period) for (start, n), period in found.items()]


def repeating(seed):
    rng = random.Random(seed)
    words = [rng.choice("abcde"[: rng.randint(1, 5)]) for _ in range(rng.randint(0, 60))]
    if len(words) > 8 and seed % 2:
        a = rng.randrange(len(words))
        p = rng.randint(1, max(1, (len(words) - a) // 3))
        words = words[:a] + [words[a + i % p] for i in range(len(words) - a)]
    return words


@pytest.mark.parametrize("copies, length", [(4, 6), (2, 2), (3, 5), (2, 5)])
def test_runs_of_number_sequences(copies, length):
    for seed in range(600):
        words = repeating(seed)
        got = word_runs.find_runs(np.array([ord(w) for w in words], "i8"), copies, length)
        assert got == sorted(all_runs(words, copies, length)), words


def test_long_sequences():
    assert word_runs.find_runs(np.zeros(50_000, "i8")) == [(0, 50_000, 1)]
    assert word_runs.find_runs(np.arange(50_000) % 777) == [(0, 50_000, 777)]
    assert word_runs.find_runs(np.arange(50_000)) == []


def test_texts(spark, monkeypatch):
    monkeypatch.setattr(word_runs, "WORDS_AT_ONCE", 100)
    texts = [None, "", " \t\n", "one", "no no no no no no no", "ha " * 9 + "é", "ha\n" * 9 + "é"]
    texts += [" ".join(repeating(seed)) for seed in range(300)] + ["very long " * 3000]
    rows = [(i % 50 if i else None, text, 1) for i, text in enumerate(texts)]  # ids repeat, one is missing
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    want = []
    for i, text, _ in rows:
        words = [w for w in (text or "").replace("\n", " ").replace("\t", " ").split(" ") if w]
        runs = sorted(all_runs(words, 4, 6) if len(words) < 6000 else [(0, 6000, 2)], key=lambda r: (r[0], r[2]))
        dropped = {j for start, n, period in runs for j in range(start + period, start + n)}
        want.append((i, len(words), tuple(runs), " ".join(w for j, w in enumerate(words) if j not in dropped)))
    got = [(r["doc_id"], r["n_words"], tuple(tuple(x) for x in r["runs"]), r["collapsed"]) for r in word_runs.collapse_runs(docs).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert word_runs.collapse_runs(docs.limit(0)).count() == 0
