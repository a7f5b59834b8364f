"""Stretches of text that repeat the same words over and over, found per document.

All suffixes of a text's words are sorted, and neighbours in that order joined to classes, the
longest common prefixes first. A class keeps its positions in order. When two positions become
neighbours in a class and lie closer than the prefix they share, the words between them repeat: they
seed a run, which reaches as far left as seeds with the same period and end do.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS_AT_ONCE = 200_000  # words whose suffixes are sorted together; a longer text goes alone


def _sorted_suffixes(words: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted suffixes, and how many words each shares with the next one.

    Suffixes that share fewer than ``least`` words with every other may be left out.
    """
    n = len(words)
    order = np.argsort(words, kind="stable")
    starts = np.concatenate([[True], words[order[1:]] != words[order[:-1]]])
    rank = np.empty(n + 1, "i8")
    rank[order] = np.maximum.accumulate(np.where(starts, np.arange(n), 0))
    rank[n] = n  # beyond the end, as no suffix has this rank
    levels, kept, span = [rank], None, 1
    alone = starts & np.concatenate([starts[1:], [True]])
    active = order[~alone]
    while len(active):
        if kept is None and 2 * span > least:
            kept = active
        first, second = rank[active], rank[np.minimum(active + span, n)]
        order = np.lexsort((second, first))
        active, first, second = active[order], first[order], second[order]
        group = np.concatenate([[True], first[1:] != first[:-1]])
        starts = group | np.concatenate([[True], second[1:] != second[:-1]])
        at = np.arange(len(active))
        rank = rank.copy()
        rank[active] = first + np.maximum.accumulate(np.where(starts, at, 0)) - np.maximum.accumulate(np.where(group, at, 0))
        levels.append(rank)
        active = active[~(starts & np.concatenate([starts[1:], [True]]))]
        span *= 2
    if kept is None:
        return np.zeros(0, "i8"), np.zeros(0, "i8")
    suffixes = kept[np.argsort(rank[kept])]
    shared = np.zeros(max(0, len(suffixes) - 1), "i8")
    a, b = suffixes[:-1].copy(), suffixes[1:].copy()
    for level in range(len(levels) - 1, -1, -1):
        same = levels[level][np.minimum(a, n)] == levels[level][np.minimum(b, n)]
        same &= (a < n) & (b < n)
        shared[same] += 1 << level
        a[same] += 1 << level
        b[same] += 1 << level
    return suffixes, shared


def find_runs(words: np.ndarray, copies: int = 4, length: int = 6) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every maximal run of at least ``length`` words and ``copies`` periods.

    ``words`` are numbers, equal for equal words. ``copies`` is 2 at least.
    """
    if len(words) < max(length, copies):
        return []
    least = max(1, length - length // copies, copies - 1)  # a run shares so many words with itself one period on
    suffixes, shared = _sorted_suffixes(words, least)
    links = np.flatnonzero(shared >= least)
    links = links[np.argsort(-shared[links], kind="stable")]
    home, starts = {}, {}
    for a, b, common in zip(suffixes[links].tolist(), suffixes[links + 1].tolist(), shared[links].tolist()):
        large, small = home.get(a) or [a], home.get(b) or [b]
        if len(large) < len(small):
            large, small = small, large
        for k, x in enumerate(small):
            at = bisect_left(large, x)
            # Neighbours that were in one class before have been looked at.
            pairs = [(large[at - 1], x)] if at and not (k and large[at - 1] == small[k - 1]) else []
            if at < len(large) and not (k + 1 < len(small) and small[k + 1] < large[at]):
                pairs.append((x, large[at]))
            for left, right in pairs:
                period = right - left
                if (copies - 1) * period <= common:
                    run = (right + common, period)
                    starts[run] = min(left, starts.get(run, left))
            large.insert(at, x)
            home[x] = large
        home[large[0]] = home[a] = home[b] = large
    return sorted((start, end - start, period) for (end, period), start in starts.items() if end - start >= max(length, copies * period))


def _collapsed(rows: list[tuple[object, list[bytes]]], copies: int, length: int) -> list[tuple]:
    """For each id and its words: the id, the number of words, its runs and the words without repeats."""
    flat = pa.array([w for _, words in rows for w in words], pa.binary()).dictionary_encode()
    counts = np.array([len(words) for _, words in rows])
    ends = np.cumsum(counts)
    # Other numbers in every text, so that no run reaches over its end.
    numbers = flat.indices.to_numpy().astype("i8") + np.repeat(np.arange(len(rows)), counts) * max(1, len(flat.dictionary))
    runs = [[] for _ in rows]
    for start, n, period in find_runs(numbers, copies, length):
        text = int(np.searchsorted(ends, start, "right"))
        runs[text].append((start - int(ends[text] - counts[text]), n, period))
    found = []
    for (key, words), own in zip(rows, runs):
        keep = np.ones(len(words), bool)
        for start, n, period in own:
            keep[start + period : start + n] = False
        kept = words if not own else [words[i] for i in np.flatnonzero(keep)]
        own = [dict(zip(("start", "length", "period"), run)) for run in sorted(own, key=lambda run: (run[0], run[2]))]
        found.append((key, len(words), own, b" ".join(kept).decode()))
    return found


def collapse_runs(docs: DataFrame, copies: int = 4, length: int = 6, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` for every row.

    Words are what ASCII white space separates, numbered from 0. A run is a longest possible stretch
    of at least ``length`` words that repeats its first ``period`` words ``copies`` times or more, by
    the smallest such period. ``runs`` holds ``start, length, period`` of each, by start, then period;
    runs can overlap. ``collapsed`` is the text without the words that lie in a run behind its first
    period, joined by single spaces.

    A null, empty or blank text has no words and gives an empty text. Rows are handled on their own, so
    null or repeated ids do no harm; other columns are ignored. Memory follows the longest text.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, rows, size = batch.column(1).cast(pa.binary()), [], 0
            for at, key in enumerate(batch.column(0).to_pylist()):
                words = (texts[at].as_py() or b"").split()
                if rows and size + len(words) > WORDS_AT_ONCE:
                    yield _batch(_collapsed(rows, copies, length), batch.schema.field(0).type)
                    rows, size = [], 0
                rows.append((key, words))
                size += len(words)
            if rows:
                yield _batch(_collapsed(rows, copies, length), batch.schema.field(0).type)

    key = docs.schema[id_col].dataType.simpleString()
    runs = "array<struct<start: long, length: long, period: long>>"
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string")).mapInArrow(collapse, f"doc_id {key}, n_words long, runs {runs}, collapsed string")


def _batch(rows: list[tuple], key: pa.DataType) -> pa.RecordBatch:
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    types = [key, pa.int64(), pa.list_(run), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), types)], names=["doc_id", "n_words", "runs", "collapsed"])
