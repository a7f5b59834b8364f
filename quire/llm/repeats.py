"""Removing passages that already occurred, to the byte, across a whole corpus.

A byte goes when it lies in a run of ``length`` bytes that also starts earlier: in a document with a
smaller id or further up in the same one. Every row has a key of its own, so rows that share an id, or
have none, stay apart. Comparing every run with every other would need a sorted
list of all suffixes of the corpus. Instead each run is looked up under an anchor, the smallest
hash among its shorter substrings, which equal runs share wherever they stand. Neighbouring runs
mostly have the same anchor and travel as one stretch:

1. Stretches whose anchor occurs once hold nothing repeated and are dropped.
2. Of stretches equal as a whole, all but the first are repeats.
3. Stretches with a common anchor that differ somewhere (the ends of a copied passage) are cut from
   their documents, and the suffixes at their runs are sorted. Prefix hashes and a binary search
   give the common extension of two suffixes, so each comparison takes a logarithmic number of
   steps; what hashes call equal is compared byte by byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.llm.storage import saved
from quire.llm.text_hash import inverse_powers, prefix_hashes, substring_hashes

ANCHOR = 32
SEGMENT = 1 << 19  # runs looked at together; their places fit the low bits of the packed minimum
PLACE = np.uint64((1 << 20) - 1)
STRETCHES = "anchor long, context long, turn long, row long, start long, runs int, lead int"
LAST = (1 << 63) - 1  # the turn of rows without id
TOGETHER = 4000  # stretches with one anchor that are sorted together
SORTED_BYTES = 1 << 18  # contexts sorted in one go


def _stretches(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchor, context hash, start, number of runs and way to the anchor for each stretch of runs that share it."""
    found = []
    for at in range(0, len(data) - length + 1, SEGMENT):
        part = data[at : at + SEGMENT + length - 1]
        sums = prefix_hashes(part)
        places = np.arange(len(part) - ANCHOR + 1)
        grams = substring_hashes(sums, slice(0, len(places)), slice(ANCHOR, None))
        low, width = (grams & ~PLACE) | places.astype(np.uint64), 1
        span = length - ANCHOR + 1
        while 2 * width <= span:
            low, width = np.minimum(low[:-width], low[width:]), 2 * width
        if span > width:
            low = np.minimum(low[: len(low) - span + width], low[span - width :])
        anchor = (low & PLACE).astype(np.int64)
        start = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
        runs = np.diff(np.append(start, len(anchor)))
        context = substring_hashes(sums, start, start + runs + length - 1)
        found.append((grams[anchor[start]], context, start + at, runs, anchor[start] - start))
    return tuple(np.concatenate(x) for x in zip(*found))


def _bytes_of(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def _repeated_stretches(docs: DataFrame, length: int) -> DataFrame:
    """Stretches that share their anchor: ``seen`` if the whole stretch occurred before, else to be compared."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, parts = [], []
            for turn, row, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                data = _bytes_of(text.as_py())
                if len(data) >= length:
                    parts.append(_stretches(data, length))
                    keys.append(np.tile([[turn], [row]], len(parts[-1][0])))
            if parts:
                anchor, context, start, runs, lead = (np.concatenate(x) for x in zip(*parts))
                columns = [anchor.view("i8"), context.view("i8"), *np.hstack(keys), start.astype("i8"), runs.astype("i4"), lead.astype("i4")]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["anchor", "context", "turn", "row", "start", "runs", "lead"])

    line = Window.partitionBy("anchor").orderBy("context", "turn", "row", "start")
    whole = line.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        docs.select("turn", "row", "text").mapInArrow(cut, STRETCHES)
        .withColumns({"before": F.lag("context").over(line), "after": F.lead("context").over(line)})
        .where("before IS NOT NULL OR after IS NOT NULL")
        .withColumn("differ", F.first("context").over(whole) != F.last("context").over(whole))
        .withColumn("seen", F.coalesce(F.col("before") == F.col("context"), F.lit(False)))
        .where("seen OR differ")
        .withColumn("blocks", F.ceil(F.count(F.lit(1)).over(whole) / TOGETHER).cast("int"))
        .select("anchor", "row", "start", "runs", "lead", "seen", "blocks")
    )


class SuffixSort:
    """Sorts suffixes of one byte array by their first ``length`` bytes within given groups."""

    def __init__(self, data: np.ndarray, length: int):
        self.data, self.length, self.sums = data, length, prefix_hashes(data)
        self.scale = inverse_powers(len(data) + 1)

    def common(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Length of the common extension, up to ``length``, by binary search over prefix hashes."""
        sums, left, right = self.sums, self.scale[i], self.scale[j]
        base_i, base_j = sums[i], sums[j]
        low = np.zeros(len(i), np.int64)
        step = 1 << (self.length.bit_length() - 1)
        while step:
            upto = low + step
            usable = np.minimum(upto, self.length)
            same = ((sums[i + usable] - base_i) * left == (sums[j + usable] - base_j) * right) & (upto <= self.length)
            low = np.where(same, upto, low)
            step >>= 1
        return low

    def not_after(self, i: np.ndarray, j: np.ndarray, strict: np.ndarray) -> np.ndarray:
        """Whether suffix i sorts before j; equal ones count unless ``strict``."""
        both = self.common(i, j)
        at = np.minimum(both, self.length - 1)
        return np.where(both == self.length, ~strict, self.data[i + at] < self.data[j + at])

    def sort(self, suffixes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Stable merge sort within groups, which lie one after the other; ``sizes`` has their lengths."""
        size, start = np.repeat(sizes, sizes), np.repeat(np.cumsum(sizes) - sizes, sizes)
        order, width = suffixes.copy(), 1
        while True:
            live = np.flatnonzero(size > width)
            if not len(live):
                return order
            own, begin, total = live - start[live], start[live], size[live]
            run = own // width
            other = np.minimum((run ^ 1) * width, total)
            low, high = begin + other, begin + np.minimum(other + width, total)
            left_run, origin = (run & 1) == 0, low.copy()
            item = order[live]
            while True:  # how many of the neighbouring run go before each suffix
                open_ = np.flatnonzero(low < high)
                if not len(open_):
                    break
                middle = (low[open_] + high[open_]) // 2
                before = self.not_after(order[middle], item[open_], left_run[open_])
                low[open_] = np.where(before, middle + 1, low[open_])
                high[open_] = np.where(before, high[open_], middle)
            target = begin + (run // 2) * 2 * width + own % width + (low - origin)
            merged = order.copy()
            merged[target] = item
            order, width = merged, 2 * width

    def equal(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Whether whole runs are equal: by hash, then byte by byte."""
        same = (self.sums[i + self.length] - self.sums[i]) * self.scale[i] == (self.sums[j + self.length] - self.sums[j]) * self.scale[j]
        runs = np.lib.stride_tricks.sliding_window_view(self.data, self.length)
        places = np.flatnonzero(same)
        for at in range(0, len(places), 100_000):
            part = places[at : at + 100_000]
            same[part] = (runs[i[part]] == runs[j[part]]).all(1)
        return same


def _compared(rows: list[dict], length: int) -> pa.RecordBatch:
    """Repeated runs among stretches; of blocks that are part of a larger one, also the other runs with their hash."""
    data = np.frombuffer(b"".join(r["data"] for r in rows), np.uint8)
    runs = np.array([r["runs"] for r in rows])
    base = np.concatenate([[0], np.cumsum(runs + length - 1)[:-1]])
    row = np.repeat(np.arange(len(rows)), runs)
    shift = np.arange(len(row)) - np.repeat(np.cumsum(runs) - runs, runs)
    keys = [(r["anchor"], r["block"]) for r in rows]
    group = np.cumsum([0] + [a != b for a, b in zip(keys[1:], keys)])
    lead = np.array([r["lead"] for r in rows])[row] - shift
    # Equal runs have their anchor at the same place, so only these are compared.
    order = np.lexsort((np.arange(len(row)), lead, group[row]))
    row, shift, lead = row[order], shift[order], lead[order]
    first = np.concatenate([[True], (group[row][1:] != group[row][:-1]) | (lead[1:] != lead[:-1])])
    sizes = np.diff(np.append(np.flatnonzero(first), len(row)))
    sorter = SuffixSort(data, length)
    place = base[row] + shift
    sorted_places = sorter.sort(place, sizes)
    again = np.zeros(len(place), bool)
    again[1:] = ~first[1:] & sorter.equal(sorted_places[:-1], sorted_places[1:])
    repeated = np.zeros(len(data), bool)
    repeated[sorted_places[again]] = True
    # Back in text order, neighbouring repeated runs of a stretch become one row.
    place = np.sort(place)
    row = np.repeat(np.arange(len(rows)), runs)
    flags = repeated[place]
    edge = np.concatenate([[True], (flags[1:] != flags[:-1]) | (row[1:] != row[:-1])])
    begin = np.flatnonzero(edge)
    count = np.diff(np.append(begin, len(place)))
    taken = flags[begin]
    turn, key, start = (np.array([r[c] for r in rows]) for c in ("turn", "row", "start"))
    out = [(turn[row[begin]], key[row[begin]], start[row[begin]] + place[begin] - base[row[begin]], count, np.zeros(len(begin), "i8"), np.zeros(len(begin), bool))]
    out = [tuple(c[taken] for c in out[0])]
    pending = np.flatnonzero(~flags & np.array([r["blocks"] > 1 for r in rows])[row])
    if len(pending):
        at = place[pending]
        hashes = substring_hashes(sorter.sums, at, at + length).view("i8")
        out.append((turn[row[pending]], key[row[pending]], start[row[pending]] + at - base[row[pending]], np.ones(len(at), "i8"), hashes, np.ones(len(at), bool)))
    columns = [np.concatenate(c) for c in zip(*out)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["turn", "row", "start", "runs", "hash", "pending"])


def _later_runs(docs: DataFrame, open_stretches: DataFrame, length: int) -> DataFrame:
    """``row, start, runs`` of runs that stretches with a common anchor repeat from earlier ones."""
    fields = ["anchor", "block", "blocks", "start", "runs", "lead"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
        for batch in batches:
            out = []
            for turn, row, text, marks in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), batch.column(3)):
                data = (text.as_py() or "").encode("utf-8", "surrogatepass")
                for m in marks.as_py():
                    out.append((*(m[f] for f in fields), turn, row, data[m["start"] : m["start"] + m["runs"] + length - 1]))
            for at in range(0, len(out), 20_000):
                columns = [pa.array(c, t) for c, t in zip(zip(*out[at : at + 20_000]), types)]
                yield pa.RecordBatch.from_arrays(columns, names=[*fields, "turn", "row", "data"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for r in batch.to_pylist():
                # Blocks stay whole; they are bounded, and rows arrive sorted by them.
                if size > SORTED_BYTES and (r["anchor"], r["block"]) != (waiting[-1]["anchor"], waiting[-1]["block"]):
                    yield _compared(waiting, length)
                    waiting, size = [], 0
                waiting.append(r)
                size += len(r["data"])
        if waiting:
            yield _compared(waiting, length)

    block = F.pmod(F.xxhash64("row", "start"), F.col("blocks")).cast("int")
    marks = open_stretches.withColumn("block", block).groupBy("row").agg(F.collect_list(F.struct(*fields)).alias("marks"))
    runs = (
        docs.join(marks, "row").select("turn", "row", "text", "marks")
        .mapInArrow(cut, "anchor long, block int, blocks int, start long, runs int, lead int, turn long, row long, data binary")
        .repartition("anchor", "block").sortWithinPartitions("anchor", "block", "turn", "row", "start")
        .mapInArrow(compare, "turn long, row long, start long, runs long, hash long, pending boolean")
    )
    runs = saved(runs, "compared-runs")
    # What the blocks of one anchor hold in common is found by the hash of the whole run.
    line = Window.partitionBy("hash").orderBy("turn", "row", "start")
    across = runs.where("pending").withColumn("place", F.row_number().over(line)).where("place > 1")
    return runs.where("NOT pending").select("row", "start", "runs").unionByName(across.select("row", "start", "runs"))


def remove_repeats(
    docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text", as_text: bool = False, row_col: str | None = None
) -> DataFrame:
    """``doc_id, n_bytes, spans, kept``: each text without the bytes of runs that occurred earlier.

    ``spans`` lists the removed byte ranges (``start``, ``stop``) and ``kept`` holds the remaining bytes,
    which can begin or end within a character; with ``as_text`` it is a string without such broken characters. Runs are judged on the texts as they came, overlapping
    ones too, and never cross documents. Null and empty texts have no bytes; an empty table gives no
    rows; other columns are ignored. Rows that repeat an id stay separate and the first one keeps its text;
    rows without id come last. ``row_col`` names a stored column with another number for every row, which the
    result then has too; without it the texts are written once with such numbers.
    """
    if length < 2 * ANCHOR:
        raise ValueError(f"length must be at least {2 * ANCHOR}")
    row = F.col(row_col) if row_col else F.monotonically_increasing_id()
    docs = docs.select(row.alias("row"), F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    docs = (docs if row_col else saved(docs, "numbered-texts")).withColumn("turn", F.coalesce("doc_id", F.lit(LAST)))
    stretches = saved(_repeated_stretches(docs, length), "stretches")
    later = _later_runs(docs, stretches.where("NOT seen"), length)
    gone = stretches.where("seen").select("row", "start", F.col("runs").cast("long").alias("runs")).unionByName(later)
    gone = gone.groupBy("row").agg(F.collect_list("start").alias("starts"), F.collect_list("runs").alias("runs"))

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, spans, kept = [], [], []
            for text, starts, runs in zip(batch.column(2), batch.column(3), batch.column(4)):
                data = _bytes_of(text.as_py())
                sizes.append(len(data))
                if starts.as_py() is None:
                    spans.append([])
                    kept.append(data.tobytes())
                    continue
                begin = starts.values.to_numpy()
                steps = np.bincount(begin, minlength=len(data) + 1) - np.bincount(begin + runs.values.to_numpy() + length - 1, minlength=len(data) + 1)
                covered = np.cumsum(steps)[: len(data)] > 0
                edges = np.flatnonzero(np.diff(np.concatenate([[False], covered, [False]]).astype("i1")))
                spans.append([{"start": a, "stop": b} for a, b in edges.reshape(-1, 2).tolist()])
                kept.append(data[~covered].tobytes())
            ranges = pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))
            rest = pa.array([k.decode("utf-8", "ignore") for k in kept], pa.string()) if as_text else pa.array(kept, pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), ranges, rest], names=["row", "doc_id", "n_bytes", "spans", "kept"]
            )

    found = docs.join(gone, "row", "left").select("row", "doc_id", "text", "starts", "runs").mapInArrow(
        strip, f"row long, doc_id long, n_bytes long, spans array<struct<start: long, stop: long>>, kept {'string' if as_text else 'binary'}"
    )
    return found.withColumnRenamed("row", row_col) if row_col else found.drop("row")
