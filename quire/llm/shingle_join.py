"""Similarity join of documents on word shingles, by shared prefixes of grouped shingle sets.

Shingles have one global order, from rare to frequent. Two sets
that are similar enough share a shingle among the first few of both. Documents with equal sets
count as one; sets with equal size and equal first shingles form a group that is looked up once.

Candidates are checked exactly, in two turns. First every group is compared only with one hub per
shared shingle, the set with the fewest rarer shingles and so the fewest words of its own. That
joins most families of copies to their common origin without listing their pairs. Then all pairs
that share shingles but are not connected yet are listed, filtered by how many first shingles they
share, and checked. Before whole sets are compared, short parity fields tell most unlike pairs. Pairs inside a connected family can't change its extent and are left out.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.llm.components import link_components
from quire.llm.storage import saved
from quire.llm.text_hash import shingles

SLOTS = 1 << 24  # bytes in the table of frequencies, whatever the input
REPEATED_BITS = 1 << 27  # bits that tell which shingles may occur in more than one document
REPEATED = 1 << 53  # set in the sort key of such shingles
COUNTED_TOGETHER = 1 << 20  # shingles that a task counts before it passes them on
COUNTED_ROWS = 2000  # documents, more or less, whose shingles are counted in one group
FILTER_BITS = 1 << 23
PARITY_BITS = 512


def _unpacked(parts: dict[int, tuple[bytes, bytes]], count: int) -> tuple[np.ndarray, np.ndarray]:
    """The tables that :class:`_PackedTables` holds; parts that are not there are zero."""
    tables = np.zeros((count, SLOTS // count), "u1"), np.zeros((count, REPEATED_BITS // 8 // count), "u1")
    for part, packed in parts.items():
        for table, data in zip(tables, packed):
            table[part] = np.frombuffer(pa.decompress(data, table.shape[1], "zstd"), "u1")
    return tables[0].ravel(), tables[1].ravel()


class _PackedTables:
    """Compressed parts of the two tables of :func:`_frequency_levels`.

    Unpickled, it is the tables themselves. So tasks get them whole, while the program that hands them
    out never holds them unpacked.
    """

    def __init__(self, parts: dict[int, tuple[bytes, bytes]], count: int) -> None:
        self.parts, self.count = parts, count

    def __reduce__(self) -> tuple:
        return _unpacked, (self.parts, self.count)


def _frequency_levels(docs: DataFrame, words: int) -> _PackedTables:
    """How often shingles occur, as a table of ``SLOTS`` small numbers by the first bits of their hash.

    With it comes a field of ``REPEATED_BITS`` bits, also by the first bits. A bit that is not set proves
    that its shingles occur in one document only; the more of them repeat, the fewer it can rule out. Counts come from all documents. Each task passes on its
    distinct shingles in packed form, dealt by the same first bits, so a part of the table comes from one
    group. Where repeated shingles outnumber the slots, the most frequent ones of each part
    are entered. Shingles that share a slot count as the more frequent one: that, too, only changes
    their order and so the speed.
    """
    rows = docs.count()
    bits = min(SLOTS.bit_length() - 2, max(4, (rows // COUNTED_ROWS).bit_length()))
    top, low = np.uint64(64 - bits), np.uint64(32 - bits)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            values, times = np.unique(np.concatenate(waiting), return_counts=True)
            part, short = (values >> top).astype("i4"), (values >> low).astype("u4")
            cuts = np.flatnonzero(np.diff(part)) + 1
            once = [x[t == 1].tobytes() for x, t in zip(np.split(short, cuts), np.split(times, cuts))]
            more = [np.stack([x[t > 1], t[t > 1].astype("u4")]).tobytes() for x, t in zip(np.split(short, cuts), np.split(times, cuts))]
            return pa.RecordBatch.from_arrays([pa.array(part[np.append(0, cuts)]), pa.array(once, pa.binary()), pa.array(more, pa.binary())], names=["part", "once", "more"])

        waiting, size = [], 0
        for batch in batches:
            for text in batch.column(0):
                found = shingles(text.as_py(), words)
                waiting += [found] if len(found) else []
                size += len(found)
                if size >= COUNTED_TOGETHER:
                    yield counted()
                    waiting, size = [], 0
        if waiting:
            yield counted()

    def level(group: pd.DataFrame) -> pd.DataFrame:
        once = np.frombuffer(b"".join(group["once"]), "u4")
        more = np.concatenate([np.frombuffer(x, "u4").reshape(2, -1) for x in group["more"]], 1)
        values, where = np.unique(np.concatenate([once, more[0]]), return_inverse=True)
        times = np.bincount(where, np.concatenate([np.ones(len(once)), more[1]]))
        room = SLOTS >> bits
        often = np.flatnonzero(times > 1)
        marks = np.zeros(REPEATED_BITS >> bits, bool)
        marks[values[often] // np.uint32(2**32 // len(marks))] = True
        often = often[np.argsort(-times[often], kind="stable")[:room]]
        slots = np.zeros(room, "u1")
        np.maximum.at(slots, values[often] // np.uint32(2**32 // room), np.minimum(255, 8 * np.log2(times[often])).astype("u1"))
        slots, marks = (pa.compress(x.tobytes(), "zstd", asbytes=True) for x in (slots, np.packbits(marks)))
        return pd.DataFrame({"part": group["part"].iloc[:1], "slots": [slots], "marks": [marks]})

    packed = docs.select("text").mapInArrow(count, "part int, once binary, more binary")
    found = packed.groupBy("part").applyInPandas(level, "part int, slots binary, marks binary").collect()
    return _PackedTables({part: (bytes(slots), bytes(marks)) for part, slots, marks in found}, 1 << bits)


def _signatures(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc_id, n``, a digest and a parity field of the set, and what is needed of its first shingles in the global order.

    ``length`` is their number, ``last`` the last of them and ``start`` a hash of them all. ``first`` lists
    only those that may occur in other documents, which come after the others.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_frequency_levels(docs, words))
    slot = np.uint64(64 - (SLOTS.bit_length() - 1))
    bit = np.uint64(64 - (REPEATED_BITS.bit_length() - 1))

    def sort_keys(found: np.ndarray) -> np.ndarray:
        levels, repeated = shared.value
        at = found >> bit
        again = (repeated[(at >> np.uint64(3)).astype(np.int64)] >> (np.uint64(7) - (at & np.uint64(7))).astype("u1")) & 1
        often = (levels[(found >> slot).astype(np.int64)] * again).astype(np.uint64)
        return (often << np.uint64(54)) | (again.astype(np.uint64) * np.uint64(REPEATED)) | (found & np.uint64(REPEATED - 1))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, firsts = [], []
            for text in batch.column(1):
                found = shingles(text.as_py(), words)
                odd = np.bincount((found % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS) & 1
                length = len(found) - -(-percent * len(found) // 100) + 1 if len(found) else 0
                first = np.sort(np.partition(sort_keys(found), length - 1)[:length]) if length else found
                start = int.from_bytes(hashlib.blake2b(first.tobytes(), digest_size=8).digest(), "little", signed=True)
                rows.append((
                    len(found), hashlib.blake2b(found.tobytes(), digest_size=16).digest(), np.packbits(odd.astype(bool)).view(np.int64),
                    length, int(first[-1]) if length else None, start,
                ))
                firsts.append(first[first >= REPEATED].view(np.int64))
            types = [pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.int32(), pa.int64(), pa.int64()]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)] if rows else [pa.array([], t) for t in types]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *columns, pa.array(firsts, pa.list_(pa.int64()))],
                names=["doc_id", "n", "digest", "parity", "length", "last", "start", "first"],
            )

    return docs.mapInArrow(sign, "doc_id long, n long, digest binary, parity array<long>, length int, last long, start long, first array<long>")


def _possible(pairs: DataFrame, signed: DataFrame, percent: int) -> DataFrame:
    """``pairs`` without those whose parity fields differ in more bits than the sets may have shingles apart.

    A shingle that only one set has flips one bit, so the fields never differ in more bits than that.
    """
    a, b = (signed.select(F.col("doc_id").alias(k), F.col("n").alias(f"n_{k}"), F.col("parity").alias(f"parity_{k}")) for k in "ab")
    differing = F.zip_with("parity_a", "parity_b", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    apart = F.aggregate(differing, F.lit(0), lambda total, x: total + x)
    most = (F.col("n_a") + F.col("n_b")) * ((100 - percent) / (100 + percent)) + 1e-6
    return pairs.join(a, "a").join(b, "b").where(apart <= most).select("a", "b").distinct()


def _checked(pairs: DataFrame, docs: DataFrame, signed: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``: document ids) whose whole shingle sets are similar enough."""
    pairs = saved(_possible(pairs, signed, percent), "possible-pairs")
    spot = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    # A bit field of fixed size spares most unneeded documents the work; the joins decide.
    bits = np.zeros(FILTER_BITS // 64, np.uint64)
    flag = F.call_function("shiftleft", F.lit(1).cast("long"), (spot % 64).cast("int"))
    # As Arrow columns: a row object for each word would take many times the memory of the field.
    words_set = ids.groupBy((spot / 64).cast("int").alias("word")).agg(F.bit_or(flag).alias("value")).toArrow()
    bits[words_set["word"].to_numpy()] = words_set["value"].to_numpy().view(np.uint64)
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for batch in batches:
            at = batch.column(2).to_numpy().astype(np.uint64)
            wanted = np.flatnonzero((bits[at // np.uint64(64)] >> (at % np.uint64(64))) & np.uint64(1))
            texts = batch.column(1)
            sets = [shingles(texts[i].as_py(), words).view(np.int64) for i in wanted.tolist()]
            out = pa.array(sets, pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(wanted)), out], names=["id", "shingles"])

    sets = docs.select(F.col("doc_id").alias("id"), "text").withColumn("spot", spot).mapInArrow(read, "id long, shingles array<long>")
    sets = saved(sets.join(ids, "id", "left_semi"), "shingle-sets")
    left, right = (sets.select(F.col("id").alias(k), F.col("shingles").alias(f"set_{k}")) for k in "ab")
    common = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - common
    return pairs.join(left, "a").join(right, "b").where(common * 100 >= union * percent).select("a", "b")


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document; the component is its smallest id reachable by links.

    Two documents link when their shingle sets share at least ``percent`` hundredths of their union.
    Documents without words (null and empty texts too) have no shingles and link with nothing. Ids
    should be unique; rows that repeat an id are one document with several texts. An empty table
    gives no rows; other columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    signed = saved(_signatures(docs, words, percent), "signatures")
    filled = signed.where("n > 0")
    # One class per distinct set, one group per size and first shingles.
    classes = filled.groupBy("digest").agg(F.min("doc_id").alias("id"), F.first("n").alias("n"), F.first("start").alias("start"))
    groups = Window.partitionBy("n", "start")
    classes = saved(classes.select("digest", "id", "n", F.min("id").over(groups).alias("grp"), F.count(F.lit(1)).over(groups).alias("members")), "classes")
    alone = F.col("length") - F.size("first")  # first shingles that no other document has
    leaders = filled.select(F.col("doc_id").alias("grp"), "n", "first", alone.alias("alone")).where(F.size("first") > 0).join(
        classes.where("id = grp").select("grp", "members"), "grp"
    )
    # Similar sizes lie in the same or in neighbouring bands.
    band = F.floor(F.log(F.col("n").cast("double")) / -math.log(percent / 100) + 1e-9) if percent < 100 else F.col("n")
    postings = leaders.select(F.posexplode("first").alias("place", "shingle"), "alone", "grp", (F.col("members") > 1).alias("several"), band.cast("int").alias("band"))
    postings = postings.withColumn("place", F.col("place") + F.col("alone")).drop("alone")
    line = Window.partitionBy("shingle").orderBy("band", "place", F.xxhash64("grp"), "grp")
    hub = F.first("grp").over(Window.partitionBy("shingle", "band").orderBy("place", F.xxhash64("grp"), "grp"))
    shared = saved(
        postings.repartition("shingle")
        .withColumns({"before": F.lag("band").over(line), "after": F.lead("band").over(line)})
        .withColumn("hub", hub)
        .where("several OR before >= band - 1 OR after <= band + 1")
        .select("shingle", "place", "grp", "hub"), "shared-shingles",
    )
    size = filled.select(F.col("doc_id").alias("grp"), "length")
    # A family has most of its first shingles in common with its hub; what this misses comes in the second turn.
    to_hub = (
        shared.where("grp <> hub").groupBy("grp", "hub").agg(F.count(F.lit(1)).alias("common"))
        .join(size, "grp").where("common * 4 >= length").select(F.col("grp").alias("a"), F.col("hub").alias("b"))
    )
    in_group = classes.where("id <> grp").select(F.col("id").alias("a"), F.col("grp").alias("b"))
    tested = saved(to_hub.unionByName(in_group), "pairs")
    links = saved(_checked(tested, docs, filled, words, percent), "found-links")
    family = link_components(links)
    member = classes.join(family.withColumnRenamed("node", "id"), "id", "left").select(
        "id", "grp", "n", F.coalesce("component", "id").alias("family")
    )
    last = filled.select(F.col("doc_id").alias("id"), "length", "last")
    member = saved(member.join(last.withColumnRenamed("id", "grp"), "grp"), "members")
    # Shingles of a set that no other set of similar size has among its first ones can't be common before a shared one.
    earlier = F.row_number().over(Window.partitionBy("grp").orderBy("place")) - 1
    listed = (
        shared.select("shingle", "place", "grp", earlier.alias("earlier")).join(member, "grp")
        .withColumn("reach", F.col("earlier") + F.col("n") - F.col("place"))
    )
    places = saved(
        listed.groupBy("shingle", "family").agg(F.min("n").alias("least"), F.max("n").alias("most"), F.max("reach").alias("reach")), "places"
    )
    a, b = (places.select("shingle", *[F.col(c).alias(f"{c}_{k}") for c in ("family", "least", "most", "reach")]) for k in "ab")
    share = percent / (100 + percent)  # of both sizes, what similar sets have in common at least
    across = saved(
        a.join(b, "shingle").where(
            (F.col("family_a") < F.col("family_b"))
            & (F.least("reach_a", "reach_b") >= (F.col("least_a") + F.col("least_b")) * share - 1e-6)
            & (F.least("most_a", "most_b") * 100 >= F.greatest("least_a", "least_b") * percent)
        ).select("shingle", "family_a", "family_b", F.col("least_b").alias("size_b"), F.col("reach_b").alias("most_b")), "family-pairs",
    )
    a, b = (
        listed.select("shingle", *[F.col(c).alias(f"{c}_{k}") for c in ("family", "id", "earlier", "place", "n")])
        for k in "ab"
    )
    needed = (F.col("n_a") + F.col("n_b")) * share - 1e-6
    possible = F.least("earlier_a", "earlier_b") + F.least(F.col("n_a") - F.col("place_a"), F.col("n_b") - F.col("place_b"))
    one_side = F.least("possible_a", "most_b") >= (F.col("n_a") + F.col("size_b")) * share - 1e-6
    pairs = across.join(a.withColumn("possible_a", F.col("earlier_a") + F.col("n_a") - F.col("place_a")), ["shingle", "family_a"]).where(one_side).join(b, ["shingle", "family_b"]).where(
        (F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent) & (possible >= needed)
    )
    pairs = pairs.groupBy("id_a", "id_b").agg(F.count(F.lit(1)).alias("common"))
    for k in "ab":
        pairs = pairs.join(member.select(*[F.col(c).alias(f"{c}_{k}") for c in ("id", "n", "length", "last")]), f"id_{k}")
    # Of two sets, the one whose first shingles end earlier lacks those that the other doesn't share.
    missing = F.when(F.col("last_a") <= F.col("last_b"), F.col("n_a") - F.col("length_a")).otherwise(F.col("n_b") - F.col("length_b"))
    rest = saved(pairs.where(missing + F.col("common") >= needed).select(F.col("id_a").alias("a"), F.col("id_b").alias("b")), "pairs")
    more = saved(_checked(rest, docs, filled, words, percent), "found-links")
    final = link_components(links.unionByName(more))
    rooted = classes.join(final.withColumnRenamed("node", "id"), "id", "left").select("digest", F.coalesce("component", "id").alias("component_id"))
    return signed.select("doc_id", F.col("n").alias("n_shingles"), "digest").join(rooted, "digest", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )
