"""Histogram sort: cutting a corpus into shards of nearly equal bytes with a single exchange.

Rows are ordered by a hash of their text, ties by a hash of their id, so equal texts lie side by
side and no key is hot. The cuts between shards are found by counting: each pass adds up the exact
bytes in 4,096 key ranges below each open cut and descends into the range that holds it, until the
bytes below every cut are within the tolerance. Only these bounded histograms reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.llm.storage import saved

STEP = 3  # hexadecimal digits per refinement: 16 ** 3 ranges below each open cut
KEY_DIGITS = 32
SLOT_BINS = 256


def _sort_key() -> Column:
    digits = [F.lpad(F.lower(F.hex(F.xxhash64(c))), 16, "0") for c in ("text", "doc_id")]
    return F.concat(*digits)


def find_splitters(keys: DataFrame, shards: int, tolerance: float = 0.001) -> list[str]:
    """Keys that cut ``keys`` (columns ``key``, ``size``) into ``shards`` runs of equal size.

    Each cut is off by at most ``tolerance`` of a shard, or by one row where a row is larger.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    slack = tolerance * total / shards
    found: dict[int, str] = {}
    open_cuts = {i: ("", 0) for i in range(1, shards)} if total else {}  # prefix, bytes below it
    for depth in range(0, KEY_DIGITS, STEP):
        if not open_cuts:
            break
        prefixes = sorted({p for p, _ in open_cuts.values()})
        rows = (
            keys.where(F.substring("key", 1, depth).isin(prefixes) if depth else F.lit(True))
            .groupBy(F.substring("key", 1, depth + STEP).alias("range"))
            .agg(F.sum("size").alias("size"))
            .collect()
        )
        ranges = sorted((r["range"], r["size"]) for r in rows)
        for i, (prefix, below) in list(open_cuts.items()):
            target = total * i / shards
            inside = [(r, s) for r, s in ranges if r.startswith(prefix)]
            for r, size in inside:
                if below + size >= target:
                    break
                below += size
            after = next((x for x, _ in inside if x > r), r + "g")  # "g" sorts after every digit
            if target - below <= slack:
                found[i] = r
            elif below + size - target <= slack:
                found[i] = after
            elif depth + STEP >= KEY_DIGITS:
                found[i] = r if target - below <= below + size - target else after
            else:
                open_cuts[i] = (r, below)
                continue
            del open_cuts[i]
    return [found[i] for i in sorted(found)]


def shard_by_bytes(
    docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text", tolerance: float = 0.001
) -> DataFrame:
    """One row per document with its shard and its place there; shards hold nearly equal bytes.

    A document counts its UTF-8 bytes plus one; a null text counts one and has the checksum of the
    empty text. Repeated rows are placed one by one. Slots run from 0 without gaps in every shard.
    An empty table gives no rows. Other columns of ``docs`` are ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    keyed = saved(
        rows.select(
            "doc_id",
            (F.octet_length("text") + 1).cast("long").alias("size"),
            F.crc32(F.encode("text", "UTF-8")).alias("text_crc32"),
            _sort_key().alias("key"),
        ),
        "shard-keys",
    )
    shard = F.lit(0)
    for cut in find_splitters(keyed, shards, tolerance):
        shard = shard + (F.col("key") >= F.lit(cut)).cast("int")
    dealt = keyed.withColumn("shard", shard.cast("int")).withColumn(
        "bin", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(SLOT_BINS))
    )
    # Rows are numbered within bins of a shard; what earlier bins hold comes from their counts.
    counts = dealt.groupBy("shard", "bin").agg(F.count(F.lit(1)).alias("rows"))
    earlier = Window.partitionBy("shard").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "bin", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start"))
    within = Window.partitionBy("shard", "bin").orderBy("key")
    return (
        dealt.withColumn("place", F.row_number().over(within) - 1)
        .join(F.broadcast(starts), ["shard", "bin"])  # at most shards * SLOT_BINS rows
        .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("place")).cast("long").alias("slot"))
    )
