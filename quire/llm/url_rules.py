"""Filtering urls by allow and block rules with a sorted sweep instead of a lookup per rule.

A rule names a host and the start of a path and holds for the host's subdomains too. Hosts are
written back to front (``org.example.blog``), so each host a url belongs to is a leading part of
its key, and a rule covers one interval of the paths sorted below that part. Rules and urls are
sorted together; one pass keeps the stack of rules whose interval is still open.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MATCHES = "host string, path string, rule string, verdict string, depth int"


def url_host(url: Column) -> Column:
    """What follows ``://`` up to the path, query or fragment, A-Z lower-cased; else empty."""
    rest = F.get(F.split(url, "://", 2), 1)
    host = F.regexp_extract(F.coalesce(rest, F.lit("")), r"^([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """The path after the host, up to the query or fragment; empty where there is none."""
    rest = F.get(F.split(url, "://", 2), 1)
    return F.regexp_extract(F.coalesce(rest, F.lit("")), r"^[^/?#]*([^?#]*)", 1)


def _backwards(host: Column, skip: Column | None = None) -> Column:
    labels = F.split(host, r"\.")
    part = labels if skip is None else F.slice(labels, skip, F.size(labels) - skip + 1)
    return F.concat_ws(".", F.reverse(part))


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by (domain, salt, path), rules first; yields each url's innermost open rule."""
    place, open_rules = None, []
    for batch in batches:
        out = {k: [] for k in ("host", "path", "rule", "verdict", "depth")}
        for row in batch.to_pylist():
            if (row["domain"], row["salt"]) != place:
                place, open_rules = (row["domain"], row["salt"]), []
            while open_rules and not row["path"].startswith(open_rules[-1]["path"]):
                open_rules.pop()
            if row["verdict"] is not None:
                open_rules.append(row)
            elif open_rules:
                rule = open_rules[-1]
                out["host"].append(row["host"])
                out["path"].append(row["path"])
                out["rule"].append(rule["host"] + rule["path"])
                out["verdict"].append(rule["verdict"])
                out["depth"].append(len(rule["host"]))
        types = [pa.string()] * 4 + [pa.int32()]
        yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(out.values(), types)], names=list(out))


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow", together: int = 50_000) -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` to ``pages``; other columns stay.

    ``rules`` has ``host``, ``path`` and ``verdict``. Of several fitting rules the longest wins (host and
    path together, then the longer host); of equal rules the alphabetically first verdict. Urls no
    rule fits, null urls and urls without ``://`` get a null rule and the ``default`` verdict.
    Existing columns named like the added ones are replaced. Each distinct address is judged once,
    however many pages share it. Domains without rules are left out early; the addresses below one
    domain are split into groups of about ``together``, each of which gets that domain's rules.
    """
    added = ["host", "path", "rule", "verdict"]
    located = pages.drop(*[c for c in added if c != url_col]).withColumns({"host": url_host(F.col(url_col)), "path": url_path(F.col(url_col))})
    clean = rules.where("host IS NOT NULL AND path IS NOT NULL AND verdict IS NOT NULL").groupBy("host", "path").agg(F.min("verdict").alias("verdict"))
    deepest = clean.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 0
    labels = F.size(F.split("host", r"\."))
    ruled = clean.select(_backwards(F.col("host")).alias("domain"), "path", "host", "verdict")
    addresses = (
        located.select("host", "path").where("host <> ''").distinct()
        .withColumn("first", F.explode(F.sequence(F.greatest(F.lit(1), labels - deepest + 1), labels)))
        .select(_backwards(F.col("host"), F.col("first")).alias("domain"), "path", "host")
        .join(ruled.select("domain").distinct(), "domain")
    )
    groups = addresses.groupBy("domain").agg(F.ceil(F.count(F.lit(1)) / together).cast("int").alias("groups"))
    salted = addresses.join(groups, "domain").select(
        "domain", F.pmod(F.xxhash64("host", "path"), F.col("groups")).cast("int").alias("salt"), "path", "host", F.lit(None).cast("string").alias("verdict")
    )
    spread_rules = ruled.join(groups, "domain").select(
        "domain", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("salt"), "path", "host", "verdict"
    )
    fits = (
        salted.unionByName(spread_rules)
        .repartition("domain", "salt")
        .sortWithinPartitions("domain", "salt", "path", F.col("verdict").asc_nulls_last())
        .mapInArrow(_sweep, MATCHES)
    )
    best = fits.groupBy("host", "path").agg(
        F.max(F.struct(F.length("rule"), "depth", "rule", "verdict")).alias("best")
    )
    return (
        located.join(best, ["host", "path"], "left")
        .withColumns({"rule": F.col("best.rule"), "verdict": F.coalesce("best.verdict", F.lit(default))})
        .drop("best")
    )
