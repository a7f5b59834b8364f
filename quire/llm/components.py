"""Connected components of a link table, for links between near-duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.storage import saved


def link_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a``, ``b``); the component is its smallest node.

    Alternates two steps until nothing changes: every node hands its larger neighbours to its
    smallest one, then all its smaller ones. The link table never grows and each step is an
    aggregation and a join, which splits hot nodes.
    """
    state = saved(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct(), "links"
    )
    mark = None
    while True:
        both = state.unionByName(state.select(F.col("low").alias("node"), F.col("node").alias("low")))
        lowest = both.groupBy("node").agg(F.least(F.min("low"), "node").alias("root"))
        larger = both.join(lowest, "node").where("low > node").select(F.col("low").alias("node"), F.col("root").alias("low"))
        larger = larger.where("node > low").distinct()
        lowest = larger.groupBy("node").agg(F.min("low").alias("root"))
        smaller = larger.join(lowest, "node").select(F.explode(F.array("node", "low")).alias("node"), F.col("root").alias("low"))
        state = saved(smaller.where("node > low").distinct(), "links")
        now = tuple(state.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first())
        if now == mark:
            break
        mark = now
    roots = state.select(F.col("low").alias("node")).distinct()
    return state.select("node", F.col("low").alias("component")).unionByName(roots.select("node", F.col("node").alias("component")))
