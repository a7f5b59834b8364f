"""Graph operators over an edge list: degrees, inverted adjacency lists, running counts,
PageRank, connected components and core numbers.

Skew: one node may receive a large share of all edges (a patent cited by a tenth of the corpus).
Degrees are partial-aggregated, so they never move raw rows of a hot key. Operators that must build
per-key lists collect value-range buckets first (a two-level aggregate), and running
counts are generated from per-key counts in bounded chunks, so no single task holds a hot group.
Iterative algorithms cut their lineage with ``DataFrame.checkpoint()`` into the session's shared
checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.session import ensure_checkpoint_dir


def in_degree(edges: DataFrame, src: str, dst: str, name: str = "n") -> DataFrame:
    """Per distinct ``dst`` (NULL its own group): rows whose ``src`` is non-NULL."""
    return edges.groupBy(dst).agg(F.count(F.col(src)).alias(name))


def collect_sorted_lists(
    df: DataFrame,
    key: str,
    value: Column,
    out: str,
    bucket: Callable[[Column], Column],
) -> DataFrame:
    """One row per ``key`` with every ``value`` (duplicates kept) in an ascending array.

    Two-level aggregate: values are first collected and sorted per (key, bucket), where ``bucket``
    is monotone in the value (a value range such as ``v >> 16``), so the rows of a hot key are
    spread over many groups and tasks. The second level only concatenates each key's already
    sorted bucket lists in bucket order. No task ever sorts or buffers a hot key's raw rows as one
    group; only the final row, which by definition holds the whole list, is assembled in one place.
    """
    rows = df.select(F.col(key).alias("__k"), value.alias("__v"))
    level1 = rows.groupBy("__k", bucket(F.col("__v")).alias("__b")).agg(
        F.sort_array(F.collect_list("__v")).alias("__l")
    )
    return level1.groupBy("__k").agg(F.sort_array(F.collect_list(F.struct("__b", "__l"))).alias("__parts")).select(
        F.col("__k").alias(key), F.flatten(F.transform("__parts", lambda p: p["__l"])).alias(out)
    )


def invert_index(edges: DataFrame, src: str, dst: str, out: str = "sources", bucket_bits: int = 16) -> DataFrame:
    """For every ``dst``, the sorted list of all ``src`` pointing at it, repeated edges kept.

    Rows with a NULL on either side are skipped.
    """
    valid = edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull())
    return collect_sorted_lists(valid, dst, F.col(src), out, lambda v: F.shiftright(v, bucket_bits))


def running_count_by_key(df: DataFrame, key: str, name: str = "running", chunk_rows: int = 100_000,
                         num_partitions: int | None = None) -> DataFrame:
    """For a key seen n times, rows ``(key, 1) ... (key, n)``.

    Rows of one key are interchangeable here, so only the per-key count moves through the shuffle
    (partial-aggregated). Each count is cut into chunks of at most ``chunk_rows`` numbers, the chunks
    are spread over tasks, and each task generates its own numbers: a key seen a billion times is
    produced by many tasks in parallel.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    chunks = counts.select(
        key, "__n", F.explode(F.sequence(F.lit(0), F.floor((F.col("__n") - 1) / chunk_rows))).alias("__c")
    )
    nparts = num_partitions or df.sparkSession.sparkContext.defaultParallelism
    spread = chunks.repartition(nparts, key, "__c")
    lo = F.col("__c") * chunk_rows + 1
    hi = F.least(F.col("__n"), (F.col("__c") + 1) * chunk_rows)
    return spread.select(key, F.explode(F.sequence(lo, hi)).alias(name))


def _iteration_checkpoint(df: DataFrame, keep_partitioning: bool = False) -> DataFrame:
    """Checkpoints ``df``. Under adaptive execution a checkpoint forgets how its rows are partitioned;
    ``keep_partitioning`` plans this one step without it, so later joins on the key need no shuffle."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    if not keep_partitioning or adaptive == "false":
        return df.checkpoint(eager=True)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return df.select("*").checkpoint(eager=True)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def pagerank(
    edges: DataFrame,
    src: str,
    dst: str,
    damping: float = 0.85,
    tol: float = 1e-9,
    max_iter: int = 200,
    num_partitions: int | None = None,
    hot_fraction: float = 1e-3,
) -> DataFrame:
    """PageRank by power iteration to the fixed point; rows ``(node, rank)``, ranks sum to 1.

    Edges are the distinct non-self pairs with both ends non-NULL; nodes are all ends of rows with
    both ends non-NULL (a node seen only in a self-citation is a node without out-edges). Rank held
    by nodes without out-edges is spread evenly over all nodes. Iteration stops when no rank changes
    by more than ``tol`` relative to itself.

    Edges are partitioned by source and ranks by node, once, and both stay so. Each round shuffles only
    the shares received, after a partial aggregate (a hot target never sees raw rows), looks them up in
    hash tables of one partition's nodes, so edges are never sorted,
    and checkpoints the new ranks into the shared checkpoint folder, so neither the plan nor the
    recovery work after a lost executor grows with the number of rounds. Sources holding at least
    ``hot_fraction`` of all edges (at most ``1 / hot_fraction`` of them) send their shares through
    a broadcast, and their edges are spread by target, so no task carries a hub's whole fan-out.
    """
    spark = edges.sparkSession
    nparts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    both = edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull()).select(
        F.col(src).alias("s"), F.col(dst).alias("d")
    )
    links = _iteration_checkpoint(both.where(F.col("s") != F.col("d")).distinct())
    hub_b = F.broadcast(frequent_values(links, "s", hot_fraction))
    from_hubs = _iteration_checkpoint(
        links.join(hub_b, F.col("s") == F.col("__hot"), "left_semi").repartition(nparts, "d"), True
    )
    from_rest = _iteration_checkpoint(
        links.join(hub_b, F.col("s") == F.col("__hot"), "left_anti").repartition(nparts, "s"), True
    )
    nodes = both.select(F.col("s").alias("id")).union(both.select(F.col("d").alias("id"))).distinct()
    outdeg = links.groupBy(F.col("s").alias("id")).agg(F.count(F.lit(1)).alias("outdeg"))
    state = (
        nodes.join(outdeg, "id", "left")
        .select("id", F.coalesce("outdeg", F.lit(0)).alias("outdeg"))
        .repartition(nparts, "id")
    )
    state = _iteration_checkpoint(state)
    n_nodes = state.count()
    if n_nodes == 0:
        return spark.createDataFrame([], "node bigint, rank double")
    ranks = _iteration_checkpoint(state.withColumn("rank", F.lit(1.0 / n_nodes)).repartition(nparts, "id"), True)
    dangling = ranks.where(F.col("outdeg") == 0).agg(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0]
    base = (1.0 - damping) / n_nodes
    for _ in range(max_iter):
        shares = ranks.where(F.col("outdeg") > 0).select(
            F.col("id").alias("s"), (F.col("rank") / F.col("outdeg")).alias("share")
        )
        hub_shares = shares.join(hub_b, F.col("s") == F.col("__hot"), "left_semi")
        received = (
            from_rest.join(shares.hint("shuffle_hash"), "s")
            .unionByName(from_hubs.join(F.broadcast(hub_shares), "s"))
            .groupBy(F.col("d").alias("id"))
            .agg(F.sum("share").alias("recv"))
        )
        spread = damping * dangling / n_nodes
        new = ranks.join(received.hint("shuffle_hash"), "id", "left").select(
            "id",
            "outdeg",
            (F.lit(base + spread) + F.lit(damping) * F.coalesce(F.col("recv"), F.lit(0.0))).alias("rank"),
            F.col("rank").alias("prev"),
        )
        new = _iteration_checkpoint(new, True)
        stats = new.agg(
            F.max(F.abs(F.col("rank") - F.col("prev")) / F.col("rank")).alias("delta"),
            F.coalesce(F.sum(F.when(F.col("outdeg") == 0, F.col("rank"))), F.lit(0.0)).alias("dangling"),
        ).first()
        ranks = new.select("id", "outdeg", "rank")
        dangling = stats["dangling"]
        if stats["delta"] <= tol:
            break
    else:
        raise RuntimeError(f"ranks still change after {max_iter} rounds; raise max_iter or tol")
    return ranks.select(F.col("id").alias("node"), "rank")


def frequent_values(df: DataFrame, col: str, fraction: float) -> DataFrame:
    """Values of ``col`` held by at least ``fraction`` of the rows, as a one-column ``__hot`` table.

    At most ``1 / fraction`` values qualify, so the (collected, then re-created) result has a
    proven size bound and may be broadcast whatever the input size. Counts are partial-aggregated.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must lie in (0, 1]")
    counts = df.groupBy(F.col(col).alias("__hot")).agg(F.count(F.lit(1)).alias("__c"))
    total = counts.agg(F.sum("__c")).scalar()
    rows = counts.where(F.col("__c") >= total * F.lit(fraction)).select("__hot").collect()
    dtype = df.schema[col].dataType.simpleString()
    return df.sparkSession.createDataFrame([(r[0],) for r in rows], f"__hot {dtype}")


def _lookup(left: DataFrame, key: str, right: DataFrame, right_key: str, hot: DataFrame, how: str) -> DataFrame:
    """``left.join(right, left[key] == right[right_key], how)`` with hot keys looked up through a
    broadcast of their (bounded) right-side rows, and only the other keys shuffled."""
    hot_b = F.broadcast(hot)
    cond_hot = F.col(key) == F.col("__hot")
    left_hot = left.join(hot_b, cond_hot, "left_semi")
    left_cold = left.join(hot_b, cond_hot, "left_anti")
    right_hot = right.join(hot_b, F.col(right_key) == F.col("__hot"), "left_semi")
    cold = left_cold.join(right, F.col(key) == F.col(right_key), how)
    warm = left_hot.join(F.broadcast(right_hot), F.col(key) == F.col(right_key), how)
    return cold.unionByName(warm)


def connected_components(edges: DataFrame, src: str, dst: str, max_iter: int = 500,
                         num_partitions: int | None = None, hot_fraction: float = 1e-3) -> DataFrame:
    """Weakly connected components labelled by their smallest node: rows ``(node, component)``.

    Nodes are the ends of rows with both ends non-NULL. Each round every node takes the smallest
    label among itself and its neighbours (a partial-aggregated min), hands a smaller label it
    found to the node named by its old label (hooking), then jumps to its label's label (pointer
    jumping); together these cut the number of rounds far below the graph's diameter. Labels only decrease and stay inside the component, so the fixed point labels
    every node with its component's minimum. Each round's labels are checkpointed into the shared
    checkpoint folder, which bounds both the plan and the recovery work.

    Skew: a node with a large share of all edges would make one task send its label along all of
    them, and a label shared by most nodes (the giant component's) would make one task answer all
    the jumps. Both are looked up through broadcasts instead: nodes and labels holding at least
    ``hot_fraction`` of the rows (at most ``1 / hot_fraction`` of them) have their rows broadcast,
    and only the other keys are shuffled.
    """
    spark = edges.sparkSession
    nparts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    both = edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull()).select(
        F.col(src).alias("a"), F.col(dst).alias("b")
    )
    links = both.where(F.col("a") != F.col("b"))
    undirected = _iteration_checkpoint(
        links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    )
    hub_b = F.broadcast(frequent_values(undirected, "a", hot_fraction))
    # Edges leaving a hub are spread by their other end; all others are partitioned by their source.
    from_hubs = _iteration_checkpoint(
        undirected.join(hub_b, F.col("a") == F.col("__hot"), "left_semi").repartition(nparts, "b"), True
    )
    from_rest = _iteration_checkpoint(
        undirected.join(hub_b, F.col("a") == F.col("__hot"), "left_anti").repartition(nparts, "a"), True
    )
    nodes = both.select(F.col("a").alias("id")).union(both.select(F.col("b").alias("id"))).distinct()
    labels = _iteration_checkpoint(nodes.select("id", F.col("id").alias("label")).repartition(nparts, "id"), True)
    for _ in range(max_iter):
        sender = labels.select(F.col("id").alias("a"), F.col("label").alias("sent"))
        hub_labels = sender.join(hub_b, F.col("a") == F.col("__hot"), "left_semi")
        offers = (
            from_rest.join(sender.hint("shuffle_hash"), "a")
            .unionByName(from_hubs.join(F.broadcast(hub_labels), "a"))
            .select(F.col("b").alias("id"), F.col("sent").alias("label"))
        )
        lowered = labels.union(offers).groupBy("id").agg(F.min("label").alias("label"))
        # Hooking: a node that found a smaller label hands it to its old label's node too, so the
        # whole tree under that node follows at the next jump instead of one step at a time.
        hooks = (
            lowered.join(labels.select("id", F.col("label").alias("old")).hint("shuffle_hash"), "id")
            .where(F.col("label") < F.col("old"))
            .groupBy(F.col("old").alias("id"))
            .agg(F.min("label").alias("label"))
        )
        best = _iteration_checkpoint(lowered.union(hooks).groupBy("id").agg(F.min("label").alias("label")))
        targets = best.select(F.col("id").alias("tid"), F.col("label").alias("label2"))
        popular = frequent_values(best, "label", hot_fraction)
        jumped = _lookup(best, "label", targets, "tid", popular, "left").select(
            "id", F.least(F.col("label"), F.coalesce(F.col("label2"), F.col("label"))).alias("label")
        )
        new = _iteration_checkpoint(jumped.join(labels.select("id", F.col("label").alias("old")).hint("shuffle_hash"), "id"), True)
        changed = new.where(F.col("label") != F.col("old")).limit(1).count()
        labels = new.select("id", "label")
        if changed == 0:
            break
    else:
        raise RuntimeError(f"labels still change after {max_iter} rounds; raise max_iter")
    return labels.select(F.col("id").alias("node"), F.col("label").alias("component"))


def core_numbers(links: DataFrame, max_iter: int = 1000, num_partitions: int | None = None, hot_fraction: float = 1e-3) -> DataFrame:
    """``node, links, core`` over links ``a, b`` that are listed in both directions, each once.

    ``core`` is the largest k for which the node lies in a group whose members all have k links or more
    inside it. It starts at the number of links; each round sets it to the largest k such
    that k neighbours have k or more. That never falls below the core number and ends there, in
    far fewer rounds than removing nodes one layer after another.

    A node's neighbours are counted per value before they meet, so a hub is a short list of values
    in one task, not its links; hubs send their value through a broadcast, as in :func:`pagerank`.
    """
    spark = links.sparkSession
    nparts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    links = _iteration_checkpoint(links)
    hub_b = F.broadcast(frequent_values(links, "a", hot_fraction))
    is_hub = F.col("a") == F.col("__hot")
    from_hubs = _iteration_checkpoint(links.join(hub_b, is_hub, "left_semi").repartition(nparts, "b"), True)
    from_rest = _iteration_checkpoint(links.join(hub_b, is_hub, "left_anti").repartition(nparts, "a"), True)
    degrees = links.groupBy(F.col("a").alias("node")).agg(F.count(F.lit(1)).alias("links"))
    state = _iteration_checkpoint(degrees.withColumn("core", F.col("links")))
    down = Window.partitionBy("node").orderBy(F.desc("core"))
    for _ in range(max_iter):
        sent = state.select(F.col("node").alias("a"), "core")
        hub_sent = sent.join(hub_b, is_hub, "left_semi")
        offers = from_rest.join(sent, "a").unionByName(from_hubs.join(F.broadcast(hub_sent), "a"))
        counts = offers.groupBy(F.col("b").alias("node"), "core").agg(F.count(F.lit(1)).alias("n"))
        reached = counts.select("node", F.least("core", F.sum("n").over(down)).alias("core")).groupBy("node").agg(F.max("core").alias("new"))
        new = _iteration_checkpoint(state.join(reached, "node").select("node", "links", F.least("core", "new").alias("core"), (F.col("new") < F.col("core")).alias("fell")))
        state = new.drop("fell")
        if new.where("fell").isEmpty():
            return state
    raise RuntimeError(f"core numbers still change after {max_iter} rounds; raise max_iter")
