"""Document fingerprints from the words that follow common words (spot signatures).

Each common word ("the", "von", ...) anchors a chain: the next content words after it, skipping other
common words. The hashes of all chains are the fingerprint. Running text is full of anchors while
headings, menus and other template text hold few, so shared templates weigh little. Everything
runs as Spark SQL expressions.

Near copies are found across the whole corpus: distinct fingerprints are dealt by their length, as
alike ones differ little in it, and meet where they share one of their rarest chains.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.llm.components import link_components
from quire.llm.storage import saved

# The most common function words of English, German, French and Spanish.
COMMON_WORDS = (
    "a an and are as at be by for from in is it of on or that the this to was with "
    "auf das dem den der des die ein eine für im ist mit nicht sich und von zu "
    "au avec dans de du est et la le les par pas pour que qui sur un une "
    "al con del el es las lo los no por se su y"
).split()

BREAKS = r"[\x00-/:-@\[-`{-\x7F]+"  # everything in ASCII but letters and digits
JOINT = "\x01"
MOST_BUCKETS = 100_000
BUCKET_ROWS = 500


def signatures(text: Column, common_words: tuple[str, ...] | list[str] = COMMON_WORDS) -> Column:
    """Sorted distinct hashes of the chains of two content words after each common word.

    A text without common words has a chain at every word, so short texts are told apart too. Null
    and empty texts and texts without words have no chains.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), BREAKS), lambda w: w != "")
    # Common words stick to the content word after them: "the\1quick", "brown", ...
    joined = F.array_join(F.transform(words, lambda w: F.concat(w, F.when(w.isin(*common_words), F.lit(JOINT)).otherwise(F.lit(" ")))), "")
    content = F.split(joined, " ")
    following = F.concat(F.slice(content, F.lit(2), F.size(content)), F.array(F.lit("")))

    def chains(anchored: bool) -> Column:
        def chain(word: Column, after: Column) -> Column:
            found = F.hash(word, F.substring_index(after, JOINT, -1))
            return F.when(F.contains(word, F.lit(JOINT)), found) if anchored else F.when(word != "", found)

        return F.array_sort(F.array_distinct(F.array_compact(F.zip_with(content, following, chain))))

    return F.when(F.contains(joined, F.lit(JOINT)), chains(True)).otherwise(chains(False))


def as_text(chains: Column) -> Column:
    """A fingerprint as hexadecimal digits, eight for each chain."""
    return F.array_join(F.transform(chains, lambda h: F.lpad(F.hex(h.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Share of chains that two fingerprints have in common; 1 for two empty ones."""
    common = F.size(F.array_intersect(a, b))
    union = F.size(a) + F.size(b) - common
    return F.when(union == 0, 1.0).otherwise(common / union)


def with_next(docs: DataFrame, order: str, columns: list[str], derived: dict[str, Column]) -> DataFrame:
    """Adds the ``derived`` columns, and ``next_<column>`` for these and ``columns``: the values in the next row.

    The next row is that with the next smaller ``order``, after the last row the first.

    Rows are dealt to ranges of ``order``; each range also gets the first row of the range below it, so
    no task sees more than two ranges. Rows with equal ``order`` follow each other in a fixed order.
    """
    low, high, rows = docs.agg(F.min(order), F.max(order), F.count(F.lit(1))).first()
    if not rows or low is None:
        return docs.withColumns(derived).select("*", *[F.col(c).alias(f"next_{c}") for c in (*columns, *derived)])
    buckets = min(MOST_BUCKETS, -(-rows // BUCKET_ROWS))
    width = (high - low) // buckets + 1
    dealt = docs.withColumn("bucket", F.floor((F.coalesce(order, F.lit(low)) - low) / width).cast("long"))
    ties = F.xxhash64(*columns)
    line = Window.orderBy(F.desc("bucket"))
    heads = dealt.groupBy("bucket").agg(F.max(order).alias(order))  # one row per bucket
    above = heads.select(order, F.coalesce(F.lag("bucket").over(line), F.min("bucket").over(Window.partitionBy())).alias("guest_of"))
    guests = (
        dealt.join(F.broadcast(above), order).withColumn("tie", F.row_number().over(Window.partitionBy(order).orderBy(ties)))
        .where("tie = 1").select(F.col("guest_of").alias("bucket"), order, *columns, F.lit(True).alias("guest"))
    )
    # Derived only now, so that they aren't worked out for all rows when the first ones are picked.
    everyone = dealt.withColumn("guest", F.lit(False)).unionByName(guests, allowMissingColumns=True).withColumns(derived)
    within = Window.partitionBy("bucket").orderBy("guest", F.desc(order), ties)
    return (
        everyone.withColumns({f"next_{c}": F.lead(c).over(within) for c in (*columns, *derived)}).where("NOT guest").drop("guest", "bucket")
    )


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of all texts, of edited versions, and how alike they are.

    The edited text replaces the last half of the characters by the start of the next document's
    text (the next smaller id; after the smallest, the largest). A good fingerprint stays similar
    for the edited text and differs for the next document. Null texts are empty; an empty table
    gives no rows; other columns are ignored; rows that repeat an id stay separate.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = with_next(rows, "doc_id", ["text"], {"chains": signatures(F.col("text"))})
    size = F.char_length("text")
    half = F.floor(size / 2).cast("int")
    edited = F.concat(F.left("text", size - half), F.left("next_text", half))
    rows = rows.select("doc_id", size.cast("long").alias("n_chars"), edited.alias("edited"), "chains", "next_chains")
    rows = rows.withColumn("edited_chains", signatures(F.col("edited")))
    return rows.select(
        "doc_id", "n_chars", F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"),
        as_text(F.col("chains")).alias("fingerprint"), as_text(F.col("edited_chains")).alias("edited_fingerprint"),
        likeness(F.col("chains"), F.col("edited_chains")).alias("near_edited"), likeness(F.col("chains"), F.col("next_chains")).alias("near_next"),
    )


def _rare_chains(classes: DataFrame, percent: int) -> DataFrame:
    """``key, n, chain, place, band``: of each fingerprint, the rarest chains, by which alike ones find each other.

    Alike fingerprints share a chain among the rarest of both, and lie in the same or in neighbouring
    bands of length. Chains of a single fingerprint keep their place but are left out.
    """
    listed = classes.select("key", "n", F.explode("chains").alias("chain"))
    times = listed.groupBy("chain").agg(F.count(F.lit(1)).alias("times"))
    own = Window.partitionBy("key")
    place = F.col("n") - F.count(F.lit(1)).over(own) + F.row_number().over(own.orderBy("times", "chain")) - 1
    band = F.floor(F.log(F.col("n").cast("double")) / (1e-6 - math.log(percent / 100)))
    return saved(
        listed.join(times.where("times > 1"), "chain").withColumn("place", place)
        .where(F.col("place") <= F.floor(F.col("n") * (100 - percent) / 100))
        .select("key", "n", "chain", "place", band.alias("band")), "rare-chains",
    )


def _may_be_alike(percent: int) -> Column:
    """Whether two fingerprints with a rare chain in common can be alike, by their lengths and the chain's places."""
    most = F.least("place_a", "place_b") + F.least(F.col("n_a") - F.col("place_a"), F.col("n_b") - F.col("place_b"))
    return (F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent) & (most * (100 + percent) >= (F.col("n_a") + F.col("n_b")) * percent)


def _verified(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``: keys) that share ``percent`` hundredths of their chains."""
    left, right = (classes.select(F.col("key").alias(k), F.col("chains").alias(f"chains_{k}")) for k in "ab")
    common = F.size(F.array_intersect("chains_a", "chains_b"))
    union = F.size("chains_a") + F.size("chains_b") - common
    return pairs.join(left, "a").join(right, "b").where(common * 100 >= union * percent).select("a", "b")


def _alike(classes: DataFrame, percent: int) -> DataFrame:
    """``a, b``: keys of all pairs of ``classes`` (``key, n, chains``) that share ``percent`` hundredths of their chains."""
    first = _rare_chains(classes, percent)
    a, b = (first.select("chain", *[F.col(c).alias(f"{c}_{k}") for c in ("key", "n", "place", "band")]) for k in "ab")
    a = a.withColumn("band_b", F.explode(F.array("band_a", F.col("band_a") + 1)))
    pairs = a.join(b, ["chain", "band_b"]).where(
        ((F.col("band_a") < F.col("band_b")) | (F.col("key_a") < F.col("key_b"))) & _may_be_alike(percent)
    )
    return _verified(pairs.select(F.col("key_a").alias("a"), F.col("key_b").alias("b")).distinct(), classes, percent)


def _connected(classes: DataFrame, percent: int) -> DataFrame:
    """``a, b``: links enough to connect all alike ``classes``, without the pairs inside a family.

    First each fingerprint is compared with one other, the hub of most of its rare chains. That
    joins most families; afterwards only members of different families are compared.
    """
    first = _rare_chains(classes, percent)
    hubs = first.groupBy("chain", F.col("band").alias("other")).agg(F.min(F.struct("place", "key"))["key"].alias("hub"))
    to_hub = (
        first.select("key", "chain", F.explode(F.array("band", F.col("band") + 1)).alias("other")).join(hubs, ["chain", "other"])
        .where("key <> hub").groupBy("key", "hub").agg(F.count(F.lit(1)).alias("common"))
        .groupBy(F.col("key").alias("a")).agg(F.max(F.struct("common", "hub"))["hub"].alias("b"))
    )
    links = saved(_verified(to_hub, classes, percent), "hub-links")
    members = first.join(link_components(links).withColumnRenamed("node", "key"), "key", "left")
    members = saved(members.select("chain", "band", F.coalesce("component", "key").alias("family"), "key", "n", "place"), "family-chains")
    places = members.select("chain", "band", "family").distinct()
    a, b = (places.select("chain", F.col("band").alias(f"band_{k}"), F.col("family").alias(f"family_{k}")) for k in "ab")
    a = a.withColumn("band_b", F.explode(F.array("band_a", F.col("band_a") + 1)))
    across = a.join(b, ["chain", "band_b"]).where(
        (F.col("family_a") < F.col("family_b")) | ((F.col("band_a") < F.col("band_b")) & (F.col("family_a") > F.col("family_b")))
    )
    a, b = (members.select("chain", *[F.col(c).alias(f"{c}_{k}") for c in ("band", "family", "key", "n", "place")]) for k in "ab")
    pairs = across.join(a, ["chain", "band_a", "family_a"]).join(b, ["chain", "band_b", "family_b"]).where(_may_be_alike(percent))
    more = _verified(pairs.select(F.col("key_a").alias("a"), F.col("key_b").alias("b")).distinct(), classes, percent)
    return links.unionByName(saved(more, "family-links"))


def _distinct_fingerprints(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """Every row's ``doc_id, chains``, and one row for each distinct fingerprint that has chains."""
    rows = saved(docs.select(F.col(id_col).cast("long").alias("doc_id"), signatures(F.col(text_col)).alias("chains")), "fingerprints")
    classes = rows.where(F.size("chains") > 0).groupBy("chains").agg(F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("copies"))
    return rows, saved(classes.select(F.monotonically_increasing_id().alias("key"), F.size("chains").alias("n"), "chains", "id", "copies"), "fingerprint-classes")


def _with_known(rows: DataFrame, known: DataFrame) -> DataFrame:
    """Adds to ``rows`` what is ``known`` of their fingerprint; 96 bits of hashes stand for the chains on the way."""
    marks = {"mark": F.xxhash64("chains"), "second_mark": F.hash("chains")}
    return rows.withColumns(marks).drop("chains").join(known.withColumns(marks).drop("chains"), list(marks), "left")


def _families(classes: DataFrame, links: DataFrame) -> DataFrame:
    """``key, component_id`` for all ``classes``: the smallest document id that ``links`` lead to."""
    families = classes.select("key", "id").join(link_components(links).withColumnRenamed("node", "key"), "key", "left")
    families = saved(families.select("key", "id", F.coalesce("component", "key").alias("family")), "fingerprint-families")
    return families.join(families.groupBy("family").agg(F.min("id").alias("component_id")), "family").select("key", "component_id")


def fingerprint_groups(docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, component_id`` for every row: the groups of ``linked_fingerprints`` without the number of links.

    Pairs inside a group need no comparison here, so large families of differing copies stay cheap.
    Odd rows are treated in the same way.
    """
    rows, classes = _distinct_fingerprints(docs, id_col, text_col)
    known = classes.join(_families(classes, _connected(classes, percent)), "key").select("chains", "component_id")
    return _with_known(rows, known).select("doc_id", F.coalesce("component_id", "doc_id").alias("component_id"))


def linked_fingerprints(docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_links, component_id`` for every row: its near copies in all of ``docs``.

    Two texts link when their fingerprints share at least ``percent`` hundredths of their union.
    ``n_links`` counts the texts linked to this one, equal ones too; ``component_id`` is the smallest id
    reachable by links. Texts without chains link with nothing. Rows that repeat an id stay separate; an
    empty table gives no rows; other columns are ignored.
    """
    rows, classes = _distinct_fingerprints(docs, id_col, text_col)
    links = saved(_alike(classes, percent), "fingerprint-links")
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    others = both.join(classes.select(F.col("key").alias("b"), "copies"), "b").groupBy(F.col("a").alias("key")).agg(F.sum("copies").alias("others"))
    known = classes.join(others, "key", "left").join(_families(classes, links), "key").select(
        "chains", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
    )
    return _with_known(rows, known).select(
        "doc_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "doc_id").alias("component_id")
    )
