"""A Merkle manifest of a document table: one root digest, and a proof for every row.

The rows of a language, ordered by doc_id, are the leaves of a tree whose
nodes digest up to FANOUT consecutive nodes each; the languages' top digests
form one more tree.  A node is labelled with the interval of leaf ranks that it
covers.  Intervals nest, so the ancestor of a node on a level is the one whose
interval begins at the node's own beginning rounded down to that level's width:
an equality join, whatever the size of the tree.  The siblings of a node are
what its parent's interval holds besides its own.

Ranks come from a range partitioning and a small table of partition sizes, so
no language passes through a single task.  Only digests are shuffled, no texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pastcast.session import save_table

FANOUT = 8
RECORDED = ["doc_id", "source", "lang", "n_chars", "text"]


def digest(*parts: Column | str) -> Column:
    """Lower-case hexadecimal SHA-256 of the concatenated parts."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(columns: list[str]) -> Column:
    """Digest of a row's values, each as its length in bytes, a colon and itself; null is a hyphen."""

    def framed(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-"))

    return digest(*map(framed, columns))


def _ranked(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Add ``rank``, the place of a row in its ``tree``, and ``n``, the rows of that tree."""
    placed = leaves.withColumn("part", F.spark_partition_id())  # spreads rows that are copies in every column
    keys = ["tree", *order, "part"]
    placed = placed.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("place", F.monotonically_increasing_id())
    placed = save_table(placed.withColumn("part", F.shiftright("place", 33)), "leaves-in-order")
    sizes = placed.groupBy("tree", "part").agg(F.count("*").alias("rows"), F.min("place").alias("first"))
    tree, earlier = Window.partitionBy("tree"), Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("tree", "part", "first", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start"), F.sum("rows").over(tree).alias("n"))
    rank = F.col("place") - F.col("first") + F.col("start")
    return placed.join(save_table(starts, "partition-starts"), ["tree", "part"]).withColumn("rank", rank).drop("part", "place", "first", "start")


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The nodes of every level above the leaves: tree, n, lo, hi, digest and the nodes ``inside``."""
    most = leaves.agg(F.max("n")).first()[0] or 0
    nodes = leaves.select("tree", "n", F.col("rank").alias("lo"), F.col("rank").alias("hi"), "digest")
    levels, width = [], 1
    while width < most:
        width *= FANOUT
        inside = F.sort_array(F.collect_list(F.struct("lo", "hi", "digest"))).alias("inside")
        parents = nodes.where("hi - lo + 1 < n").groupBy("tree", "n", (F.col("lo") - F.col("lo") % width).alias("start")).agg(inside)
        nodes = save_table(
            parents.select("tree", "n", F.col("start").alias("lo"), F.element_at("inside.hi", -1).alias("hi"), digest(F.array_join("inside.digest", "")).alias("digest"), "inside"),
            "tree-level",
        )
        levels.append(nodes)
    return levels


def _tops(leaves: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """(tree, digest) of the nodes that cover a whole tree."""
    tops = leaves.where("n = 1").select("tree", "digest")
    for nodes in levels:
        tops = tops.union(nodes.where("hi - lo + 1 = n").select("tree", "digest"))
    return tops


def _with_step(lo: str, hi: str) -> Column:
    """``way`` with one more step in front: the siblings before and after the interval."""
    before = F.filter("inside", lambda node: node["hi"] < F.col(lo))["digest"]
    after = F.filter("inside", lambda node: node["lo"] > F.col(hi))["digest"]
    step = F.struct(F.array_join(before, "").alias("before"), F.array_join(after, "").alias("after"))
    return F.concat(F.array(step), "way").alias("way")


def _with_ways(leaves: DataFrame, levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Add ``way``: the siblings met from a leaf up to the top of its tree, and on from there as ``tops`` says."""
    below = None
    for nodes in reversed(levels):
        ways = nodes.where("hi - lo + 1 = n").join(tops, "tree").select("tree", "lo", "way")
        if below is not None:
            child = below.select("tree", "inside", "way", F.explode("inside").alias("node")).select("tree", "inside", "way", "node.lo", "node.hi")
            ways = ways.union(child.select("tree", "lo", _with_step("lo", "hi")))
        below = nodes.join(ways, ["tree", "lo"]).select("tree", "lo", "inside", "way")
    found = leaves.where("n = 1").join(tops, "tree").select(*leaves.columns, "way")
    if below is not None:
        held = leaves.where("n > 1").withColumn("lo", F.col("rank") - F.col("rank") % FANOUT).join(below, ["tree", "lo"])
        found = found.union(held.select(*leaves.columns, _with_step("rank", "rank")))
    return found


def folded_root(leaf: str, way: str = "way") -> Column:
    """The root that a leaf digest leads to with the siblings on its way."""
    return F.aggregate(way, F.col(leaf), lambda node, step: digest(step["before"], node, step["after"]))


def with_proofs(rows: DataFrame) -> DataFrame:
    """The manifest of rows (doc_id, lang, leaf): adds subroot, root and ``way``.

    ``way`` is the proof of a row, an array of (before, after): the joined
    digests of its siblings on each level up to the root.  Other columns are
    carried along, but must not be named tree, digest, rank or n.
    """
    # Null comes before all languages, also before an empty name.
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))
    leaves = save_table(rows.withColumns({"tree": tree, "digest": F.col("leaf")}), "leaf-digests")
    leaves = _ranked(leaves, ["doc_id", "leaf"])
    levels = _levels(leaves)

    subroots = save_table(_tops(leaves, levels).select(F.lit("").alias("tree"), F.col("tree").alias("of"), "digest"), "subroots")
    subroots = _ranked(subroots, ["of"])
    upper = _levels(subroots)
    end = F.array().cast("array<struct<before: string, after: string>>").alias("way")
    roots = save_table(_tops(subroots, upper).select("tree", F.col("digest").alias("root"), end), "root")
    ways = _with_ways(subroots, upper, roots.select("tree", "way")).join(roots.select("tree", "root"), "tree")
    tops = save_table(ways.select(F.col("of").alias("tree"), F.col("digest").alias("subroot"), "root", "way"), "subroot-ways")

    proven = _with_ways(leaves, levels, tops.select("tree", "way"))
    return proven.join(tops.drop("way"), "tree").select(*rows.columns, "subroot", "root", "way")


def check_documents(docs: DataFrame, found_text: str) -> DataFrame:
    """Check texts found later against the manifest of the documents as recorded.

    ``docs`` holds the recorded columns (doc_id, source, lang, n_chars, text)
    and, as ``found_text``, each text as it is now.  Returns per row doc_id,
    leaf, subroot, root, proof_sha256 (of all siblings from the leaf up),
    folded_root (from the text found) and verified.  Any value may be null.
    Rows that repeat a doc_id are ordered by their digests; equal rows are
    leaves of their own.  Other columns are ignored.
    """
    found = [found_text if c == "text" else c for c in RECORDED]
    rows = docs.select("doc_id", "lang", row_digest(RECORDED).alias("leaf"), row_digest(found).alias("found"))
    siblings = F.transform("way", lambda step: F.concat(step["before"], step["after"]))
    proven = with_proofs(rows).select(
        "doc_id", "leaf", "subroot", "root", digest(F.array_join(siblings, "")).alias("proof_sha256"), folded_root("found").alias("folded_root")
    )
    return proven.withColumn("verified", F.col("folded_root") == F.col("root"))
