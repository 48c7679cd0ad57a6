"""A Merkle manifest of a dataset: one tree per part, and one over the parts' roots.

Every node is labelled with the interval [lo, hi) of the leaf ranks that it covers. Labels of
one level never overlap, and a parent's label contains those of its children, so a node finds
its parent by the level's bucket of its own rank, without pointers. A parent's interval without
the node's own leaves the siblings left and right of it, and these prove a leaf: folded with it
level by level, they must give the published root.

Levels are saved tables, each an eighth of the one below. Paths grow from the root down: a node
inherits its parent's, so each level is joined only with the next one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybayes.llm.joins import few
from tallybayes.operators.numbering import number_rows
from tallybayes.sources.storage import materialize

#: Neighbouring nodes under one parent.
FANOUT = 8
NODE = ["tree", "size", "lo", "hi", "digest"]


def digest(text: Column) -> Column:
    """The lowercase hex SHA-256 of a text in UTF-8."""
    return F.sha2(text.cast("binary"), 256)


def row_digest(values: Sequence[Column]) -> Column:
    """The digest of a row: `-` for a null, else the value as text behind its length in bytes."""
    texts = [v.cast("string") for v in values]
    framed = [F.concat(F.octet_length(t).cast("string"), F.lit(":"), t) for t in texts]
    return digest(F.concat(*[F.coalesce(f, F.lit("-")) for f in framed]))


def _joined(nodes: Column) -> Column:
    return F.array_join(F.transform(nodes, lambda n: n["digest"]), "")


def _levels(leaves: DataFrame, name: str) -> list[DataFrame]:
    """The leaves, then each level of parents with the run of nodes below each, up to the roots."""
    levels, width = [leaves], FANOUT
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while width < largest * FANOUT:
        below = levels[-1].where("hi - lo < size")  # a tree that has one node left is complete
        run = F.array_sort(F.collect_list(F.struct("lo", "hi", "digest")))
        parents = below.groupBy("tree", "size", F.floor(F.col("lo") / width).alias("bucket")).agg(
            F.min("lo").alias("lo"), F.max("hi").alias("hi"), run.alias("run")
        )
        parents = parents.select("tree", "size", "lo", "hi", digest(_joined(F.col("run"))).alias("digest"), "run")
        levels.append(materialize(parents, f"{name}-{len(levels)}"))
        width *= FANOUT
    return levels


def _roots(levels: list[DataFrame]) -> DataFrame:
    """(tree, size, digest) of the node that covers its whole tree."""
    roots = [level.where("hi - lo = size").select("tree", "size", "digest") for level in levels]
    whole = roots[0]
    for root in roots[1:]:
        whole = whole.unionByName(root)
    return whole


def _with_paths(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with the path to the end of `tops` (tree, size, subroot, root, path)."""
    inherited = ["subroot", "root", "path"]
    parents = None
    for k in range(len(levels) - 1, -1, -1):
        width = FANOUT ** (k + 1)
        # roots of this level have no parent here: their path goes on above the tree
        ended = tops.where(F.col("size").between(FANOUT ** (k - 1) + 1 if k else 1, FANOUT**k))
        above = ended.select("tree", F.lit(0).cast("long").alias("bucket"), *inherited)
        if parents is None:
            above = above.withColumn("run", F.lit(None).cast("array<struct<lo:bigint,hi:bigint,digest:string>>"))
        else:
            bucket = F.floor(F.col("lo") / width).alias("bucket")
            above = parents.select("tree", bucket, *inherited, "run").unionByName(above, allowMissingColumns=True)
        nodes = levels[k].withColumn("bucket", F.floor(F.col("lo") / width))
        if k:
            nodes = nodes.withColumnRenamed("run", "children")
        joined = nodes.join(above, ["tree", "bucket"])
        lo, hi = F.col("lo"), F.col("hi")
        siblings = F.struct(
            _joined(F.filter("run", lambda n: n["hi"] <= lo)).alias("left"),
            _joined(F.filter("run", lambda n: n["lo"] >= hi)).alias("right"),
        )
        path = F.when(F.col("run").isNull(), F.col("path")).otherwise(F.concat(F.array(siblings), "path"))
        joined = joined.withColumn("path", path).drop("run", "bucket")
        parents = joined.withColumnRenamed("children", "run") if k else joined
    return parents


def manifest(leaves: DataFrame) -> DataFrame:
    """Add subroot, root and path to `leaves` (part, key, leaf, claim).

    `leaf` is the digest of a row and `claim` that of the copy to be verified. Every row is a
    leaf of its part's tree, in ascending order of key (rows that share one: of leaf; without
    key first). Rows without part make up a part of their own, the first. `path` lists the
    siblings of the leaf and its ancestors, `left` and `right` of them, up to the root. An empty
    table has an empty manifest. Other columns are ignored.
    """
    leaves = materialize(leaves.select("part", "key", "leaf", "claim"), "leaves")
    ranked = number_rows(leaves, ["part", "key", "leaf", "claim"], "place")
    sizes = ranked.groupBy("part").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("size"))
    parts = number_rows(sizes, ["part"], "tree").withColumnRenamed("part", "its_part")
    placed = ranked.join(few(parts, "parts"), F.col("part").eqNullSafe(F.col("its_part")))
    lo = F.col("place") - F.col("first")
    nodes = placed.select(
        "tree", "size", lo.alias("lo"), (lo + 1).alias("hi"), F.col("leaf").alias("digest"), "key", "claim"
    )
    levels = _levels(materialize(nodes, "ranked-leaves"), "nodes")

    subroots = materialize(_roots(levels), "subroots")
    place = F.col("tree") - 1
    of_parts = _levels(
        subroots.select(
            F.lit(0).cast("long").alias("tree"), F.lit(subroots.count()).cast("long").alias("size"),
            place.alias("lo"), (place + 1).alias("hi"), "digest", F.col("tree").alias("part_tree"),
            F.col("size").alias("part_size"),
        ),
        "part-nodes",
    )
    no_path = F.array().cast("array<struct<left:string,right:string>>")
    top = _roots(of_parts).select("tree", "size", F.lit("").alias("subroot"), F.col("digest").alias("root"), no_path.alias("path"))
    tops = _with_paths(of_parts, top).select(
        F.col("part_tree").alias("tree"), F.col("part_size").alias("size"), F.col("digest").alias("subroot"), "root", "path"
    )
    return _with_paths(levels, materialize(tops, "part-paths")).select(
        "key", F.col("digest").alias("leaf"), "claim", "subroot", "root", "path"
    )


def proof(path: Column) -> Column:
    """All siblings of a path, from the leaf up and from left to right, as one text."""
    return F.array_join(F.transform(path, lambda p: F.concat(p["left"], p["right"])), "")


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its siblings give."""
    return F.aggregate(path, leaf, lambda node, p: digest(F.concat(p["left"], node, p["right"])))
