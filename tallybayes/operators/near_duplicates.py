"""Near-duplicate stories by MinHash signatures and locality-sensitive hashing.

Each story becomes the set of its word shingles (``shingle`` consecutive lower-cased terms).
Stories whose MinHash signatures of ``bands * rows`` hashes agree on every position of at least
one band land in the same bucket. Buckets only propose pairs: a pair is linked when the exact
Jaccard similarity of the two sets is at least ``threshold``.

Stories with the same set are linked to the smallest of them, and only that one is compared with
others. Every member of a bucket is compared with the bucket's smallest story first, which joins
most of a group. Then all pairs of a bucket that are still in different groups are compared, so no
near copy that shares a bucket is missed. Groups are the connected components of the links, found
by repeated min-label propagation with pointer jumping; each round is checkpointed to the shared
folder so lineage stays short and a lost executor never replays earlier rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybayes.functions import text
from tallybayes.sources.storage import cut_lineage


def shingles(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, shingles): distinct word shingles; a story shorter than ``shingle`` terms is
    one shingle of all its terms. Stories without terms are left out."""
    terms = docs.select("doc_id", F.transform(text.terms("text"), F.lower).alias("t")).where(
        F.size("t") > 0
    )
    n = F.size("t")
    grams = F.transform(
        F.sequence(F.lit(0), F.greatest(n - F.lit(shingle), F.lit(0))),
        lambda i: F.array_join(F.slice("t", i + 1, shingle), " "),
    )
    return terms.select("doc_id", F.array_distinct(grams).alias("shingles"))


def signatures(shingled: DataFrame, n_hashes: int, seed: int = 7) -> DataFrame:
    """(doc_id, sig): ``n_hashes`` MinHash values, one per seeded 64-bit xxHash."""

    def min_hash(k: int) -> F.Column:
        return F.array_min(F.transform("shingles", lambda s: F.xxhash64(F.lit(k), s)))

    sig = F.array(*[min_hash(seed + i) for i in range(n_hashes)])
    return shingled.select("doc_id", sig.alias("sig"))


def _buckets(sigs: DataFrame, bands: int, rows: int) -> DataFrame:
    """(doc_id, band, bucket): the buckets of each story."""
    hashes = F.array(*[F.xxhash64(F.slice("sig", b * rows + 1, rows)) for b in range(bands)])
    return sigs.select("doc_id", F.posexplode(hashes).alias("band", "bucket"))


def _root_pairs(buckets: DataFrame) -> DataFrame:
    """(src, dst): each story with the smallest story of every bucket it shares."""
    roots = buckets.groupBy("band", "bucket").agg(F.min("doc_id").alias("dst"))
    pairs = buckets.join(roots, ["band", "bucket"]).where(F.col("doc_id") != F.col("dst"))
    return pairs.select(F.col("doc_id").alias("src"), "dst").distinct()


def _pairs_between_groups(buckets: DataFrame, groups: DataFrame) -> DataFrame:
    """(src, dst): the pairs of each bucket whose stories are in different groups.

    Groups are paired before their members, so pairs inside a group are never formed.
    """
    place = ["band", "bucket"]
    members = buckets.join(groups, "doc_id", "left").withColumn("group_id", F.coalesce("group_id", "doc_id"))
    members = cut_lineage(members)
    present = members.select(*place, "group_id").distinct()
    apart = present.withColumnRenamed("group_id", "_a").join(present.withColumnRenamed("group_id", "_b"), place)
    apart = apart.where(F.col("_a") < F.col("_b"))
    side = lambda group, name: members.select(*place, F.col("group_id").alias(group), F.col("doc_id").alias(name))
    pairs = apart.join(side("_a", "dst"), [*place, "_a"]).join(side("_b", "src"), [*place, "_b"])
    return pairs.select("src", "dst").distinct()


def _similar(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose shingle sets have a Jaccard similarity of at least ``threshold``."""
    side = lambda name, items: sets.select(F.col("doc_id").alias(name), F.col("shingles").alias(items))
    both = pairs.join(side("src", "_a"), "src").join(side("dst", "_b"), "dst")
    common = F.size(F.array_intersect("_a", "_b"))
    return both.where(common / (F.size("_a") + F.size("_b") - common) >= F.lit(threshold)).select("src", "dst")


def similar_links(sigs: DataFrame, sets: DataFrame, bands: int, rows: int, threshold: float) -> DataFrame:
    """(src, dst): links that join all near copies which share a bucket."""
    buckets = cut_lineage(_buckets(sigs, bands, rows))
    first = cut_lineage(_similar(_root_pairs(buckets), sets, threshold))
    rest = _pairs_between_groups(buckets, connected_components(first))
    return first.unionByName(_similar(rest, sets, threshold))


def connected_components(edges: DataFrame) -> DataFrame:
    """(doc_id, group_id): group_id = smallest doc_id of the component, for linked stories.

    Every round sends each story the smaller label of its neighbours and then replaces every
    label by the label of the story it names (pointer jumping). It stops when a round changes
    no label; the number of rounds grows with the logarithm of the component diameter.
    """
    both = edges.select("src", "dst").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    )
    both = cut_lineage(both.distinct())
    labels = cut_lineage(
        both.groupBy(F.col("src").alias("doc_id")).agg(
            F.least(F.min("dst"), F.first("src")).alias("group_id")
        )
    )
    while True:
        proposed = (
            both.join(labels.select(F.col("doc_id").alias("dst"), F.col("group_id").alias("_g")), "dst")
            .groupBy(F.col("src").alias("doc_id"))
            .agg(F.min("_g").alias("_g"))
        )
        merged = labels.join(proposed, "doc_id", "left").select(
            "doc_id", F.least("group_id", F.coalesce("_g", "group_id")).alias("group_id")
        )
        jumped = merged.join(
            merged.select(F.col("doc_id").alias("group_id"), F.col("group_id").alias("_root")),
            "group_id",
            "left",
        ).select("doc_id", F.coalesce("_root", "group_id").alias("group_id"))
        jumped = cut_lineage(jumped)
        changed = jumped.join(labels.withColumnRenamed("group_id", "_old"), "doc_id").where(
            F.col("group_id") != F.col("_old")
        ).limit(1).count()
        labels = jumped
        if changed == 0:
            return labels


def near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    bands: int = 16,
    rows: int = 4,
    shingle: int = 3,
) -> DataFrame:
    """(group_id, doc_id, n_docs): every story in a group of two or more near copies.

    group_id is the smallest doc_id of the group and n_docs the group's size.
    """
    shingled = shingles(docs, shingle)
    hashed = F.array_sort(F.transform("shingles", lambda s: F.xxhash64(s))).alias("shingles")
    sets = cut_lineage(shingled.select("doc_id", hashed))
    same = cut_lineage(sets.groupBy("shingles").agg(F.min("doc_id").alias("dst"), F.collect_list("doc_id").alias("src")))
    copies = same.select(F.explode("src").alias("src"), "dst").where("src != dst")
    distinct = same.select(F.col("dst").alias("doc_id"), "shingles")
    sigs = cut_lineage(signatures(distinct, bands * rows))
    links = similar_links(sigs, distinct, bands, rows, threshold)
    groups = connected_components(copies.unionByName(links))
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("n_docs"))
    return groups.join(sizes, "group_id").select("group_id", "doc_id", "n_docs")
