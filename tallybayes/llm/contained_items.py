"""Short test items inside long documents, by MinHash containment search over size partitions.

A document that holds a share t of an item's shingles holds the item's minimum under a random
permutation with probability t, however long the document is. The search therefore looks up
the items' minima in the documents' shingles instead of comparing two signatures, which long
documents would drown. Items are partitioned by size: small ones are their own signature and
are found without error; larger ones are represented by the minima of PERMUTATIONS hashes, of
which a document must hold WANTED. At a containment of 0.8 that fails once in ten million
pairs. A document is only asked for items that fit into it. Candidates are verified on the
exact shingle sets. Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybayes.llm.joins import few
from tallybayes.sources.storage import materialize

PERMUTATIONS = 32
WANTED = 12


def shingles(text: str, width: int) -> Column:
    """Hashes of the distinct runs of `width` words: letters, marks and digits, lower case.

    A shorter text has its whole sequence as its only run; one without words has none.
    """
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+"), "")
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def runs(h: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(h) - (width - 1), F.lit(1)))
        every = F.transform(starts, lambda i: F.xxhash64(F.slice(h, i, width)))
        return F.when(F.size(h) > 0, F.array_distinct(every)).otherwise(F.array().cast("array<bigint>"))

    # as a lambda's argument the hashes are worked out once, not again for each run
    return F.coalesce(F.transform(F.array(hashes), runs)[0], F.array().cast("array<bigint>"))


def signatures(items: DataFrame) -> DataFrame:
    """(shingle, item, size, weight, wanted) from (item, shingles)."""
    size = F.size("shingles")
    whole = items.where(size <= PERMUTATIONS).select(
        F.explode("shingles").alias("shingle"), "item", size.alias("size"), F.lit(1).alias("weight")
    )
    ranked = items.where(size > PERMUTATIONS).select(
        "item", size.alias("size"), F.explode("shingles").alias("shingle")
    )
    minima = ranked.groupBy("item", "size").agg(
        F.array(
            *[F.min_by("shingle", F.xxhash64("shingle", F.lit(k))) for k in range(PERMUTATIONS)]
        ).alias("minima")
    )
    minima = minima.select("item", "size", F.explode("minima").alias("shingle"))
    return whole.unionByName(
        minima.groupBy("shingle", "item", "size").agg(F.count(F.lit(1)).cast("int").alias("weight"))
    )


def contained_items(docs: DataFrame, items: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, item_id, n_shingles, n_shared): items of which a document holds at least
    `percent` of the distinct shingles, n_shared of n_shingles.

    `docs` has doc_id and text, `items` has item_id and text; other columns are ignored. Null
    and blank texts hold nothing and are found nowhere. An item of fewer than `width` words is
    found in documents that consist of just these words. Repeated rows count once. Rows of
    `docs` without doc_id are left out; an item without item_id is reported with a null.
    """
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    items = items.select("item_id", "text").distinct()
    items = items.select("item_id", F.xxhash64("item_id", "text").alias("item"), shingles("text", width).alias("shingles"))
    items = materialize(items.where(F.size("shingles") > 0), "items")
    signature = few(signatures(items), "signatures")

    held = docs.select("doc_id", shingles("text", width).alias("s")).select(
        "doc_id", F.size("s").alias("held"), F.explode("s").alias("shingle")
    )
    hits = held.join(signature, "shingle").where(100 * F.col("held") >= percent * F.col("size"))
    wanted = F.when(F.col("size") <= PERMUTATIONS, F.col("size") * percent / 100).otherwise(WANTED)
    pairs = hits.groupBy("doc_id", "item", "size").agg(F.sum("weight").alias("weight"))
    pairs = materialize(pairs.where(F.col("weight") >= wanted).select("doc_id", "item"), "candidates")

    texts = docs.join(few(pairs.select("doc_id").distinct(), "candidate-ids"), "doc_id", "left_semi")
    texts = materialize(texts.select("doc_id", shingles("text", width).alias("s")), "candidate-texts")
    shared = F.size(F.array_intersect("s", "shingles"))
    checked = pairs.join(texts, "doc_id").join(items, "item").select(
        "doc_id", "item_id", F.size("shingles").cast("long").alias("n_shingles"), shared.cast("long").alias("n_shared")
    )
    return (
        checked.where(100 * F.col("n_shared") >= percent * F.col("n_shingles"))
        .groupBy("doc_id", "item_id")
        .agg(F.max_by(F.struct("n_shingles", "n_shared"), F.col("n_shared")).alias("best"))
        .select("doc_id", "item_id", "best.*")
    )
