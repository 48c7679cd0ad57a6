"""Groups of near-copies by min-max hashing, with every link confirmed on full shingle sets.

Each document is the set of its word shingles. A pseudo-random permutation of the hash space
gives two signature values, the smallest and the largest image of the set, so that n hash
evaluations yield 2n values. Two sets agree on a value with a probability equal to their
Jaccard similarity. Three permutations (six values) make a band; documents that agree on a
whole band share a bucket. A pair at a similarity of 0.8 misses all 40 bands with a
probability of 5e-6.

Pairs within a bucket are never listed. Documents with equal sets are one node. Then

1. every node of a bucket is compared with the bucket's smallest node;
2. the links found make components; where a bucket still holds several of them, the nodes
   outside its largest component are compared with all others of the bucket, in blocks of
   bounded size, by signature. Pairs whose signatures nearly reach the threshold are confirmed
   there, unless links of the block already connect them.

After the second step each pair that shares a bucket is either in one component or compared. A
block returns fewer links than it has nodes, however many pairs are alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybayes.llm.joins import few
from tallybayes.llm.words import hash_words, mix, seeds, shingles, small_batches, split_words
from tallybayes.operators.near_duplicates import connected_components
from tallybayes.sources.storage import materialize

BANDS = 40
PERMUTATIONS = 192
PER_BAND = 3
#: Signatures have a standard deviation of 0.02 at a similarity of 0.8: this is four of them.
SLACK = 0.08
#: Nodes of a bucket that one block compares with as many others.
BLOCK = 512


def _sets(batch: pa.RecordBatch, width: int) -> list[np.ndarray]:
    """The distinct shingles of each text of a batch, ascending."""
    words = split_words(batch["text"])
    runs, begin = shingles(hash_words(words), words.first, width)
    return [np.unique(runs[a:b]) for a, b in zip(begin[:-1], begin[1:])]


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """For each set, the smallest and largest image under each permutation, side by side."""
    out = np.zeros((len(sets), PERMUTATIONS, 2), np.uint32)
    full = [i for i, s in enumerate(sets) if len(s)]
    if full:
        begin = np.cumsum([0] + [len(sets[i]) for i in full[:-1]])
        keys = (np.concatenate([sets[i] for i in full]) >> np.uint64(32)).astype(np.uint32)
        for k, factor in enumerate((seeds(PERMUTATIONS, 5) >> np.uint64(32)).astype(np.uint32)):
            image = keys * (factor | np.uint32(1))
            out[full, k, 0] = np.minimum.reduceat(image, begin)
            out[full, k, 1] = np.maximum.reduceat(image, begin)
    return out


def sketches(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, n_shingles, set_a, set_b, bands, signature) of each row.

    set_a and set_b identify the set in 128 bits; signature keeps 16 bits of each value.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = _sets(batch, width)
            values = signatures(sets)
            in_bands = values[:, : BANDS * PER_BAND].reshape(len(sets), BANDS, 2 * PER_BAND)
            bands = mix((in_bands.astype(np.uint64) * seeds(2 * PER_BAND, 6)).sum(axis=2))
            short = values.astype(np.uint16)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([int(s.sum().view(np.int64)) for s in sets], pa.int64()),
                    pa.array([int(mix(s).sum().view(np.int64)) for s in sets], pa.int64()),
                    pa.array(list(bands.view(np.int64)), pa.list_(pa.int64())),
                    pa.array([row.tobytes() for row in short], pa.binary()),
                ],
                names=["doc_id", "n_shingles", "set_a", "set_b", "bands", "signature"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        sketch,
        "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, signature binary",
    )


def shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, shingles) with the distinct shingle hashes of each row."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = [s.view(np.int64) for s in _sets(batch, width)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sets, pa.list_(pa.int64()))], names=["doc_id", "shingles"]
            )

    return docs.select("doc_id", "text").mapInArrow(gather, "doc_id long, shingles array<long>")


def sets_of(ids: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """The `shingle_sets` of some documents, one row each; saved."""
    chosen = docs.join(few(ids.distinct(), "candidate-ids"), "doc_id", "left_semi")
    return materialize(shingle_sets(chosen, width).dropDuplicates(["doc_id"]), "candidate-sets")


def confirmed(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The (src, dst) pairs whose full sets reach the similarity; saved."""
    pairs = materialize(pairs, "candidate-pairs")
    sets = sets_of(pairs.select(F.col("src").alias("doc_id")).union(pairs.select("dst")), docs, width)
    both = pairs.join(
        sets.select(F.col("doc_id").alias("src"), F.col("shingles").alias("a")), "src"
    ).join(sets.select(F.col("doc_id").alias("dst"), F.col("shingles").alias("b")), "dst")
    shared = F.size(F.array_intersect("a", "b"))
    union = F.size("a") + F.size("b") - shared
    return materialize(both.where(100 * shared >= percent * union).select("src", "dst"), "links")


def _whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by block, cut between blocks, so that little more than one batch is held."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch])
        held = rows if held is None else pa.concat_tables([held, rows])
        block = held["block"].to_numpy()
        done = int(np.searchsorted(block, block[-1]))  # the last block may go on
        if done:
            yield held.slice(0, done)
            held = held.slice(done)
    if held is not None:
        yield held


def _links_in_blocks(table: pa.Table, percent: int) -> pa.RecordBatch:
    """Links between a probe and a resident of one block that join components of the block.

    Full sets are compared where signatures nearly reach the similarity, and each pair only in
    the first band that it shares.
    """
    block, role = table["block"].to_numpy(), table["probe"].to_numpy(zero_copy_only=False)
    doc, component = table["doc_id"].to_numpy(), table["component_id"].to_numpy()
    band, outside = table["band"].to_numpy(), table["outside"].to_numpy(zero_copy_only=False)
    signature = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint16)
    signature = signature.reshape(len(block), -1)
    sets = [s.values.to_numpy() for s in table["shingles"]]
    order = np.argsort(block, kind="stable")
    found: list[tuple[int, int]] = []
    for rows in np.split(order, np.flatnonzero(np.diff(block[order])) + 1):
        residents = rows[~role[rows]]
        joined = {c: c for c in component[rows].tolist()}

        def root(c: int) -> int:
            while joined[c] != c:
                joined[c] = c = joined[joined[c]]
            return c

        for p in rows[role[rows]]:
            # two nodes outside the largest component meet twice: once is enough
            open_ = (component[residents] != component[p]) & (
                ~outside[residents] | (doc[residents] > doc[p])
            )
            others = residents[open_]
            equal = signature[others] == signature[p]
            near = equal.mean(axis=1) >= percent / 100 - SLACK
            bands = equal[near, : 2 * PER_BAND * BANDS].reshape(-1, BANDS, 2 * PER_BAND)
            for o in others[near][bands.all(axis=2).argmax(axis=1) == band[p]]:
                here, there = root(int(component[p])), root(int(component[o]))
                if here == there:
                    continue
                shared = len(np.intersect1d(sets[p], sets[o], assume_unique=True))
                if 100 * shared >= percent * (len(sets[p]) + len(sets[o]) - shared):
                    joined[here] = there
                    found.append((doc[p], doc[o]))
    pairs = np.sort(np.array(found, np.int64).reshape(-1, 2), axis=1)
    return pa.RecordBatch.from_pydict({"src": pairs[:, 0], "dst": pairs[:, 1]})


def near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept): the group of near-copies of each document.

    Documents are linked when 100 * shared >= percent * union of their distinct shingles of
    `width` words (A-Z count as a-z). component_id is the smallest doc_id that links lead to;
    kept marks that document. A text of fewer words is one shingle. A null, empty or blank text
    has n_shingles 0 and is linked with nothing. Rows that repeat a doc_id are one document (of
    differing texts, one counts); rows without doc_id are left out. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL")
    every = materialize(sketches(docs, width).dropDuplicates(["doc_id"]), "sketches")
    nodes = materialize(
        every.where("n_shingles > 0")
        .groupBy("n_shingles", "set_a", "set_b")
        .agg(F.min("doc_id").alias("node")),
        "distinct-sets",
    )
    first = every.join(nodes.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
    rows = first.select("doc_id", F.posexplode("bands").alias("band", "bucket"))
    shared = rows.groupBy("band", "bucket").agg(
        F.min("doc_id").alias("smallest"), F.count(F.lit(1)).alias("members")
    )
    shared = materialize(shared.where("members > 1"), "buckets")
    members = materialize(rows.join(shared, ["band", "bucket"]), "bucket-members")

    stars = members.where("doc_id > smallest").select(
        F.col("smallest").alias("src"), F.col("doc_id").alias("dst")
    )
    links = confirmed(stars.distinct(), docs, width, percent)
    links = links.unionByName(_open_links(members, links, first, docs, width, percent))
    groups = connected_components(links).select(F.col("doc_id").alias("node"), "group_id")
    return (
        every.select("doc_id", "n_shingles", "set_a", "set_b")
        .join(nodes, ["n_shingles", "set_a", "set_b"], "left")
        .join(groups, "node", "left")
        .select("doc_id", "n_shingles", F.coalesce("group_id", "node", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def _open_links(
    members: DataFrame, links: DataFrame, first: DataFrame, docs: DataFrame, width: int, percent: int
) -> DataFrame:
    """Links that join the components of nodes that share a bucket; saved."""
    bucket = ["band", "bucket"]
    parts = members.join(connected_components(links), "doc_id", "left").select(
        *bucket, "doc_id", "members", F.coalesce("group_id", "doc_id").alias("component_id")
    )
    parts = materialize(parts, "bucket-components")
    sizes = parts.groupBy(*bucket, "component_id").agg(F.count(F.lit(1)).alias("n"))
    largest = sizes.groupBy(*bucket).agg(
        F.max(F.struct("n", "component_id")).alias("top"), F.count(F.lit(1)).alias("components"),
        F.sum("n").alias("total"),
    )
    largest = materialize(
        largest.where("components > 1").select(
            *bucket,
            F.col("top.component_id").alias("top"),
            F.ceil(F.col("total") / BLOCK).alias("blocks"),
            F.ceil((F.col("total") - F.col("top.n")) / BLOCK).alias("probe_blocks"),
        ),
        "open-buckets",
    )
    open_ = parts.join(largest, bucket).withColumn("outside", F.col("component_id") != F.col("top"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    own_probe = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("probe_blocks"))
    upto = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    as_resident = open_.select("*", own.alias("i"), upto("probe_blocks").alias("j"), F.lit(False).alias("probe"))
    as_probe = open_.where("outside").select("*", upto("blocks").alias("i"), own_probe.alias("j"), F.lit(True).alias("probe"))
    placed = as_resident.unionByName(as_probe).select(
        "band", "doc_id", "component_id", "outside", "probe", F.xxhash64(*bucket, "i", "j").alias("block")
    )
    placed = materialize(placed, "blocks")
    sets = sets_of(placed.select("doc_id"), docs, width)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_blocks(batches):
            yield _links_in_blocks(table, percent)

    found = (
        placed.join(first.select("doc_id", "signature").join(sets, "doc_id"), "doc_id")
        .repartition("block")
        .sortWithinPartitions("block")
        .mapInArrow(find, "src long, dst long")
    )
    return materialize(found, "open-links")
