"""Passages that several documents share, word for word or nearly so, by collinear chaining.

Seeds are runs of eight words, of which the one with the smallest hash in each window of twelve
is kept (minimisers), so that two documents pick the same seeds in a passage they share. Long seeds,
chosen alike, are runs that fill a shortest passage but for a window: only documents that share
nearly a whole passage have them in common, whoever else quotes a part of it. A seed links each
document to the smallest one that has it, and that one to the largest. Only places that share too few
words with those are compared with all documents that have their seeds.

Between two documents, seeds that keep their order are chained: a Fenwick tree over the places in
the other document finds the best chain to continue, less a cost for the gap. The words around each
close part of a chain are then aligned, which joins the parts and shows where the passage really
begins and ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybayes.llm.joins import few
from tallybayes.llm.words import hash_words, mix, shingles, small_batches, split_words
from tallybayes.llm.words import seeds as factors
from tallybayes.sources.storage import materialize

SEED_WORDS, WINDOW = 8, 12
#: A changed word leaves less than this between the beginnings of two seeds.
REACH = 2 * WINDOW + SEED_WORDS
#: A gap costs this much a word; a seed earns its length.
GAP_COST = 0.25
#: Words aligned beyond each end of a chain's parts.
MARGIN = 50
#: A seed with more places than this, as of a line that very many documents have, only tells what
#: else they share together with another seed.
COMMON = 100

CHAIN = "doc_id long, start long, end long, match_doc_id long, match_start long, match_end long, n_seeds long"
NAMES = [c.split()[0] for c in CHAIN.split(", ")]


def _sliding(values: np.ndarray, size: int, best: np.ufunc) -> np.ndarray:
    """`best` of each `size` values in a row."""
    out, span = values, 1
    while span < size:
        step = min(span, size - span)
        out = best(out[: len(out) - step], out[step:])
        span += step
    return out


def minimisers(hashes: np.ndarray) -> np.ndarray:
    """Places of the values that are the smallest of some window."""
    if len(hashes) < WINDOW:
        return np.flatnonzero(hashes == hashes.min()) if len(hashes) else np.zeros(0, np.int64)
    lows = _sliding(hashes, WINDOW, np.minimum)
    edge = np.zeros(WINDOW - 1, np.uint64)
    return np.flatnonzero(_sliding(np.concatenate([edge, lows, edge]), WINDOW, np.maximum) == hashes)


def _long(least: int) -> int:
    """Words of a long seed: each run of `least` words has a whole window of such runs."""
    return max(SEED_WORDS, least - WINDOW + 1)


def _long_runs(runs: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of `width` words, from those of all runs of SEED_WORDS."""
    steps = [*range(0, width - SEED_WORDS, SEED_WORDS), width - SEED_WORDS]
    count = len(runs) - steps[-1]
    return mix(sum(runs[k : k + count] * f for k, f in zip(steps, factors(len(steps), 4) | np.uint64(1))))


def seeds(docs: DataFrame, least: int) -> DataFrame:
    """(seed, doc_id, at, words): the seeds of each document, their first words and lengths.

    Where a seed comes again at once, as in one word repeated, one place in WINDOW words counts.
    """
    widths = sorted({SEED_WORDS, _long(least)})

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words = split_words(batch["text"])
            runs, begin = shingles(hash_words(words), words.first, SEED_WORDS)
            found = []
            for k, size in enumerate(np.diff(words.first)):
                for width in widths:
                    if size < width:
                        continue
                    own = runs[begin[k] : begin[k + 1]]
                    own = own if width == SEED_WORDS else _long_runs(own, width)
                    at = minimisers(own)
                    at = at[np.argsort(own[at], kind="stable")]
                    again = (np.diff(own[at]) == 0) & (np.diff(at // WINDOW) == 0)
                    at = at[np.concatenate([[True], ~again])]
                    found.append((own[at].view(np.int64), np.full(len(at), k), at, np.full(len(at), width, np.int32)))
            if found:
                seed, doc, at, width = map(np.concatenate, zip(*found))
                columns = [pa.array(seed), batch["doc_id"].take(pa.array(doc)), pa.array(at), pa.array(width)]
                yield pa.RecordBatch.from_arrays(columns, names=["seed", "doc_id", "at", "words"])

    return docs.mapInArrow(pick, "seed long, doc_id long, at long, words int")


def chain(x: np.ndarray, y: np.ndarray, length: np.ndarray) -> list[np.ndarray]:
    """The best chains of matches, each match in one at most; x ascends.

    A match at (x, y) covers `length` words in both documents. A chain scores its matches' lengths
    less the gaps between them, and ascends in x and y.
    """
    order = np.unique(y, return_inverse=True)[1] + 1
    tree: list[tuple[float, int]] = [(-np.inf, -1)] * (int(order.max()) + 1)
    best, before = length.astype(float), np.full(len(x), -1)
    # A gap costs the words that both documents skip, a sum over both ends of the gap, so what
    # the tree holds does not depend on the match that asks.
    ends = GAP_COST / 2 * (x + y + 2 * length)
    at, waiting = np.argsort(x + length, kind="stable"), 0
    for i in range(len(x)):
        while waiting < len(at) and x[at[waiting]] + length[at[waiting]] <= x[i]:
            j = at[waiting]
            entry, k = (best[j] + ends[j], int(j)), int(order[j])
            while k < len(tree):
                tree[k] = max(tree[k], entry)
                k += k & -k
            waiting += 1
        top, k = (-np.inf, -1), int(order[i]) - 1
        while k:
            top = max(top, tree[k])
            k -= k & -k
        gain = top[0] - GAP_COST / 2 * (x[i] + y[i])
        if gain > 0 and y[top[1]] + length[top[1]] <= y[i]:
            best[i] += gain
            before[i] = top[1]
    used, chains = np.zeros(len(x), bool), []
    for end in np.argsort(-best, kind="stable"):
        path = []
        while end >= 0 and not used[end]:
            used[end] = True
            path.append(end)
            end = before[end]
        if path:
            chains.append(np.array(path[::-1]))
    return chains


def _groups(*columns: np.ndarray) -> np.ndarray:
    """Where a new combination of values begins in sorted columns."""
    return np.flatnonzero(np.concatenate([[True], np.any([np.diff(c) != 0 for c in columns], axis=0)]))


def _chains_of(doc: np.ndarray, other: np.ndarray, x: np.ndarray, y: np.ndarray, words: np.ndarray, least: int) -> list[tuple]:
    """Chains, cut at gaps, of the seeds of whole documents."""
    # A seed counts only where shared seeds, with whatever documents, stand close together for long enough.
    order = np.lexsort((x, doc))
    first = _groups(doc[order], np.cumsum(np.diff(x[order], prepend=x[order[:1]]) > REACH))
    span = np.maximum.reduceat((x + words)[order], first) - x[order[first]] + 2 * WINDOW
    order = order[np.repeat(span >= least, np.diff(first, append=len(x)))]
    if not len(order):
        return []

    # Seeds on one diagonal with hardly a gap are one match: far fewer of them are left to chain.
    doc, other, x, y, words = (c[order] for c in (doc, other, x, y, words))
    order = np.lexsort((x, x - y, other, doc))
    doc, other, x, y, words = (c[order] for c in (doc, other, x, y, words))
    step = np.diff(x, prepend=x[:1])
    first = _groups(doc, other, x - y, np.cumsum(step > WINDOW + SEED_WORDS))
    step[first] = 1
    length = np.maximum.reduceat(x + words, first) - x[first]
    count = np.add.reduceat((step > 0).astype(np.int64), first)
    order = np.lexsort((x[first], other[first], doc[first]))
    length, count = length[order], count[order]
    doc, other, x, y = (c[first[order]] for c in (doc, other, x, y))

    out, group = [], _groups(doc, other)
    for a, b in zip(group, np.append(group[1:], len(x))):
        for path in chain(x[a:b], y[a:b], length[a:b]) if b - a > 1 else [np.zeros(1, int)]:
            path = path + a
            gap = np.maximum(np.diff(x[path]), np.diff(y[path])) - length[path][:-1]
            for part in np.split(path, np.flatnonzero(gap > WINDOW) + 1):
                i, j = part[0], part[-1]
                out.append((doc[i], x[i], x[j] + length[j], other[i], y[i], y[j] + length[j], count[part].sum()))
    return out


def chains(matches: DataFrame, least: int) -> DataFrame:
    """Chains of (doc_id, at, words, match_doc_id, match_at) rows; documents are never split."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "match_doc_id", "at", "match_at", "words"]
        held = [np.zeros(0, np.int64)] * 5

        def rows(part: list[np.ndarray]) -> pa.RecordBatch:
            found = _chains_of(*part, least) if len(part[0]) else []
            columns = np.array(found, np.int64).reshape(-1, len(NAMES)).T
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=NAMES)

        for batch in batches:
            held = [np.concatenate([h, batch[c].to_numpy()]) for h, c in zip(held, names)]
            if len(held[0]):
                done = int(np.searchsorted(held[0], held[0][-1]))  # the last document may go on
                yield rows([h[:done] for h in held])
                held = [h[done:] for h in held]
        yield rows(held)

    return matches.repartition("doc_id").sortWithinPartitions("doc_id").mapInArrow(find, CHAIN)


def _edges(docs: DataFrame, places: DataFrame) -> DataFrame:
    """(doc_id, start, end, before, behind): hashes of the MARGIN words on both sides of each place,
    nearest first, and -1 beyond the text. Each text is read once for all its places."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words = split_words(batch["text"])
            hashes = (hash_words(words) >> np.uint64(33)).astype(np.int32)
            if not len(hashes):
                continue
            row = np.repeat(np.arange(batch.num_rows), pc.list_value_length(batch["places"]).to_numpy())
            place = pc.list_flatten(batch["places"])
            start, end = (pc.struct_field(place, c) for c in ("start", "end"))
            low, high, steps = words.first[row, None], words.first[row + 1, None], np.arange(MARGIN)
            around = []
            for at in (low + start.to_numpy()[:, None] - 1 - steps, low + end.to_numpy()[:, None] + steps):
                near = np.where((at >= low) & (at < high), hashes[np.clip(at, 0, len(hashes) - 1)], np.int32(-1))
                around.append(pa.ListArray.from_arrays(np.arange(len(at) + 1, dtype=np.int32) * MARGIN, near.ravel()))
            columns = [batch["doc_id"].take(pa.array(row)), start, end, *around]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "end", "before", "behind"])

    places = places.groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("places"))
    return docs.join(few(places, "places"), "doc_id").select("doc_id", "places", "text").mapInArrow(
        cut, "doc_id long, start long, end long, before array<int>, behind array<int>"
    )


def _extent(left: pa.Array, right: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """How far pairs of word sequences align from their beginning: words of each side.

    Equal words earn 1, others and left-out words cost 1; the best cell of the table counts. All
    pairs are aligned at once, cell by cell.
    """
    a, b = (np.ascontiguousarray(pc.list_flatten(t).to_numpy().reshape(-1, MARGIN).T) for t in (left, right))
    n = a.shape[1]
    above = np.repeat(-np.arange(MARGIN + 1, dtype=np.int32)[:, None], n, axis=1)
    top, ends = np.zeros(n, np.int32), (np.zeros(n, np.int64), np.zeros(n, np.int64))
    for i in range(MARGIN):
        row = np.empty_like(above)
        row[0] = -i - 1
        for j in range(MARGIN):
            score = above[j] + np.where((a[i] == b[j]) & (a[i] >= 0), np.int32(1), np.int32(-1))
            row[j + 1] = np.maximum(score, np.maximum(above[j + 1], row[j]) - 1)
            better = row[j + 1] > top
            if better.any():
                top[better] = row[j + 1][better]
                ends[0][better], ends[1][better] = i + 1, j + 1
        above = row
    return ends


def _align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Move both ends of matched places to where the words around them stop being alike."""
    for batch in batches:
        number = {c: batch[c].to_numpy() for c in NAMES}
        ahead, match_ahead = _extent(batch["before"], batch["match_before"])
        behind, match_behind = _extent(batch["behind"], batch["match_behind"])
        number |= {"start": number["start"] - ahead, "end": number["end"] + behind}
        number |= {"match_start": number["match_start"] - match_ahead, "match_end": number["match_end"] + match_behind}
        yield pa.RecordBatch.from_pydict(number)


def _joined(parts: DataFrame) -> DataFrame:
    """Aligned parts that overlap or touch in both documents as one passage."""
    pair = Window.partitionBy("doc_id", "match_doc_id").orderBy("start", "match_start", "end", "match_end")
    meet = (F.col("start") <= F.max("end").over(pair.rowsBetween(Window.unboundedPreceding, -1))) & F.col(
        "match_start"
    ).between(F.lag("match_start").over(pair), F.lag("match_end").over(pair))
    parts = parts.withColumn("begins", (~F.coalesce(meet, F.lit(False))).cast("long"))
    low, high = ({c: f(c).alias(c) for c in NAMES} for f in (F.min, F.max))
    return parts.withColumn("part", F.sum("begins").over(pair)).groupBy("doc_id", "match_doc_id", "part").agg(
        low["start"], high["end"], low["match_start"], high["match_end"], F.sum("n_seeds").alias("n_seeds")
    ).select(*NAMES)


def _links(every: DataFrame) -> DataFrame:
    """(doc_id, at, words, match_doc_id, match_at): each seed with the smallest document that has it
    too, or, in that document, with the largest; there, its first place."""
    shared = every.groupBy("seed").agg(
        F.min(F.struct("doc_id", "at")).alias("low"), F.max(F.struct("doc_id", (-F.col("at")).alias("back"))).alias("high")
    )
    shared = materialize(shared.where("low.doc_id < high.doc_id"), "shared-seeds")
    is_low = F.col("doc_id") == F.col("low.doc_id")
    return every.join(shared, "seed").select(
        "doc_id", "at", F.col("words").cast("long").alias("words"),
        F.when(is_low, F.col("high.doc_id")).otherwise(F.col("low.doc_id")).alias("match_doc_id"),
        F.when(is_low, -F.col("high.back")).otherwise(F.col("low.at")).alias("match_at"),
    )


def _aligned(docs: DataFrame, links: DataFrame, least: int) -> DataFrame:
    """What linked documents share around their seeds, of any length."""
    found = materialize(chains(links, least), "chains")
    here, there = ["doc_id", "start", "end"], ["match_doc_id", "match_start", "match_end"]
    other = found.select(*[F.col(t).alias(h) for h, t in zip(here, there)])
    edges = materialize(_edges(docs, found.select(*here).unionByName(other)).dropDuplicates(here), "edges")
    theirs = edges.select(*[F.col(c).alias(f"match_{c}") for c in edges.columns])
    return materialize(_joined(found.join(edges, here).join(theirs, there).mapInArrow(_align, CHAIN)), "aligned")


def _whole_runs(docs: DataFrame, every: DataFrame, aligned: DataFrame, least: int) -> DataFrame:
    """(seed, doc_id, at, words): runs of `least` words, as seeds, around long seeds whose link fell short.

    The document that such a seed links to shares too few words, but another may share enough. So
    all documents that have the seed are compared by all runs of `least` words that contain it.
    """
    width = _long(least)
    short = aligned.where((F.col("end") - F.col("start")).between(width, least - 1))
    places = short.select("doc_id", F.explode(F.sequence("start", F.col("end") - width)).alias("at")).distinct()
    long_seeds = every.where(F.col("words") == width)
    again = few(long_seeds.join(places, ["doc_id", "at"]).select("seed").distinct(), "short-links")
    spots = long_seeds.join(again, "seed").groupBy("doc_id").agg(F.collect_set("at").alias("spots"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words = split_words(batch["text"])
            hashes = hash_words(words)
            for doc, low, high, at in zip(batch["doc_id"], words.first[:-1], words.first[1:], batch["spots"]):
                if high - low < least:
                    continue
                runs = _long_runs(shingles(hashes[low:high], np.array([0, high - low]), SEED_WORDS)[0], least)
                begin = np.unique(at.values.to_numpy()[:, None] - np.arange(least - width + 1))
                begin = begin[(begin >= 0) & (begin < len(runs))]
                columns = {"seed": runs[begin].view(np.int64), "doc_id": np.full(len(begin), doc.as_py()), "at": begin}
                yield pa.RecordBatch.from_pydict(columns | {"words": np.full(len(begin), least, np.int32)})

    texts = docs.join(few(spots, "spots"), "doc_id").select("doc_id", "spots", "text")
    return materialize(texts.mapInArrow(cut, "seed long, doc_id long, at long, words int"), "whole-runs")


def _open_links(every: DataFrame, aligned: DataFrame, least: int) -> DataFrame:
    """(doc_id, at, words, match_doc_id, match_at): the seeds of places whose links fell short, with
    every other document that has them.

    Two COMMON seeds close together count as one, where the second reaches beyond what is shared
    around the first already.
    """
    size = F.col("end") - F.col("start")
    found = aligned.where(size >= least).groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("found"))
    inside = F.exists("found", lambda p: (p["start"] <= F.col("start")) & (p["end"] >= F.col("end")))
    short = aligned.where(size < least).select("doc_id", "start", "end").distinct().join(found, "doc_id", "left")
    short = few(short.where(~F.coalesce(inside, F.lit(False))).drop("found"), "short-places")

    every = every.where(F.col("words") == SEED_WORDS).select("seed", "doc_id", "at")
    within = F.col("at").between(F.col("start"), F.col("end") - SEED_WORDS)
    places = every.join(short, "doc_id").where(within).groupBy("seed", "doc_id", "at").agg(F.max("end").alias("until"))
    places = materialize(places, "open-seeds")
    spots = materialize(every.join(few(places.select("seed").distinct(), "open-values"), "seed").distinct(), "open-spots")
    spots = spots.withColumn("until", F.lit(0))
    common = few(spots.groupBy("seed").count().where(F.col("count") > COMMON).select("seed"), "common-seeds")
    # Of two common seeds, the second begins at most `least` words behind the first: in its block or the next.
    block = F.floor(F.col("at") / least)
    then = spots.join(common, "seed").select(
        "doc_id", F.col("seed").alias("then"), F.col("at").alias("then_at"), F.explode(F.array(block, block - 1)).alias("block")
    )

    def keyed(rows: DataFrame) -> DataFrame:
        two = rows.join(common, "seed").withColumn("block", block).join(then, ["doc_id", "block"])
        beyond = F.col("then_at") + SEED_WORDS > F.col("until")
        two = two.where(beyond & (F.col("then_at") - F.col("at")).between(SEED_WORDS, least))
        two = two.select(F.xxhash64("seed", "then").alias("seed"), "doc_id", "at")
        return rows.join(common, "seed", "left_anti").select("seed", "doc_id", "at").unionByName(two)

    there = keyed(spots).select("seed", F.col("doc_id").alias("match_doc_id"), F.col("at").alias("match_at"))
    return keyed(places).join(there, "seed").where("doc_id <> match_doc_id").select(
        "doc_id", "at", F.lit(SEED_WORDS).cast("long").alias("words"), "match_doc_id", "match_at"
    ).distinct()


def shared_passages(docs: DataFrame, least: int = 50) -> DataFrame:
    """(doc_id, start, end, match_doc_id, match_start, match_end, n_seeds): passages of at least
    `least` words that also stand, perhaps with small changes, in another document.

    Places are word numbers, the end exclusive. Each document has a row for each place of such a
    passage, matched with the first place in the smallest document that has its seeds or, for that
    one, in the largest. Where these documents have different parts of it, there are rows for
    several, which can overlap; where all of these parts are too short, for every other document that
    has enough of it. A changed passage can be missed if more than COMMON places have each of its
    seeds and it reaches little beyond what the first document shares. Of each run of `least` words that documents share word for word, less
    than WINDOW words are outside the rows. Words are separated by ASCII white space, and A-Z count
    as a-z. Null and short texts share nothing, and neither does a text repeat itself. Rows that
    repeat a doc_id are one document; rows without doc_id are left out. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL")
    every = materialize(seeds(docs, least), "seeds")
    aligned = _aligned(docs, _links(every), least)
    aligned = aligned.unionByName(_aligned(docs, _links(_whole_runs(docs, every, aligned, least)), least))
    # Open places have some of their seeds only, which may stand alone.
    aligned = aligned.unionByName(_aligned(docs, _open_links(every, aligned, least), 0))
    passages = aligned.where(F.col("end") - F.col("start") >= least).groupBy("doc_id", "start", "end")
    return passages.agg(F.min(F.struct(*NAMES[3:])).alias("match")).select("doc_id", "start", "end", "match.*")
