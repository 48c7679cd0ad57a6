"""Ranked search of all documents by the words of a query, with an index cut into shards.

A posting is a document and the impact of a term there, which depends on how often it occurs and
on the document's length. The postings of a term in a shard are packed into blocks; the index is
a table with a row for each block, which also holds the first and last document and the highest
impact in it.

A search first finds, for each query, a score that its k-th best document reaches at least: the
k-th highest block maximum of one of its terms. Terms whose highest impacts over all shards stay
below that score together are not essential: no document gets into the result by them alone.
Each shard therefore takes its candidates from the essential terms only. For the other terms, the
maxima of the blocks that a candidate would lie in tell whether it can still get there, and only
blocks of candidates that can are unpacked. The best documents of the shards are then merged.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybayes.llm.joins import few
from tallybayes.llm.words import Words, hash_words, small_batches, split_words, text_bytes
from tallybayes.operators.ranking import top_k
from tallybayes.sources.storage import materialize

#: A term is a run of ASCII letters and digits and of any other characters beyond ASCII.
TERM = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
#: Term occurrences in a shard, about; a longer document is a shard of its own.
SHARD_TERMS = 1 << 22
#: Postings in a block.
BLOCK = 128
#: Terms of all queries that are sent to the executors at once: some 40 MB.
QUERY_TERMS = 1 << 20
#: Impact of a term that occurs ever more often; weight of a document's length, in hundredths.
SATURATION, LENGTH_WEIGHT = 1_000_000, 90
ROW = "shard long, term long, n long, first long, last long, best long, docs binary, impacts binary"

_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[:128] = [ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)]


def _terms(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """All terms of some texts, A-Z in lower case, and a 64-bit hash of each."""
    data, bounds = text_bytes(texts)
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(_PLAIN[data])]
    words = split_words(pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, buffers))
    return words, hash_words(words, lower=False).view(np.int64)


def _pack(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Blocks of numbers, each in as many bytes as the largest number of its block needs."""
    top = np.maximum.reduceat(values, starts)
    width = 1 + sum((top >> 8 * k > 0).astype(np.int64) for k in (1, 2, 3))
    count = np.diff(starts, append=len(values))
    used = np.arange(4) < np.repeat(width, count)[:, None]
    data = values.astype("<u4").view(np.uint8).reshape(-1, 4)[used]
    ends = np.concatenate([[0], np.cumsum(count * width)]).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(data)])


def _unpack(data: bytes, count: int) -> np.ndarray:
    out = np.zeros((count, 4), np.uint8)
    width = len(data) // count
    out[:, :width] = np.frombuffer(data, np.uint8).reshape(count, width)
    return out.view("<u4")[:, 0].astype(np.int64)


def _shard(number: int, parts: list[tuple], n_docs: int, n_terms: int) -> Iterator[pa.RecordBatch]:
    """The rows of a shard; the first one, without term, lists its documents."""
    doc_ids = np.concatenate([p[0] for p in parts])
    lengths = np.concatenate([p[1] for p in parts])
    order = np.argsort(doc_ids, kind="stable")
    place = np.empty(len(order), np.int32)
    place[order] = np.arange(len(order))
    names = [c.split()[0] for c in ROW.split(", ")]
    types = [pa.int64()] * 6 + [pa.large_binary()] * 2
    head = [number, None, int((lengths > 0).sum()), None, None, None, doc_ids[order].astype("<i8").tobytes(), None]
    yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(head, types)], names=names)

    terms, docs = np.concatenate([p[2] for p in parts]), np.repeat(place, lengths)
    if not len(terms):
        return
    by_doc = np.argsort(docs, kind="stable")
    by_term = by_doc[np.argsort(terms[by_doc], kind="stable")]
    terms, docs = terms[by_term], docs[by_term].astype(np.int64)
    del by_doc, by_term
    first = np.flatnonzero(np.concatenate([[True], (terms[1:] != terms[:-1]) | (docs[1:] != docs[:-1])]))
    often = np.diff(first, append=len(terms))
    terms, docs = terms[first], docs[first]
    norm = 100 - LENGTH_WEIGHT + LENGTH_WEIGHT * lengths[order] * n_docs // n_terms
    impacts = SATURATION * 1000 * often // (1000 * often + 8 * norm[docs])

    lists = np.flatnonzero(np.concatenate([[True], terms[1:] != terms[:-1]]))
    in_list = np.arange(len(terms)) - np.repeat(lists, np.diff(lists, append=len(terms)))
    starts = np.flatnonzero(in_list % BLOCK == 0)
    gaps = np.diff(docs, prepend=0)
    gaps[starts] = 0
    count = np.diff(starts, append=len(terms))
    columns = [
        np.full(len(starts), number), terms[starts], count, docs[starts], docs[starts + count - 1],
        np.maximum.reduceat(impacts, starts), _pack(gaps, starts), _pack(impacts, starts),
    ]
    whole = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)
    for a in range(0, len(starts), 100_000):
        yield whole.slice(a, 100_000)


def build_index(docs: DataFrame) -> DataFrame:
    """The saved index of all rows of `docs` (doc_id, text), a row for each block.

    Every row is a document, also if it repeats another. A null text is an empty one. Rows
    without doc_id are left out. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL")
    length = F.coalesce(F.regexp_count("text", F.lit(TERM)), F.lit(0))
    totals = docs.select(length.alias("n")).where("n > 0").agg(F.count("n"), F.sum("n")).first()
    n_docs, n_terms = totals[0], totals[1] or 1

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, parts, held = TaskContext.get().partitionId() << 32, [], 0
        for batch in small_batches(batches):
            words, terms = _terms(batch["text"])
            parts.append((batch["doc_id"].to_numpy(), np.diff(words.first), terms))
            held += len(terms) + len(words.first)
            if held >= SHARD_TERMS:
                yield from _shard(number, parts, n_docs, n_terms)
                number, parts, held = number + 1, [], 0
        if parts:
            yield from _shard(number, parts, n_docs, n_terms)

    return materialize(docs.mapInArrow(index, ROW), "lexical-index")


class Shard:
    """The blocks of one shard that hold terms of the queries."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by([("term", "ascending"), ("first", "ascending")])  # the list of documents comes last
        self.doc_ids = np.frombuffer(rows["docs"][-1].as_py(), "<i8")
        rows = rows.slice(0, len(rows) - 1)
        self.term, self.count, self.first, self.last, self.best = (
            rows[c].to_numpy() for c in ("term", "n", "first", "last", "best")
        )
        packed = rows["docs"], rows["impacts"]

        @cache
        def block(row: int) -> tuple[np.ndarray, np.ndarray]:
            gaps, impacts = (_unpack(column[row].as_py(), int(self.count[row])) for column in packed)
            return self.first[row] + np.cumsum(gaps), impacts

        self.block: Callable[[int], tuple[np.ndarray, np.ndarray]] = block

    def _postings(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        blocks = [self.block(row) for row in rows.tolist()]
        return np.concatenate([b[0] for b in blocks]), np.concatenate([b[1] for b in blocks])

    def search(self, terms: np.ndarray, weights: np.ndarray, bounds: np.ndarray, least: int, k: int):
        """(documents, scores) of the k best documents that score at least `least`.

        `bounds` has the highest score that each term can add to any document.
        """
        order = np.argsort(bounds, kind="stable")
        n_others = int(np.searchsorted(np.cumsum(bounds[order]), least))  # terms that aren't essential
        begin, end = np.searchsorted(self.term, terms, "left"), np.searchsorted(self.term, terms, "right")
        scores = np.zeros(len(self.doc_ids))  # whole numbers below 2^53
        for t in order[n_others:]:
            if begin[t] < end[t]:
                docs, impacts = self._postings(np.arange(begin[t], end[t]))
                scores[docs] += weights[t] * impacts
        docs = np.flatnonzero(scores)
        scores = scores[docs]

        others = [t for t in order[:n_others][::-1] if begin[t] < end[t]]
        if len(docs) > k:
            least = max(least, int(np.partition(scores, -k)[-k]))
        rows, caps = np.zeros((len(others), len(docs)), np.int64), np.zeros((len(others), len(docs)))
        for i, t in enumerate(others):  # the block that each document would lie in, and its maximum
            row = begin[t] + np.searchsorted(self.last[begin[t] : end[t]], docs)
            inside = row < end[t]
            inside[inside] = self.first[row[inside]] <= docs[inside]
            rows[i], caps[i] = np.where(inside, row, -1), np.where(inside, weights[t] * self.best[row * inside], 0)
        possible = scores + caps.sum(axis=0)
        for i, t in enumerate(others):
            left = possible >= least
            docs, rows, caps, possible = docs[left], rows[:, left], caps[:, left], possible[left]
            asked = np.unique(rows[i])
            asked = asked[asked >= 0]
            possible -= caps[i]
            if len(asked):
                held, impacts = self._postings(asked)
                at = np.minimum(np.searchsorted(held, docs), len(held) - 1)
                possible += np.where(held[at] == docs, weights[t] * impacts[at], 0)
        left = np.flatnonzero(possible >= least)
        best = left[np.lexsort((docs[left], -possible[left]))[:k]]
        return self.doc_ids[docs[best]], possible[best].astype(np.int64)


def _query_terms(queries: DataFrame) -> DataFrame:
    """(item_id, term): each query's terms, once each."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words, terms = _terms(batch["text"])
            item = batch["item_id"].take(pa.array(words.text_of()))
            yield pa.RecordBatch.from_arrays([item, pa.array(terms)], names=["item_id", "term"])

    rows = queries.select(F.col("item_id").cast("long"), "text").mapInArrow(split, "item_id long, term long")
    return materialize(rows.distinct(), "query-terms")


def _search(index: DataFrame, asked: DataFrame, n_docs: int, k: int) -> DataFrame:
    """(item_id, doc_id, score): the k best documents of each shard that can be among the k best."""
    terms = few(asked.select("term").distinct(), "asked-terms")
    blocks = index.join(terms, "term")
    weight = F.floor(1000 * F.log(F.lit(2.0 * n_docs + 2) / (2 * F.sum("n") + 1)))
    known = blocks.groupBy("term").agg(weight.alias("weight"), F.max("best").alias("best"))
    reached = top_k(blocks.select("term", "best"), ["term"], [F.desc("best")], k).where(F.col("rank") == k)
    reached = reached.select("term", F.col("best").alias("reached"))
    known = known.join(reached, "term", "left").fillna(0, ["reached"])
    table = asked.join(known, "term").orderBy("item_id").toArrow().combine_chunks()  # at most QUERY_TERMS rows
    term, weight, best, reached = (table[c].to_numpy() for c in ("term", "weight", "best", "reached"))
    items = table["item_id"].fill_null(-(1 << 63)).to_numpy()
    cuts = np.flatnonzero(np.concatenate([[True], items[1:] != items[:-1]])).tolist() if len(items) else []
    names = [table["item_id"][a].as_py() for a in cuts]
    spans = [slice(a, b) for a, b in zip(cuts, [*cuts[1:], len(items)])]
    least = [max(1, int((weight[s] * reached[s]).max())) for s in spans]
    bounds = weight * best

    def best_of(rows: pa.Table) -> pa.Table:
        shard = Shard(rows)
        found = [shard.search(term[s], weight[s], bounds[s], low, k) for s, low in zip(spans, least)]
        item = [name for name, (docs, _) in zip(names, found) for _ in docs]
        columns = [np.concatenate([f[c] for f in found]) if found else [] for c in (0, 1)]
        return pa.table([pa.array(c, pa.int64()) for c in (item, *columns)], names=["item_id", "doc_id", "score"])

    lists = index.where("term IS NULL").select(*blocks.columns)
    return blocks.unionByName(lists).groupBy("shard").applyInArrow(best_of, "item_id long, doc_id long, score long")


def search(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(item_id, rank, doc_id, score): the k best documents for each query (item_id, text).

    The score adds up weight times impact of the query's terms, once each; rare terms weigh
    more. Equal scores rank by doc_id; documents without any score are left out. Rows that share
    an item_id are one query, and so are those without. A query without known terms finds
    nothing. Other columns are ignored.
    """
    n_docs = index.where("term IS NULL").agg(F.sum("n")).first()[0] or 0
    asked = _query_terms(queries)
    rounds = max(1, math.ceil(asked.count() / QUERY_TERMS))
    found = None
    for number in range(rounds):
        some = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(rounds)) == number) if rounds > 1 else asked
        part = materialize(_search(index, some, n_docs, k), "shard-results")
        found = part if found is None else found.unionByName(part)
    return top_k(found, ["item_id"], [F.desc("score"), F.asc("doc_id")], k).select("item_id", "rank", "doc_id", "score")
