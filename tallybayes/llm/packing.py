"""Training sequences packed with related documents, found by lexical retrieval.

Documents are sorted by their most telling token, so that related ones lie side by side, and cut
into shards of bounded size. Each shard has an inverted index with BM25 weights; the document
frequencies in them cover the whole corpus. A document seeds a sequence. The index returns
its unused neighbours, best first, and they fill the sequence greedily. The document that crosses
the end is cut there, and its rest seeds the next sequence, so no sequence has padding. What is
left at the end of a partition goes into sequences whose lengths are powers of two.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybayes.llm.tokens import encoder
from tallybayes.llm.words import small_batches
from tallybayes.sources.storage import materialize

#: Ids in a shard, about; a longer document is a shard of its own.
SHARD_IDS = 1 << 21
#: Ids that a task returns at once.
BATCH_IDS = 1 << 18
#: BM25's saturation of repeated terms and its weight of document length.
K1, B = 1.2, 0.75
#: The seed's terms that are looked up, by weight.
QUERY_TERMS = 32
#: Tokens in a larger share of the documents tell nothing and are not indexed.
COMMON = 0.1
PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def encoded(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """(doc_id, topic, width, ids) of each row; topic is the token that stands out most.

    A vocabulary numbers its tokens from frequent to rare, so a token's number serves as rarity.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        for batch in small_batches(batches):
            ids, bounds = encode.encode(batch["text"], end_id)
            topics = []
            for a, b in zip(bounds[:-1], bounds[1:]):
                terms, count = np.unique(ids[a : b - 1], return_counts=True)
                topics.append(int(terms[np.argmax(count / (count + K1) * np.log1p(terms))]) if b - a > 1 else -1)
            raw, width = ids.tobytes(), ids.itemsize
            rows = [raw[width * a : width * b] for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(topics, pa.int64()), pa.array([width] * len(rows), pa.int64()), pa.array(rows, pa.binary())],
                names=["doc_id", "topic", "width", "ids"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(encode, "doc_id long, topic long, width long, ids binary")


def _ids(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(x, f"u{w}") for x, w in zip(batch["ids"].to_pylist(), batch["width"].to_pylist())]


def inverse_frequencies(ids: DataFrame) -> np.ndarray:
    """BM25's weight of each token over the whole corpus, 0 for tokens that are too common."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 16, np.int64)
        for doc in (doc for batch in batches for doc in _ids(batch)):
            terms = np.unique(doc[:-1])
            if len(terms) and terms[-1] >= len(total):
                total = np.concatenate([total, np.zeros(int(terms[-1]) + 1 - len(total), np.int64)])
            total[terms] += 1
        terms = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"term": terms, "n": total[terms]})

    counts = ids.select("width", "ids").mapInArrow(count, "term long, n long")
    rows = counts.groupBy("term").agg(F.sum("n").alias("n")).toArrow()  # at most the vocabulary
    terms, held = rows["term"].to_numpy(), rows["n"].to_numpy()
    n, out = ids.count(), np.zeros(int(terms.max()) + 1 if len(terms) else 1)
    # in a small corpus two documents may well be a tenth
    held_by_few = held <= max(COMMON * n, 2)
    out[terms] = np.where(held_by_few, np.log1p((n - held + 0.5) / (held + 0.5)), 0)
    return out


class Shard:
    """An inverted index over some documents, from which used ones are taken out."""

    def __init__(self, docs: list[np.ndarray], idf: np.ndarray, mean_length: float):
        self.unused = np.ones(len(docs), bool)
        self.terms: list[np.ndarray] = []
        terms_of, weights = [], []
        for doc in docs:
            terms, count = np.unique(doc[:-1], return_counts=True)
            told = idf[terms] > 0
            terms, count = terms[told], count[told]
            norm = K1 * (1 - B + B * len(doc) / mean_length)
            weight = idf[terms] * count * (K1 + 1) / (count + norm)
            terms_of.append(terms)
            weights.append(weight)
            self.terms.append(terms[np.argsort(-weight, kind="stable")[:QUERY_TERMS]])
        owner, term = np.repeat(np.arange(len(docs)), list(map(len, weights))), np.concatenate(terms_of)
        order = np.argsort(term, kind="stable")
        self.owner, self.weight = owner[order], np.concatenate(weights)[order]
        self.first = np.searchsorted(term[order], np.arange(len(idf) + 1))

    def neighbours(self, doc: int) -> np.ndarray:
        """Unused documents that share a term with `doc`, best first."""
        places = [slice(self.first[t], self.first[t + 1]) for t in self.terms[doc].tolist()]
        if not places:
            return np.zeros(0, np.int64)
        owners = np.concatenate([self.owner[p] for p in places])
        scores = np.bincount(owners, np.concatenate([self.weight[p] for p in places]), len(self.unused))
        found = np.flatnonzero((scores > 0) & self.unused)
        return found[np.argsort(-scores[found], kind="stable")]


class Packer:
    """Fills sequences with pieces (doc_id, start, ids, doc_tokens)."""

    def __init__(self, size: int, first_sequence: int):
        self.size, self.sequence = size, first_sequence
        self.open: list[tuple] = []
        self.filled = 0
        self.rows: list[tuple] = []
        self.held = 0  # ids in rows

    def _close(self) -> None:
        offset = 0
        for doc_id, start, ids, total in self.open:
            crc = zlib.crc32(ids.astype("<u4").tobytes())
            self.rows.append((doc_id, start, len(ids), crc, total, self.sequence, offset, ids))
            offset += len(ids)
        self.held += offset
        self.open, self.filled, self.sequence = [], 0, self.sequence + 1

    def put(self, doc_id: int, ids: np.ndarray) -> int:
        """Add a whole document, cut where sequences end; the sequences that it closes."""
        start, closed = 0, 0
        while start < len(ids):
            piece = ids[start : start + self.size - self.filled]
            self.open.append((doc_id, start, piece, len(ids)))
            self.filled += len(piece)
            start += len(piece)
            if self.filled == self.size:
                self._close()
                closed += 1
        return closed

    def finish(self) -> None:
        """Cut the last sequence into ones whose lengths are powers of two."""
        rest, self.open, left = self.open, [], self.filled
        self.filled = 0
        for doc_id, start, ids, total in rest:
            while len(ids):
                room = (1 << (left.bit_length() - 1)) - self.filled
                piece = ids[:room]
                self.open.append((doc_id, start, piece, total))
                self.filled, start, ids = self.filled + len(piece), start + len(piece), ids[room:]
                if len(piece) == room:
                    left -= self.filled
                    self._close()


def _pack_shard(
    packer: Packer, doc_ids: list, docs: list[np.ndarray], idf: np.ndarray, mean: float
) -> Iterator[None]:
    """Pack the documents; stops behind each sequence, for its rows to be taken."""
    shard, seed = Shard(docs, idf, mean), 0
    while shard.unused[seed:].any():
        seed += int(np.argmax(shard.unused[seed:]))
        current: int | None = seed
        while current is not None:  # the document that a sequence begins with
            if shard.unused[current]:
                shard.unused[current] = False
                packer.put(doc_ids[current], docs[current])
            following = None
            for near in shard.neighbours(current).tolist():
                shard.unused[near] = False
                if packer.put(doc_ids[near], docs[near]):
                    following = near  # its rest, if any, begins the next sequence
                    break
            current = following
            yield


def pack(docs: DataFrame, tokenizer: str, end_id: int, size: int = 4096, with_ids: bool = True) -> DataFrame:
    """The pieces of all documents, packed into sequences of at most `size` ids.

    A row of `docs` (doc_id, text) becomes its token ids and `end_id`; a null text is an empty
    one. Every id lies in exactly one piece: doc_id, start (its document's ids before it),
    length, ids_crc32 (of the ids as little-endian unsigned 32-bit integers), doc_tokens,
    sequence_id, offset (in the sequence) and, `with_ids`, the ids. Repeated rows and rows
    without doc_id are packed like others. Other columns are ignored.
    """
    ids = materialize(encoded(docs, tokenizer, end_id), "encoded")
    idf = inverse_frequencies(ids)
    length = F.length("ids") / F.col("width")
    mean = ids.agg(F.avg(length)).first()[0] or 1.0

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(size, TaskContext.get().partitionId() << 32)
        doc_ids: list = []
        shard: list[np.ndarray] = []
        held = 0

        def rows() -> pa.RecordBatch:
            columns = list(zip(*packer.rows)) or [()] * 8
            packer.rows, packer.held = [], 0
            arrays = [pa.array(c, pa.int64()) for c in columns[:7]]
            names = [x.split()[0] for x in PIECE.split(", ")]
            if with_ids:
                ends = np.cumsum([0, *map(len, columns[7])]).astype(np.int32)
                ids = np.concatenate([np.zeros(0, np.int32), *columns[7]], dtype=np.int32, casting="unsafe")
                arrays.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(ids)))
                names.append("ids")
            return pa.RecordBatch.from_arrays(arrays, names=names)

        def packed() -> Iterator[pa.RecordBatch]:
            for _ in _pack_shard(packer, doc_ids, shard, idf, mean):
                if packer.held >= BATCH_IDS:
                    yield rows()

        for batch in batches:
            for doc_id, doc in zip(batch["doc_id"].to_pylist(), _ids(batch)):
                doc_ids.append(doc_id)
                shard.append(doc)
                held += len(doc)
                if held >= SHARD_IDS:
                    yield from packed()
                    doc_ids, shard, held = [], [], 0
        if shard:
            yield from packed()
        packer.finish()
        yield rows()

    order = ["topic", F.xxhash64("doc_id")]
    by_topic = ids.repartitionByRange(*order).sortWithinPartitions(*order)
    schema = PIECE + (", ids array<int>" if with_ids else "")
    return by_topic.select("doc_id", "width", "ids").mapInArrow(fill, schema)
