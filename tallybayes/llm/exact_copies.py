"""Exact copies by composable polynomial fingerprints.

A piece of bytes b1..bn has the fingerprint sum(b_i * B^(n-i)) mod P. Fingerprints of
neighbouring pieces combine: hash(xy) = hash(x) * B^len(y) + hash(y). Pieces can therefore be
hashed anywhere and in any order, and a document may be longer than a row can hold. Two
moduli and the length make up one fingerprint. Equal fingerprints only propose copies: their
texts are then compared piece by piece, which tells colliding texts apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybayes.llm.joins import few
from tallybayes.llm.words import small_batches, text_bytes
from tallybayes.sources.storage import materialize

#: Two primes below 2^31, so that products of two residues fit into a signed 64-bit integer.
PRIMES = (2_147_483_647, 2_147_483_629)
BASES = (1_103_515_245, 1_566_083_941)
PIECE = 1 << 16
#: Per modulus: the hash, and B^length, by which what stands before it is shifted.
FINGERPRINT = "size long, hash_a long, shift_a long, hash_b long, shift_b long"
KEY = ["size", "hash_a", "hash_b"]


def _powers(base: int, prime: int) -> np.ndarray:
    """B^(PIECE), ..., B^1, B^0 mod P."""
    out = np.ones(1, np.uint64)
    while len(out) <= PIECE:
        out = np.concatenate([out, out * np.uint64(pow(base, len(out), prime)) % np.uint64(prime)])
    return out[: PIECE + 1][::-1].copy()


def _combine(x: tuple[int, ...], y: tuple[int, ...]) -> tuple[int, ...]:
    """The fingerprint of two neighbouring pieces."""
    out = [x[0] + y[0]]
    for k, prime in enumerate(PRIMES):
        (hash_x, shift_x), (hash_y, shift_y) = x[1 + 2 * k : 3 + 2 * k], y[1 + 2 * k : 3 + 2 * k]
        out += [(hash_x * shift_y + hash_y) % prime, shift_x * shift_y % prime]
    return tuple(out)


def _fingerprint(data: np.ndarray, powers: list[np.ndarray]) -> tuple[int, ...]:
    whole = (0, 0, 1, 0, 1)
    for a in range(0, len(data), PIECE):
        piece = data[a : a + PIECE].astype(np.uint64)
        part = [len(piece)]
        for power, prime in zip(powers, PRIMES):
            part += [int(piece @ power[PIECE + 1 - len(piece) :]) % prime, int(power[PIECE - len(piece)])]
        whole = _combine(whole, tuple(part))
    return whole


def fingerprints(rows: DataFrame) -> DataFrame:
    """Add the fingerprint of column `text` to each row, in place of the text."""
    others = [c for c in rows.columns if c != "text"]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = [_powers(b, p) for b, p in zip(BASES, PRIMES)]
        for batch in small_batches(batches):
            data, at = text_bytes(batch["text"])
            found = [_fingerprint(data[a:b], powers) for a, b in zip(at[:-1], at[1:])]
            columns = [pa.array(c, pa.int64()) for c in zip(*found)]
            names = [x.split()[0] for x in FINGERPRINT.split(", ")]
            yield pa.RecordBatch.from_arrays(
                [batch[c] for c in others] + columns, names=others + names
            )

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "text")
    return rows.mapInArrow(add, f"{kept}, {FINGERPRINT}")


def join_pieces(pieces: DataFrame) -> DataFrame:
    """(doc_id, fingerprint columns) of documents that are stored as pieces in several rows.

    `pieces` has doc_id, piece_no and text. The result equals the fingerprint of the whole text.
    """
    names = [x.split()[0] for x in FINGERPRINT.split(", ")]

    def combine(x: Column, y: Column) -> Column:
        parts = [(x["size"] + y["size"]).alias("size")]
        for k, prime in zip("ab", PRIMES):
            hash_, shift = f"hash_{k}", f"shift_{k}"
            parts.append(((x[hash_] * y[shift] + y[hash_]) % prime).alias(hash_))
            parts.append((x[shift] * y[shift] % prime).alias(shift))
        return F.struct(*parts)

    none = F.struct(*[F.lit(v).cast("long").alias(n) for n, v in zip(names, (0, 0, 1, 0, 1))])
    parts = fingerprints(pieces.select("doc_id", "piece_no", "text")).groupBy("doc_id").agg(
        F.array_sort(F.collect_list(F.struct("piece_no", *names))).alias("parts")
    )
    return parts.select("doc_id", F.aggregate("parts", none, combine).alias("f")).select("doc_id", "f.*")


def _differing(docs: DataFrame, shared: DataFrame) -> DataFrame:
    """(keep_id) of fingerprint groups that hold more than one text.

    The texts are cut into pieces, and equal pieces of a group fold together in each task
    before anything is shuffled, so a group of any size stays small.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            data, at = text_bytes(batch["text"])
            rows = [
                (group, k - a, data[k : min(k + PIECE, b)].tobytes())
                for group, a, b in zip(batch["keep_id"].to_pylist(), at[:-1], at[1:])
                for k in range(a, b, PIECE)
            ]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.binary()))],
                    names=["keep_id", "at", "piece"],
                )

    pieces = docs.join(shared, "doc_id").select("keep_id", "text").mapInArrow(
        cut, "keep_id long, at long, piece binary"
    )
    return (
        pieces.distinct().groupBy("keep_id", "at").count().where("count > 1").select("keep_id").distinct()
    )


def exact_copies(docs: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256): the group of equal texts of each row.

    Texts are compared as they are. keep_id is the largest doc_id of the group, kept marks it.
    A null text equals an empty one. Rows that repeat a doc_id are one document (of differing
    texts, one counts); rows without doc_id are left out. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.where("doc_id IS NOT NULL")
    every = fingerprints(docs.withColumn("text_sha256", F.sha2(F.encode("text", "UTF-8"), 256)))
    every = materialize(every.dropDuplicates(["doc_id"]), "fingerprints")
    group = [F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")]
    groups = materialize(every.groupBy(*KEY).agg(*group), "fingerprint-groups")
    shared = few(every.join(groups.where("group_size > 1"), KEY).select("doc_id", "keep_id"), "copies")
    differing = materialize(_differing(docs, shared), "colliding-groups")
    if not differing.isEmpty():
        mixed = groups.join(differing, "keep_id", "left_semi").select(*KEY, F.lit(True).alias("mixed"))
        every = every.join(mixed, KEY, "left").withColumn(
            "text_key", F.when(F.col("mixed"), F.col("text_sha256")).otherwise("")
        )
        key = [*KEY, "text_key"]
        groups = materialize(every.groupBy(*key).agg(*group), "text-groups")
    else:
        key = KEY
    return every.join(groups, key).select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256"
    )
