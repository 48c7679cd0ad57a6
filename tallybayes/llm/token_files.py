"""Token ids in flat binary files, read back through memory maps.

A corpus is a folder with, for each partition of the documents in ascending doc_id order,

* `NAME.ids`: the token ids of all its documents, unsigned little-endian integers of the
  narrowest type that holds the vocabulary;
* `NAME.offsets`: where each document begins and the last one ends, in ids, 64 bits each;
* `NAME.docs`: the doc_ids, 64 bits each;

and `parts`, a Parquet table that lists the partitions with the ids and documents before each,
the prefix sums over the partitions. File names are new for every attempt of a task, and only
those of finished tasks are listed, so repeated and lost tasks leave no trace in the corpus.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybayes.llm.tokens import encoder
from tallybayes.llm.words import small_batches

PART = "part long, name string, width long, n_docs long, n_ids long"
#: Ids read at once.
BLOCK_IDS = 1 << 21


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder; local files are memory-mapped."""
    store, path = fs.FileSystem.from_uri(folder)
    return (fs.LocalFileSystem(use_mmap=True) if store.type_name == "local" else store), path


def write_corpus(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Encode every row of `docs` (doc_id, text) with `end_id` behind it and write the files.

    `tokenizer` is the JSON text of a tokenizer. A null text is an empty one. Rows that share a
    doc_id stand side by side; rows without one come first, as -1. Other columns are ignored.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _store(folder)
        store.create_dir(path)
        name, encode = uuid.uuid4().hex, encoder(tokenizer)
        ids_of, docs_of, total = [np.zeros(1, np.int64)], [np.zeros(0, np.int64)], 0
        with store.open_output_stream(f"{path}/{name}.ids") as out:
            for batch in small_batches(batches):
                ids, bounds = encode.encode(batch["text"], end_id)
                out.write(ids.astype(ids.dtype.newbyteorder("<"), copy=False).tobytes())
                ids_of.append(bounds[1:] + total)
                docs_of.append(batch["doc_id"].to_numpy())
                total += len(ids)
        offsets, doc_ids = np.concatenate(ids_of), np.concatenate(docs_of)
        for kind, values in (("offsets", offsets), ("docs", doc_ids)):
            with store.open_output_stream(f"{path}/{name}.{kind}") as out:
                out.write(values.astype("<i8").tobytes())
        if len(doc_ids):
            part = TaskContext.get().partitionId()
            row = [part, name, encode.dtype().itemsize, len(doc_ids), total]
            yield pa.RecordBatch.from_arrays(
                [pa.array([v]) for v in row], names=["part", "name", "width", "n_docs", "n_ids"]
            )

    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc_id"), "text")
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    written = rows.mapInArrow(write, PART)
    parts, ids_before, docs_before = [], 0, 0
    for row in sorted(written.collect()):  # one row for each partition
        parts.append((*row, ids_before, docs_before))
        ids_before, docs_before = ids_before + row.n_ids, docs_before + row.n_docs
    schema = PART + ", ids_before long, docs_before long"
    spark = docs.sparkSession
    spark.createDataFrame(parts, schema).coalesce(1).write.parquet(f"{folder}/parts")


def _documents(folder: str, row: dict) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(doc_ids, bounds, ids) of some documents after another; bounds count from the first id."""
    store, path = _store(folder)
    whole = lambda kind: store.open_input_file(f"{path}/{row['name']}.{kind}").read_buffer()
    offsets, doc_ids = (np.frombuffer(whole(kind), "<i8") for kind in ("offsets", "docs"))
    width, doc = row["width"], 0
    with store.open_input_file(f"{path}/{row['name']}.ids") as ids:
        while doc < len(doc_ids):
            stop = max(doc + 1, int(np.searchsorted(offsets, offsets[doc] + BLOCK_IDS, "right")) - 1)
            size = int(offsets[stop] - offsets[doc])
            ids.seek(int(offsets[doc]) * width)
            block = np.frombuffer(ids.read_buffer(size * width), f"<u{width}")
            yield doc_ids[doc:stop], offsets[doc : stop + 1] - offsets[doc], block
            doc = stop


def _parts(spark: SparkSession, folder: str) -> DataFrame:
    parts = spark.read.parquet(f"{folder}/parts")
    return parts.repartition(max(1, parts.count()), "part")


def read_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, ids) of each document; start counts the ids of all documents before it."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            before = row["ids_before"]
            for doc_ids, bounds, ids in _documents(folder, row):
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.astype(np.int64)))
                columns = [pa.array(doc_ids), pa.array(bounds[:-1] + before), lists]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "ids"])
                before += len(ids)

    return _parts(spark, folder).mapInArrow(read, "doc_id long, start long, ids array<long>")


def checksums(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of each document, read from the files.

    ids_crc32 is the unsigned CRC-32 of the ids as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            before = row["ids_before"]
            for doc_ids, bounds, ids in _documents(folder, row):
                raw = memoryview(ids.astype("<u4").tobytes())
                sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(bounds[:-1], bounds[1:])]
                columns = [doc_ids, bounds[:-1] + before, np.diff(bounds), sums]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in columns],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )
                before += len(ids)

    return _parts(spark, folder).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )
