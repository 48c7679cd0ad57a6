"""Web pages in WARC archives, written and read back record by record.

Each record is a gzip member of its own, so an archive can be entered at any record. The reader
goes through an archive in sequence and holds one piece of it at a time: it decompresses a member
incrementally, finds the end of its headers, takes as many bytes as they announce, and compares
the digest of the payload with the stored one. A damaged record is reported and passed over; the
next member is found by its first bytes.

A page whose payload equals that of another is stored as a revisit, which names the record that
holds the payload. Every task writes its own archives under new names, and only those of finished
tasks are listed in the table `archives` beside them.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybayes.llm.joins import few
from tallybayes.llm.words import small_batches
from tallybayes.sources.storage import materialize

#: An archive is closed when it is this long; one task reads it.
ARCHIVE_BYTES = 1 << 30
#: Bytes read, or decompressed, at once.
PIECE = 1 << 18
GZIP = b"\x1f\x8b\x08"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = (
    "archive string, place long, record_type string, record_id string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes long, intact boolean"
)


def with_copies(pages: DataFrame, least_bytes: int) -> DataFrame:
    """Add refers_to to `pages` (id, uri, payload): the largest id of those with the same payload.

    It is null for that page itself and for payloads below `least_bytes`. A null payload is an
    empty one. Of rows that share the largest id, each keeps its payload; a page without id
    refers to one with an id.
    """
    payload = F.coalesce("payload", F.lit(""))
    pages = pages.select(F.col("id").cast("long"), "uri", payload.alias("payload"))
    pages = pages.withColumn("digest", F.sha2(F.col("payload").cast("binary"), 256))
    long_ones = pages.where(F.octet_length("payload") >= least_bytes)
    groups = long_ones.groupBy("digest").agg(F.max("id").alias("holder"), F.count(F.lit(1)).alias("n"))
    holders = few(groups.where("n > 1 AND holder IS NOT NULL").select("digest", "holder"), "page-copies")
    refers_to = F.when(~F.col("id").eqNullSafe(F.col("holder")), F.col("holder"))
    return pages.join(holders, "digest", "left").select("id", "uri", "payload", refers_to.alias("refers_to"))


def _record_id(page: int | None) -> str:
    return f"<urn:page:{'' if page is None else page}>"


def _record(page: int | None, uri: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A compressed record: a response, or a revisit where it refers to another page."""
    printable = "".join(map(chr, range(33, 127)))
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": quote(uri or "", safe=printable) or _record_id(page)[1:-1],
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": _record_id(refers_to), "WARC-Profile": PROFILE}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    gzip = zlib.compressobj(wbits=31)
    return b"".join(map(gzip.compress, [f"WARC/1.1\r\n{head}\r\n".encode(), block, b"\r\n\r\n"])) + gzip.flush()


def write_archives(pages: DataFrame, folder: str, date: str) -> None:
    """Write a record for each row of `pages` (id, uri, payload, refers_to) into new archives.

    `date` is the time of the crawl, such as 2026-01-31T00:00:00Z. Without pages there is no
    archive. Repeated rows make records of their own.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        rows = (row for batch in small_batches(batches, "payload") for row in batch.to_pylist())
        row = next(rows, None)
        while row is not None:
            name, size, records = f"{uuid.uuid4().hex}.warc.gz", 0, 0
            store.create_dir(path)
            with store.open_output_stream(f"{path}/{name}", compression=None) as out:
                while row is not None and size < ARCHIVE_BYTES:
                    record = _record(row["id"], row["uri"], row["payload"].encode(), row["refers_to"], date)
                    out.write(record)
                    size, records, row = size + len(record), records + 1, next(rows, None)
            yield pa.RecordBatch.from_pydict({"archive": [name], "bytes": [size], "records": [records]})

    rows = pages.select("id", "uri", "payload", "refers_to")
    rows.mapInArrow(write, "archive string, bytes long, records long").write.parquet(f"{folder}/archives")


class Reader:
    """The records of one archive, in sequence."""

    def __init__(self, file: pa.NativeFile):
        self.file = file
        self.packed = b""  # read, not yet decompressed
        self.plain = b""  # decompressed, not yet used
        self.gzip = zlib.decompressobj(wbits=31)

    def _fill(self) -> bool:
        """Decompress another piece of the member; False at its end."""
        while not self.gzip.eof:
            self.packed = self.packed or self.file.read(PIECE)
            ended = not self.packed  # output may still be pending then
            piece = self.gzip.decompress(self.packed, PIECE)
            self.packed = self.gzip.unused_data if self.gzip.eof else self.gzip.unconsumed_tail
            if piece:
                self.plain += piece
                return True
            if ended and not self.gzip.eof:
                raise ValueError("the archive ends within a record")
        return False

    def _head(self) -> bytes:
        """Everything up to the next empty line."""
        while b"\r\n\r\n" not in self.plain:
            if not self._fill():
                raise ValueError("headers without an end")
        head, self.plain = self.plain.split(b"\r\n\r\n", 1)
        return head

    def _take(self, size: int) -> Iterator[bytes]:
        """The next `size` bytes, piece by piece."""
        while size:
            if not self.plain and not self._fill():
                raise ValueError("a record is shorter than announced")
            piece, self.plain = self.plain[:size], self.plain[size:]
            size -= len(piece)
            yield piece

    def _record(self, keep: bool) -> dict:
        lines = self._head().decode("utf-8", "replace").split("\r\n")
        if not lines[0].startswith("WARC/"):
            raise ValueError("not a WARC record")
        fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
        size = int(fields["content-length"])
        if fields.get("content-type", "").startswith("application/http"):
            size -= len(self._head()) + 4
        if size < 0:
            raise ValueError("a record is longer than announced")
        sha1, kept, length = hashlib.sha1(), [], size
        for piece in self._take(size):
            sha1.update(piece)
            if keep:
                kept.append(piece)
        if b"".join(self._take(4)) != b"\r\n\r\n" or self.plain or self._fill():
            raise ValueError("a record is longer than announced")
        stored = fields.get("warc-payload-digest", "").removeprefix("sha1:")
        digest = base64.b32decode(stored).hex() if stored else None
        revisit = fields.get("warc-type") == "revisit"
        return {
            "record_type": fields.get("warc-type"),
            "record_id": fields.get("warc-record-id"),
            "target_uri": fields.get("warc-target-uri"),
            "refers_to": fields.get("warc-refers-to"),
            "payload_digest": digest or sha1.hexdigest(),
            "payload_bytes": None if revisit else length,
            "intact": revisit or digest in (None, sha1.hexdigest()),
            "payload": b"".join(kept) if keep and not revisit else None,
        }

    def _find_member(self, place: int) -> None:
        """Go to the next place from `place` on where a gzip member may begin."""
        self.file.seek(place)
        self.packed = self.file.read(PIECE)
        while GZIP not in self.packed:
            more = self.file.read(PIECE)
            if not more:
                self.packed = b""
                return
            self.packed = self.packed[-2:] + more
        self.packed = self.packed[self.packed.index(GZIP) :]

    def records(self, keep: bool) -> Iterator[dict]:
        """Each record; of damaged bytes in a row only the place, once."""
        damaged = False
        while True:
            self.packed = self.packed or self.file.read(PIECE)
            if not self.packed:
                return
            place = self.file.tell() - len(self.packed)
            self.plain, self.gzip = b"", zlib.decompressobj(wbits=31)
            try:
                yield {"place": place, **self._record(keep)}
                damaged = False
            except (ValueError, KeyError, zlib.error):
                if not damaged:
                    yield {"place": place, "intact": False}
                damaged = True
                self._find_member(place + 1)


def read_archives(spark: SparkSession, folder: str, with_payload: bool = False) -> DataFrame:
    """The records of all archives in a folder; see RECORD for the columns.

    `payload_digest` is the SHA-1 in hex. A revisit has no payload and no payload_bytes of its
    own. `intact` is false where the payload doesn't match its digest, and for damaged places,
    which have no other values. `with_payload` adds the payload as bytes.
    """
    schema = RECORD + (", payload binary" if with_payload else "")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        types = {"place": pa.int64(), "payload_bytes": pa.int64(), "intact": pa.bool_(), "payload": pa.binary()}
        columns = [c.split()[0] for c in schema.split(", ")]

        def batch_of(rows: list[dict]) -> pa.RecordBatch:
            arrays = [pa.array([r.get(c) for r in rows], types.get(c, pa.string())) for c in columns]
            return pa.RecordBatch.from_arrays(arrays, names=columns)

        for name in (name for batch in batches for name in batch["archive"].to_pylist()):
            with store.open_input_file(f"{path}/{name}") as file:
                rows, held = [], 0
                for record in Reader(file).records(with_payload):
                    rows.append({"archive": name, **record})
                    held += 1000 + len(record.get("payload") or b"")
                    if held > 1 << 22:
                        yield batch_of(rows)
                        rows, held = [], 0
                yield batch_of(rows)

    archives = spark.read.parquet(f"{folder}/archives").select("archive")
    return archives.repartition(max(1, archives.count())).mapInArrow(read, schema)


def with_payload_sizes(records: DataFrame) -> DataFrame:
    """Fill in the payload_bytes of revisits from the records that hold their payloads."""
    records = materialize(records, "records")
    named = records.where("record_type = 'revisit'").select(F.col("refers_to").alias("record_id")).distinct()
    holders = records.where("record_type = 'response'").join(named, "record_id", "left_semi")
    holders = holders.groupBy(F.col("record_id").alias("refers_to")).agg(F.max("payload_bytes").alias("held"))
    sizes = F.coalesce("payload_bytes", "held")
    return records.join(few(holders, "payload-holders"), "refers_to", "left").withColumn("payload_bytes", sizes).drop("held")
