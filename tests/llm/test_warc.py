"""Archives read back give the pages that were written; damage stays where it is."""

from __future__ import annotations

import gzip
import hashlib
import io
import random

import pytest
from pyspark.sql import functions as F

from tallybayes.llm import warc
from tallybayes.sources.storage import new_run_dir

DATE = "2026-01-31T00:00:00Z"
SCHEMA = "id long, uri string, payload string"


def pages() -> list[tuple]:
    rng = random.Random(4)
    noise = "".join(chr(rng.choice([10, 13, 65, 233, 0x4E00])) for _ in range(900_000))
    texts = ["", None, "a", "é" * 500, "x" * 999, "y" * 1000, "\r\n\r\n" * 400, noise, "WARC/1.1\r\n\r\n" * 100]
    return [(k, f"http://site/é {k}\n", texts[k % len(texts)]) for k in range(40)] + [(90, None, "y" * 1000)]


def round_trip(spark, table):
    folder = f"{new_run_dir(spark, 'warc')}/pages"
    warc.write_archives(warc.with_copies(table, 1000), folder, DATE)
    return folder, warc.read_archives(spark, folder, with_payload=True)


def test_round_trip(spark):
    rows = pages()
    folder, records = round_trip(spark, spark.createDataFrame(rows, SCHEMA).repartition(3))
    payload = {i: (text or "").encode() for i, _, text in rows}
    holder = {i: max(j for j in payload if payload[j] == p) if len(p) >= 1000 else i for i, p in payload.items()}
    found = {int(r.record_id[10:-1]): r for r in records.collect()}
    assert found.keys() == payload.keys() and all(r.intact for r in found.values())
    for i, record in found.items():
        assert record.payload_digest == hashlib.sha1(payload[i]).hexdigest()
        assert record.payload == (payload[i] if holder[i] == i else None)
        assert record.refers_to == (None if holder[i] == i else f"<urn:page:{holder[i]}>")
        assert record.record_type == ("response" if holder[i] == i else "revisit")
        assert "\n" not in record.target_uri and " " not in record.target_uri
    sizes = {int(r.record_id[10:-1]): r.payload_bytes for r in warc.with_payload_sizes(records).collect()}
    assert sizes == {i: len(p) for i, p in payload.items()}


def test_one_gzip_member_for_each_record(spark):
    """Any tool that reads gzip can enter an archive at a record's place."""
    folder, records = round_trip(spark, spark.createDataFrame(pages(), SCHEMA).coalesce(1))
    rows = records.orderBy("place").collect()
    with open(f"{folder.removeprefix('file:')}/{rows[0].archive}", "rb") as file:
        data = file.read()
    for row, end in zip(rows, [*(r.place for r in rows[1:]), len(data)]):
        assert gzip.decompress(data[row.place : end]).startswith(b"WARC/1.1\r\nWARC-Type: ")


def read(data: bytes) -> list[dict]:
    import pyarrow as pa

    return list(warc.Reader(pa.PythonFile(io.BytesIO(data), mode="r")).records(keep=True))


@pytest.mark.parametrize("size", [10, 400_000])
def test_damaged_records_are_passed_over(size):
    """The bytes are corrupted on purpose."""
    rng = random.Random(5)
    texts = [rng.randbytes(size) for _ in range(3)]
    parts = [warc._record(k, "u", text, None, DATE) for k, text in enumerate(texts)]
    cut = len(parts[1]) // 2
    broken = parts[1][:cut] + b"\0" * 9 + parts[1][cut + 9 :]
    for data in (parts[0] + broken + parts[2], parts[0] + parts[1][:cut] + parts[2], parts[0] + b"junk" + parts[2]):
        found = read(data)
        assert [r["intact"] for r in found] == [True, False, True]
        assert [r.get("payload") for r in found] == [texts[0], None, texts[2]]
        assert found[1]["place"] == len(parts[0])
    assert [r["intact"] for r in read(parts[0] + parts[1][:cut])] == [True, False]


def test_wrong_digest():
    """A payload that was changed, and compressed anew, no longer matches its digest."""
    record = gzip.decompress(warc._record(1, "u", b"payload", None, DATE)).replace(b"payload", b"pay1oad")
    assert [(r["intact"], r["payload"]) for r in read(gzip.compress(record))] == [(False, b"pay1oad")]


def test_odd_rows(spark):
    long_one = "z" * 2000
    rows = [(1, "u", long_one), (1, "u", long_one), (None, "u", long_one), (0, "u", long_one), (None, None, None)]
    table = spark.createDataFrame(rows, SCHEMA).withColumn("refers_to", F.lit("x")).withColumn("digest", F.lit(1))
    _, records = round_trip(spark, table)
    got = sorted((r.record_id, r.record_type, r.refers_to or "") for r in records.collect())
    one = "<urn:page:1>"
    assert got == [
        ("<urn:page:0>", "revisit", one), (one, "response", ""), (one, "response", ""),
        ("<urn:page:>", "response", ""), ("<urn:page:>", "revisit", one),
    ]
    _, records = round_trip(spark, table.limit(0))
    assert records.count() == 0 and warc.with_payload_sizes(records).count() == 0
