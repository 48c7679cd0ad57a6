"""Spans against Python's regular expressions. All credentials here are made up for the test."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from tallybayes.llm import secret_ledger as sl
from tallybayes.sources.storage import new_run_dir

ASSIGN = re.compile(
    r"""((?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|passwd|secret|[tT][oO][kK][eE][nN]|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)


def spans(text: str) -> list:
    out = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    out += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    out += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [("assign access hex".split()[k], a, b) for a, k, b in sorted(out)]


@pytest.fixture
def folder(spark):
    return new_run_dir(spark, "ledger-test")


def found(versions, folder, rules=sl.RULES) -> dict:
    return {
        r.path: [(f.kind, f.start, f.end) for f in r.findings]
        for r in sl.findings(versions, folder, rules).collect()
    }


def test_spans_equal_plain_search(spark, folder):
    rng = random.Random(5)
    parts = ["é😀 ", "Token = 'abcdef9", "secret=token:abcdefgh", "password: x", "AKIA" + "Q" * 16, "AKIAZZ", "\n"]
    parts += ["0123456789abcdef" * 2, "deadbeef", "TOKEN='AKIA" + "7" * 20, "api_key  =  \"k9-._=/+\"", "x"]
    texts = {i: "".join(rng.choices(parts, k=rng.randrange(12))) for i in range(200)} | {900: None, 901: ""}
    versions = spark.createDataFrame(list(texts.items()), "path long, text string")
    sl.scan_versions(versions, folder)
    assert found(versions, folder) == {i: spans(t or "") for i, t in texts.items()}


def test_only_unseen_texts_and_rule_versions_are_scanned(spark, folder):
    rows = [("a", "ghp_" + "a1B" * 12), ("b", "plain"), ("c", "plain"), (None, "plain")]
    versions = spark.createDataFrame(rows, "path string, text string").withColumn("blob", F.lit(1))
    sl.scan_versions(versions, folder)
    ledger = sl.read_ledger(spark, folder)
    assert ledger.count() == 2
    sl.scan_versions(versions.union(versions), folder)
    assert sl.read_ledger(spark, folder).count() == 2
    newer = (*sl.RULES[:-1], sl.Rule("chat_token", "pl[a]in", version=2))
    sl.scan_versions(versions, folder, newer)
    last = sl.read_ledger(spark, folder).where(F.size("scanned") == 1).select("scanned").distinct().collect()
    assert [r.scanned for r in last] == [["chat_token@2"]]
    assert found(versions, folder, newer)["c"] == [("chat_token", 0, 5)]
    assert found(versions, folder)["c"] == [] and found(versions, folder)["a"] == [("host_token", 0, 40)]


def test_no_rows(spark, folder):
    none = spark.createDataFrame([], "path long, text string")
    sl.scan_versions(none, folder)
    assert found(none, folder) == {}


def test_very_long_texts(spark, folder):
    """Half-finished secrets of a megabyte, and a key header with very many words."""
    header = "-----BEGIN " + "RSA " * 20_000
    texts = {
        1: header, 2: header + "PRIVATE KEY-----", 3: "token=" + "a1" * 500_000, 4: "AKIA" + "Q" * 1_000_000,
        5: "eyJ" + "Z" * 1_000_000, 6: "token" + " " * 1_000_000, 7: "-----BEGIN PRIVATE KEY-----",
    }
    versions = spark.createDataFrame(list(texts.items()), "path long, text string")
    sl.scan_versions(versions, folder)
    got = found(versions, folder)
    whole = {i: ("private_key", 0, len(texts[i])) for i in (2, 7)}
    assert got[2] == [whole[2]] and got[7] == [whole[7]] and got[1] == got[5] == got[6] == []
    assert got[3][0] == ("assign", 0, len(texts[3])) and got[4][0] == ("access", 0, len(texts[4]))


def test_scans_that_overlap_report_findings_once(spark, folder):
    """Two ledgers of the same text in one folder stand for two scans at the same time."""
    versions = spark.createDataFrame([(1, "token=abcdef1")], "path long, text string")
    other = new_run_dir(spark, "ledger-test")
    for each in (folder, other):
        sl.scan_versions(versions, each)
    sl.read_ledger(spark, other).write.parquet(f"{folder}/scan-{"0" * 12}")
    assert sl.read_ledger(spark, folder).count() == 2 and found(versions, folder) == {1: [("assign", 0, 13)]}
