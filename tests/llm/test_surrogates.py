"""Replaced texts keep form, coreference and distinctness. All people, addresses and numbers
here are made up for the test."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from tallybayes.llm import surrogates as s


def replaced(docs, key="k") -> dict:
    return {r.doc_id: r.text for r in s.replace_entities(docs, key).collect()}


def test_kinds_format_and_coreference(make_docs):
    texts = {
        1: "Write to ana.21@mail7.example.com or ANA.21@MAIL7.EXAMPLE.COM, +1 (017) 555-7713.",
        2: "ana.21@mail7.example.com from 97.51.17.173 paid with 9807915762804490, 9807-9157-6280-4490",
        3: "Mrs. Edith Stone met Mr Ronald Stone and Dr. Stone; Госпожа Инна Белова came.",
        4: "Clean: 12, 3.14, v1.2.3, token24be64439e3e49cf46b2d7c90f3602a3d0b907ff and 2024-01-02.",
        5: None,
        6: "",
    }
    got = replaced(make_docs(texts))
    mail = re.match(r"Write to ([a-z]{3}\.\d\d@[a-z]{4}\d\.example\.\w+) or (\S+), \+1 \(\d{3}\) \d{3}-\d{4}\.$", got[1])
    assert mail and mail[2] == mail[1].upper() and mail[1] != "ana.21@mail7.example.com"
    second = re.match(r"(\S+) from (\d+\.\d+\.\d+\.\d+) paid with (\d{16}), ([\d-]{19})$", got[2])
    assert second[1] == mail[1] and second[2] != "97.51.17.173"
    assert second[3] == second[4].replace("-", "") != "9807915762804490"
    names = re.match(r"Mrs\. (\w+) (\w+) met Mr (\w+) (\w+) and Dr\. (\w+); Госпожа (\w+) (\w+) came\.", got[3])
    assert names[1] in s.GIVEN["female", "latin"] and names[3] in s.GIVEN["male", "latin"]
    assert names[2] == names[4] == names[5] != "Stone" and names[6] in s.GIVEN["female", "cyrillic"]
    assert re.fullmatch("[А-Яа-яё]+", names[7]) and [got[k] for k in (4, 5, 6)] == [texts[k] for k in (4, 5, 6)]
    assert replaced(make_docs(texts), "other")[2] != got[2] == replaced(make_docs(texts))[2]


def test_whole_names_and_bare_mentions(make_docs):
    texts = {
        1: "Mrs. Edith Stone left. Stone said Edith's Stonework was fine.",
        2: "Mr. McDonald, Mr. Smith-Jones, Mr. O'Brien and Mrs. Anna Maria Stone met Dr. J. Stone's aunt.",
        3: "Stone is hard.",
    }
    got = replaced(make_docs(texts))
    first = re.fullmatch(r"Mrs\. ([\w-]+) (\w+) left\. (\w+) said ([\w-]+)'s Stonework was fine\.", got[1])
    assert first[2] == first[3] != "Stone" and first[1] == first[4] != "Edith"
    second = re.fullmatch(r"Mr\. (\w+), Mr\. (\w+), Mr\. (\w+) and Mrs\. ([\w-]+) ([\w-]+) (\w+) met Dr\. J\. (\w+)'s aunt\.", got[2])
    assert second[6] == second[7] == first[2] and got[3] == texts[3]
    assert not re.search("Donald|Smith|Jones|Brien|Anna|Stone", got[2])


def test_distinct_entities_stay_distinct(make_docs):
    """200 given names from a list of 16, so most first draws collide."""
    syllables = [a + b for a in ("ka", "lo", "mi", "ne", "pu") for b in "bcdfghjklmnpqrstvwxyz"]
    names = [x.capitalize() + y for x in syllables for y in ("an", "en")][:200]
    got = replaced(make_docs({i: f"Mr. {n} Stone." for i, n in enumerate(names)}))
    assert len(set(got.values())) == 200 and not {t.split()[1] for t in got.values()} & set(names)


def test_very_long_entities(make_docs):
    texts = {
        1: "Mr. " + "Abc " * 1500 + "left", 2: "a@b" + ".co" * 20_000, 3: "x" * 1_000_000 + "@", 4: "1 " * 500_000,
        5: "Mr. " + "A. " * 20_000,
    }
    got = replaced(make_docs(texts))
    assert "Abc" not in got[1] and got[1].endswith(" left") and not got[2].startswith("a@b.co")
    assert got[3] == texts[3] and got[4] == texts[4]


def test_address_that_begins_with_a_name(make_docs):
    got = replaced(make_docs({1: "Mr. O'Brien wrote from O'Brien@acme-corp.com and Ünal@acme-corp.com, Mrs. Ünal too."}))
    assert "Brien" not in got[1] and "acme" not in got[1] and got[1].count("@") == 2


def test_odd_rows(make_docs):
    docs = make_docs([(1, "a@b.co"), (1, "a@b.co"), (None, "a@b.co x")]).withColumn("row", F.lit(1))
    rows = s.replace_entities(docs.withColumn("kind", F.lit("x")), "k").collect()
    assert len(rows) == 3 and len({r.text.split()[0] for r in rows}) == 1
    assert {r.n_replaced for r in rows} == {1} and s.replace_entities(docs.limit(0), "k").count() == 0
