"""Jobs that file stories and remake models, on a few hand-written lines."""

from __future__ import annotations

import datetime as dt
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lines_helper import classes, line_table
from tallybayes.operators import evaluation, scoring, term_selection
from tallybayes.plans import inputs, models, topics, trends
from tallybayes.plans.workflow import fit_and_save
from tallybayes.sources import serving
from tallybayes.sources.lines import MODEL_LINE_SCHEMA, TOPIC_CODE_SCHEMA, documents

CODES = [
    ("CCAT", "Business", None, True), ("GCAT", "Society", None, True), ("MCAT", "Markets", None, True),
    ("RCAT", "Other", None, False), ("C1", "Firms", "CCAT", False), ("C2", "Deals", "CCAT", False),
    ("G1", "Sport", "GCAT", False),
]


@pytest.fixture
def tables(spark, tmp_path):
    """A folder of tables from lists of lines; saved models are {model_id: [lines]}."""

    def make(train, score=("CCAT a",), saved=None, landed=None):
        folder = str(tmp_path)
        line_table(spark, train, landed=landed).write.parquet(f"{folder}/train_lines.parquet")
        line_table(spark, score, first_id=1001).write.parquet(f"{folder}/score_lines.parquet")
        spark.createDataFrame(CODES, TOPIC_CODE_SCHEMA).write.parquet(f"{folder}/topic_codes.parquet")
        rows = [(m, 0, k, v) for m, lines in (saved or {}).items() for k, v in enumerate(lines, 1)]
        spark.createDataFrame(rows, MODEL_LINE_SCHEMA).write.parquet(f"{folder}/model_lines.parquet")
        return folder

    return make


def long_form(df) -> dict:
    return {(r.kind, r.term, r.label): r.n for r in df.collect()}


def test_all_topics(spark, tables):
    """CCAT is on every training story, MCAT on none; repeated labels count once."""
    folder = tables(["CCAT,CCAT,GCAT ball ball", "CCAT firm", "UNK ball"], ["x ball", "x firm firm", "x ..."])
    got = {(r.doc_id, r.label): (r.log_odds, r.assigned) for r in topics.assign_all_topics(spark, folder).collect()}
    ball = math.log(1 / 1) + math.log(3 / 4) - math.log(1 / 3)
    firm = 2 * (math.log(1 / 4) - math.log(2 / 3))
    assert got == {
        (1001, "CCAT"): (math.inf, True), (1002, "CCAT"): (math.inf, True),
        (1001, "MCAT"): (-math.inf, False), (1002, "MCAT"): (-math.inf, False),
        (1001, "GCAT"): (pytest.approx(ball), True), (1002, "GCAT"): (pytest.approx(firm), False),
    }


def test_subtopics(spark, tables):
    """A subtopic counts without a label beside it; a class without subtopics gives nulls."""
    train = ["CCAT,C1 firm", "C2;x deal deal", "C1,C1 firm staff", "MCAT shares shares", "GCAT,c1 ball"]
    folder = tables(train, ["x firm", "x shares", "x firm deal deal deal", "x ball"])
    got = {r.doc_id: (r.label, r.subtopic, r.log_score) for r in topics.classify_subtopics(spark, folder).collect()}
    one = math.log(2 / 3) + math.log(3 / 6)  # two stories of three, firm twice in three words, three terms
    assert got[1001] == ("CCAT", "C1", pytest.approx(one))
    assert got[1002] == ("MCAT", None, None)
    assert got[1003][:2] == ("CCAT", "C2") and got[1004] == ("GCAT", None, None)


@pytest.mark.parametrize("target", [0.5, 0.8, 0.99, 1.0])
def test_lowest_reliable_margin(spark, target):
    rng = random.Random(7)
    rows = [(rng.choice([0.0, math.inf, round(rng.expovariate(0.2), 1)]), rng.random() < 0.8) for _ in range(2000)]
    rows += [(100.0 + k % 3, k > 0) for k in range(200)]
    share = lambda m: sum(right for x, right in rows if x >= m) / sum(x >= m for x, _ in rows)
    expected = min((m for m, _ in rows if share(m) >= target), default=None)
    table = spark.createDataFrame(rows, "margin double, correct boolean").repartition(5)
    assert evaluation.lowest_reliable_margin(table, target).collect() == [(expected,)]
    assert evaluation.lowest_reliable_margin(table.limit(0), target).collect() == [(None,)]


def test_margins_and_suspects(spark):
    """Scores of minus infinity come from classes that were never trained."""
    none = -math.inf
    rows = [(1, "A", -1.0), (1, "B", -3.5), (2, "A", none), (2, "B", -9.0), (3, "A", none), (3, "B", none), (4, "A", -2.0)]
    scores = spark.createDataFrame(rows, "doc_id long, label string, log_score double")
    assert {tuple(r) for r in scoring.margins(scores).collect()} == {
        (1, "A", 2.5), (2, "B", math.inf), (3, "A", 0.0), (4, "A", math.inf)
    }
    labels = [(1, ["B", "Z", "B"]), (2, ["A"]), (3, ["B"]), (4, ["Z"])]
    docs = spark.createDataFrame(labels, "doc_id long, labels array<string>")
    assert {(r[0], tuple(r[1]), r[2], r[3]) for r in evaluation.suspect_labels(scores, docs).collect()} == {
        (1, ("B", "Z"), "A", 2.5), (2, ("A",), "B", math.inf), (3, ("B",), "A", 0.0)
    }


def test_telling_terms(spark, tables):
    """`ball` and `cup` tell equally much; the first in byte order stays. Common words go."""
    train = ["GCAT the ball cup", "GCAT the ball cup", "CCAT the firm", "CCAT,RCAT the firm", "UNK cup"]
    folder = tables(train)
    found = term_selection.document_counts(documents(inputs.train_lines(spark, folder)), classes(spark, ["GCAT", "CCAT"]))
    terms = term_selection.telling_terms(found, classes(spark, ["GCAT", "CCAT", "MCAT"]), 1)
    assert [r.term for r in terms.collect()] == ["ball"]
    assert long_form(models.compact_count_model(spark, folder, k=1)) == {
        ("term", "ball", "GCAT"): 2, ("tokens", None, "GCAT"): 2, ("tokens", None, "CCAT"): 0, ("tokens", None, "RCAT"): 0,
        ("docs", None, "GCAT"): 2, ("docs", None, "CCAT"): 2, ("docs", None, "RCAT"): 1,
        ("doc_total", None, None): 5, ("labels", None, None): 3, ("vocab", None, None): 1,
    }


def self_trained(lines: list[str]) -> tuple[Counter, dict]:
    """Term counts by class and the classes given, by plain loops until nothing changes."""
    docs = [(re.findall("[A-Z]CAT", line.split()[0]), line.split()[1:]) for line in lines]
    given: dict = {}
    while True:
        pairs = [(c, words) for labels, words in docs for c in labels]
        pairs += [(c, docs[k][1]) for k, c in given.items()]
        n = Counter((w, c) for c, words in pairs for w in words)
        size, held = Counter(c for c, words in pairs for _ in words), Counter(c for c, _ in pairs)
        vocabulary = len({w for w, _ in n})
        score = lambda words, c: math.log(held[c] / len(pairs)) + sum(
            math.log((n[w, c] + 1) / (size[c] + vocabulary)) for w in words
        )
        now = {k: max(sorted(held), key=lambda c: score(words, c)) for k, (labels, words) in enumerate(docs) if not labels}
        if now == given:
            return n, given
        given = now


def test_training_with_unlabelled_stories(spark, tables):
    """Words spread from labelled stories through unlabelled ones, round by round."""
    rng = random.Random(8)
    word = lambda topic: f"{topic}{min(19, int(rng.expovariate(0.15)))}"
    lines = [f"{label} " + " ".join(word(label[0]) for _ in range(4)) for label in ["CCAT", "GCAT"] * 4]
    for k in range(120):
        lines.append("UNK " + " ".join(f"{'CG'[k % 2]}{(k // 8 + rng.randrange(6)) % 30}" for _ in range(6)))
    counted, given = self_trained(lines)
    folder = tables(lines)
    got = long_form(models.train_with_unlabelled_lines(spark, folder))
    assert {(t, c): n for (kind, t, c), n in got.items() if kind == "term"} == dict(counted)
    assert got["docs", None, "CCAT"] + got["docs", None, "GCAT"] == len(lines) and len(set(given.values())) == 2


def test_without_unlabelled_stories_the_model_is_the_plain_one(spark, tables):
    folder = tables(["CCAT firm", "GCAT ball", "UNK ..."])
    plain = fit_and_save(spark, inputs.train_terms(spark, folder)).long_form()
    assert long_form(models.train_with_unlabelled_lines(spark, folder)) == long_form(plain)


SAVED = {
    1: ["CCAT\t3", "docCCAT\t1", "docTotal\t1", "labels\t1", "vocab\t2", "wfirmCCAT\t2", "wtheCCAT\t1", "wballGCAT\t0"],
    20: ["CCAT\t1", "GCAT\t5", "docCCAT\t1", "docGCAT\t2", "docTotal\t3", "vocab\t9", "wballGCAT\t5", "wfirmCCAT\t1", "cut"],
    3: ["GCAT\t5", "docGCAT\t2", "wballGCAT\t5"],
}


def test_combined_models(spark, tables):
    assert long_form(models.combine_saved_models(spark, tables(["CCAT a"], saved=SAVED))) == {
        ("term", "firm", "CCAT"): 3, ("term", "the", "CCAT"): 1, ("term", "ball", "GCAT"): 10,
        ("tokens", None, "CCAT"): 4, ("tokens", None, "GCAT"): 10, ("docs", None, "CCAT"): 2, ("docs", None, "GCAT"): 4,
        ("doc_total", None, None): 6, ("labels", None, None): 2, ("vocab", None, None): 3,
    }


def test_serving_model(spark, tables, tmp_path):
    """Model 3 has no totals and can't score; model 20 knows both words, the new one neither."""
    folder = tables(["MCAT shares"], ["GCAT ball", "CCAT firm", "CCAT ...", "UNK firm"], SAVED)
    service = f"{tmp_path}/service"
    serving.put_in_service(spark, fit_and_save(spark, inputs.train_terms(spark, folder)), service)
    got = {tuple(r) for r in models.choose_serving_model(spark, folder, service).collect()}
    assert got == {("new", 2, 0, 0.0, False), ("1", 2, 1, 0.5, False), ("20", 2, 2, 1.0, True), ("3", 2, None, None, False)}
    model = serving.in_service(spark, service)
    assert model.totals.first().asDict()["vocab_size"] == 9
    scores = scoring.score_documents(model, inputs.test_terms(spark, folder), classes(spark, ["CCAT", "GCAT"]))
    assert {(r.doc_id, r.label) for r in scoring.predict(scores).collect()} == {(1001, "GCAT"), (1002, "CCAT"), (1004, "CCAT")}
    with pytest.raises(FileNotFoundError):
        serving.in_service(spark, f"{tmp_path}/nothing")


def day(month: int, number: int) -> dt.datetime:
    return dt.datetime(2026, month, number, 12, tzinfo=dt.timezone.utc)


def test_model_update(spark, tables):
    """`cup` changes sides with the lines landed in April; `the` tells nothing."""
    train = ["CCAT cup firm", "GCAT ball", "GCAT cup cup cup the", "CCAT the the"]
    landed = [day(3, 1), day(3, 2), day(4, 2), day(4, 3)]
    folder = tables(train, ["x cup the", "x ball", "x firm"], landed=landed)
    got = [tuple(r) for r in models.explain_model_update(spark, folder).collect()]
    assert got == [(1001, "CCAT", "GCAT", ["cup"])]


def test_no_update_changes_nothing(spark, tables):
    folder = tables(["CCAT cup firm", "GCAT ball"], ["x cup the", "x ball"])
    assert models.explain_model_update(spark, folder).count() == 0


def test_trending_terms(spark, tables):
    """`Storm` rises in the week of 9 March (a Monday); the first week has nothing to compare with."""
    train = ["CCAT calm", "UNK calm sea", "UNK Storm Storm sea", "CCAT Storm", "UNK ...", "UNK Storm"]
    landed = [day(3, 2), day(3, 8), day(3, 9), day(3, 15), day(3, 10), day(4, 20)]
    folder = tables(train, ["..."], landed=landed)
    got = [tuple(r) for r in trends.trending_terms(spark, folder).collect()]
    assert got == [(dt.date(2026, 3, 9), 1, "Storm", 2, 0, round(2 * 4 * math.log(2), 6))]
