"""The textbook example and the documented edge cases, with exact expected values."""

from __future__ import annotations

import math

import pytest

from lines_helper import classes, line_table
from tallybayes.operators import counts, scoring
from tallybayes.operators.model import EmptyModelError, build_model, check_not_empty
from tallybayes.sources.lines import documents

TRAIN = [
    "CCAT\tChinese Beijing Chinese",
    "CCAT\tChinese Chinese Shanghai",
    "CCAT\tChinese Macao",
    "MCAT\tTokyo Japan Chinese",
    "",
]
TEST = ["CCAT\tChinese Chinese Chinese Tokyo Japan"]
FOUR = ["CCAT", "ECAT", "GCAT", "MCAT"]


def _model(spark, values):
    return build_model(counts.train_term_counts(documents(line_table(spark, values))))


def _scores(spark, model, values, labels=FOUR, weighted=False):
    docs = documents(line_table(spark, values, first_id=101))
    weights = counts.label_multiplicity(docs) if weighted else None
    s = scoring.score_documents(
        model, counts.scoring_term_counts(docs), classes(spark, labels), doc_weights=weights
    )
    return {(r["doc_id"] - 100, r["label"]): r["log_score"] for r in s.collect()}


def test_training_counts(spark):
    tt = counts.train_term_counts(documents(line_table(spark, TRAIN)))
    got = {(r["doc_id"], r["label"], r["term"]): r["tf"] for r in tt.collect()}
    assert got == {
        (1, "CCAT", "Beijing"): 1, (1, "CCAT", "Chinese"): 2,
        (2, "CCAT", "Chinese"): 2, (2, "CCAT", "Shanghai"): 1,
        (3, "CCAT", "Chinese"): 1, (3, "CCAT", "Macao"): 1,
        (4, "MCAT", "Chinese"): 1, (4, "MCAT", "Japan"): 1, (4, "MCAT", "Tokyo"): 1,
    }


def test_model_statistics(spark):
    model = _model(spark, TRAIN)
    stats = {r["label"]: (r["n_tokens"], r["n_docs"]) for r in model.class_stats.collect()}
    assert stats == {"CCAT": (8, 3), "MCAT": (3, 1)}
    t = model.totals.first()
    assert (t["doc_total"], t["n_labels"], t["vocab_size"]) == (4, 2, 6)


def test_textbook_scores(spark):
    got = _scores(spark, _model(spark, TRAIN), TEST)
    assert got[(1, "CCAT")] == pytest.approx(-8.10769031284391, rel=1e-12)
    assert got[(1, "MCAT")] == pytest.approx(-8.90668134500126, rel=1e-12)
    assert got[(1, "ECAT")] == -math.inf
    assert got[(1, "GCAT")] == -math.inf


def test_cleaning_rules(spark):
    values = [
        "CCAT\tU.S. don't foo_bar 3.14",
        "CCAT\tA a",
        "CCAT\tcafé 東京",
        "CCAT\t--- ___",
        "CCAT\tx\x0by",
        "CCAT\tp q",
    ]
    tt = counts.train_term_counts(documents(line_table(spark, values)))
    got = {}
    for r in tt.collect():
        got.setdefault(r["doc_id"], set()).add(r["term"])
    assert got == {1: {"US", "dont", "foobar", "314"}, 2: {"A", "a"}, 3: {"caf"}, 5: {"x", "y"}, 6: {"pq"}}


def test_multi_label_training(spark):
    values = [
        "C15,CCAT,MCAT\toil price oil",
        "",
        "GCAT,GCAT\tvote",
        "E12\tignored words",
        "ECAT\t--- ___",
        "BOBCAT fur",
        " CCAT\tlost",
    ]
    model = _model(spark, values)
    stats = {r["label"]: (r["n_tokens"], r["n_docs"]) for r in model.class_stats.collect()}
    assert stats == {"BCAT": (1, 1), "CCAT": (3, 1), "GCAT": (2, 1), "MCAT": (3, 1)}
    t = model.totals.first()
    assert (t["doc_total"], t["n_labels"], t["vocab_size"]) == (4, 4, 4)
    got = _scores(spark, model, ["X oil"])
    assert got[(1, "CCAT")] == pytest.approx(math.log(3 / 28))
    assert got[(1, "MCAT")] == pytest.approx(math.log(3 / 28))
    assert got[(1, "GCAT")] == pytest.approx(math.log(1 / 24))
    assert got[(1, "ECAT")] == -math.inf
    best = scoring.predict(
        scoring.score_documents(
            model,
            counts.scoring_term_counts(documents(line_table(spark, ["X oil"]))),
            classes(spark, FOUR),
        )
    ).first()
    assert best["label"] == "CCAT"


@pytest.mark.parametrize("weighted", [False, True])
def test_scoring_edge_cases(spark, weighted):
    # Made-up test lines: the second label list and the unseen word Osaka exercise weighting
    # and unseen-term smoothing.
    values = [
        "CCAT\tChinese Tokyo",
        "CCAT,MCAT\tTokyo Japan Chinese Chinese Osaka",
        "UNK\tTokyo",
        "CCAT\tOsaka Osaka Osaka",
        "CCAT\t--- ___",
        "CCAT,ECAT,MCAT\tChinese Tokyo",
    ]
    got = _scores(spark, _model(spark, TRAIN), values, ["CCAT", "MCAT"], weighted)
    expected = {
        1: (-3.774037, -4.394449),
        2: (-19.511217, -17.813363) if weighted else (-9.899450, -9.599829),
        3: None if weighted else (-2.926739, -2.890372),
        4: (-8.204854, -7.977968),
        5: None,
        6: (-10.746748, -10.410759) if weighted else (-3.774037, -4.394449),
    }
    for doc, want in expected.items():
        if want is None:
            assert (doc, "CCAT") not in got
        else:
            assert got[(doc, "CCAT")] == pytest.approx(want[0], abs=1e-6)
            assert got[(doc, "MCAT")] == pytest.approx(want[1], abs=1e-6)


def test_empty_model_fails_clearly(spark):
    model = _model(spark, ["UNK\tno labels here", "", "   "])
    with pytest.raises(EmptyModelError):
        check_not_empty(model)
