"""What the jobs shuffle: ids and sums, not the texts of all lines or the terms of all documents."""

import re

import pytest
from lines_helper import line_table
from tallybayes.operators import asof, counts, scoring
from tallybayes.operators.model import build_model
from tallybayes.sources import lines as line_source


def shuffled(df, capsys) -> list[str]:
    """The shuffles of a plan, with the columns that they move."""
    capsys.readouterr()
    df.explain("formatted")
    return [n for n in capsys.readouterr().out.split("\n\n") if ") Exchange\n" in n]


def test_lines_without_copies_are_not_shuffled(spark, capsys):
    docs = line_source.documents(line_table(spark, ["CCAT a", "MCAT b", ""]))
    assert not shuffled(docs, capsys)
    assert docs.count() == 2


@pytest.mark.parametrize("few", [0, 10])
def test_copies_count_once(spark, monkeypatch, few):
    monkeypatch.setattr(line_source, "FEW", few)
    lines = line_table(spark, ["CCAT a", "MCAT b", "GCAT c"])
    twice = lines.union(lines.where("line_id = 2")).union(lines.where("line_id = 2"))
    assert sorted(r["text"] for r in line_source.documents(twice).collect()) == ["a", "b", "c"]
    left = line_source.without_lines(twice, lines.where("line_id <> 2"))
    assert [r["line_id"] for r in left.collect()] == [2, 2, 2]


def test_small_model_goes_to_the_terms(spark, monkeypatch, capsys):
    model = build_model(counts.train_term_counts(line_source.documents(line_table(spark, ["CCAT a b", "MCAT b c c"]))))
    terms = counts.scoring_term_counts(line_source.documents(line_table(spark, ["x a b b", "x c d"])))
    near = scoring.score_documents(model, terms)
    assert not [n for n in shuffled(near, capsys) if re.search(r"\bcounts#", n)]
    monkeypatch.setattr(scoring, "SMALL_MODEL", 0)
    far = scoring.score_documents(model, terms)
    as_dict = lambda df: {(r["doc_id"], r["label"]): r["log_score"] for r in df.collect()}
    assert as_dict(near) == pytest.approx(as_dict(far))


def test_asof_scores_clean_each_text_once(spark, capsys):
    docs = line_source.documents(line_table(spark, ["CCAT a b", "MCAT b c c"]))
    scores = asof.asof_scores(docs, docs, ["CCAT", "MCAT"])
    capsys.readouterr()
    scores.explain("formatted")
    plan = capsys.readouterr().out
    assert "regexp_" not in plan and "split(" not in plan
