"""What a join may send to every executor."""

from __future__ import annotations

from tallybayes.llm import joins


def test_long_arrays_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "FEW", 10)
    rows = lambda n: joins.few(spark.range(3).selectExpr("id", f"sequence(1, {n}) AS places"), "rows")
    hinted = lambda df: "broadcast" in df._jdf.queryExecution().logical().toString()
    assert hinted(rows(2)) and not hinted(rows(4))
    assert hinted(joins.few(spark.range(10), "ids")) and not hinted(joins.few(spark.range(11), "ids"))
