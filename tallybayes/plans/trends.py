"""Words that suddenly rise in the news."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallybayes.functions import text
from tallybayes.operators.ranking import top_k
from tallybayes.plans import inputs
from tallybayes.sources.storage import materialize


def _monday(time: Column) -> Column:
    """Days from 1970-01-01 to the Monday of a time's UTC week."""
    day = F.floor(F.unix_micros(time) / F.lit(86_400_000_000)).cast("int")
    return day - F.pmod(day + 3, F.lit(7))


def _surprise(x: Column, m: Column, y: Column, before: Column) -> Column:
    """The log-likelihood ratio of x of m stories now and y of those before holding a term."""
    total = (m + before).cast("double")
    cells = [(x, m, x + y), (m - x, m, total - x - y), (y, before, x + y), (before - y, before, total - x - y)]
    parts = [F.when(o > 0, o * F.log(o * total / (row * column))).otherwise(0.0) for o, row, column in cells]
    return 2 * (parts[0] + parts[1] + parts[2] + parts[3])


def trending_terms(spark: SparkSession, data_dir: str, weeks: int = 4, k: int = 20) -> DataFrame:
    """(week, rank, term, n_docs, n_before, score): each week's ``k`` most surprising words.

    A word's share of the week's stories is compared with its share of the ``weeks`` before;
    only words that rose are listed. A story belongs to the week in which it was filed, or
    landed where that is unknown.
    """
    stories = inputs.train_docs(spark, data_dir).unionByName(inputs.score_docs(spark, data_dir))
    held = stories.select(
        _monday(F.coalesce("filed_at", "landed_at")).alias("monday"), F.array_distinct(text.terms("text")).alias("terms")
    )
    # the empty term stands for all stories that have one
    every = F.when(F.size("terms") > 0, F.concat("terms", F.array(F.lit(""))))
    words = held.select("monday", text.each(every).alias("term")).where(F.col("term").isNotNull())
    counted = words.groupBy("term", "monday").agg(F.count(F.lit(1)).alias("n_docs"))
    past = Window.partitionBy("term").orderBy("monday").rangeBetween(-7 * weeks, -1)  # a row for each week
    counted = materialize(
        counted.withColumn("n_before", F.coalesce(F.sum("n_docs").over(past), F.lit(0))), "words-by-week"
    )
    totals = counted.where("term = '' AND n_before > 0").select(
        "monday", F.col("n_docs").alias("m"), F.col("n_before").alias("before")
    )
    x, m, y, before = (F.col(c) for c in ("n_docs", "m", "n_before", "before"))
    risen = counted.where("term <> ''").join(F.broadcast(totals), "monday").where(x * before > y * m)
    scored = risen.withColumn("score", F.round(_surprise(x, m, y, before), 6))
    week = F.date_add(F.lit("1970-01-01").cast("date"), F.col("monday")).alias("week")
    return top_k(scored, ["monday"], [F.desc("score"), F.asc("term")], k).select(
        week, "rank", "term", "n_docs", "n_before", "score"
    )


# Reference SQL (DuckDB) for the job above, over the input tables registered as views.
TRENDING_TERMS_SQL = f"""
WITH stories AS (
    SELECT date_trunc('week', coalesce(filed_at, landed_at) AT TIME ZONE 'UTC')::DATE AS week,
           list_distinct({inputs.TERMS_OF_TEXT_SQL}) AS terms
    FROM (SELECT * FROM ({inputs.TRAIN_DOCS_SQL}) a UNION ALL SELECT * FROM ({inputs.SCORE_DOCS_SQL}) b) d
    WHERE len({inputs.TERMS_OF_TEXT_SQL}) > 0
),
sizes AS (SELECT week, count(*) AS m FROM stories GROUP BY week),
held AS (SELECT week, term, count(*) AS x FROM (SELECT week, unnest(terms) AS term FROM stories) s GROUP BY ALL),
compared AS (
    SELECT h.week, h.term, h.x, s.m,
           coalesce((SELECT sum(x) FROM held p WHERE p.term = h.term AND p.week < h.week AND p.week >= h.week - 28), 0) AS y,
           (SELECT sum(m) FROM sizes p WHERE p.week < h.week AND p.week >= h.week - 28) AS b
    FROM held h JOIN sizes s USING (week)
),
cells AS (
    SELECT *, unnest([
        {{'o': x, 'e': m * (x + y) / (m + b)}}, {{'o': m - x, 'e': m * (m + b - x - y) / (m + b)}},
        {{'o': y, 'e': b * (x + y) / (m + b)}}, {{'o': b - y, 'e': b * (m + b - x - y) / (m + b)}}
    ]) AS c FROM compared WHERE b > 0 AND x * b > y * m
),
scored AS (
    SELECT week, term, x, y, round(2 * sum(CASE WHEN c.o > 0 THEN c.o * ln(c.o / c.e) ELSE 0 END), 6) AS score
    FROM cells GROUP BY week, term, x, y
)
SELECT * FROM (
    SELECT week, row_number() OVER (PARTITION BY week ORDER BY score DESC, term) AS rank, term,
           x AS n_docs, y::BIGINT AS n_before, score FROM scored
) r WHERE rank <= 20
"""
