"""Laws the results must obey, checked on the small tables and on rows built here."""

from __future__ import annotations

import datetime as dt
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from lines_helper import line_table
from tallybayes.functions import text
from tallybayes.operators import counts, model as model_ops, scoring, sketches
from tallybayes.operators.numbering import number_rows
from tallybayes.plans import classify, evaluate, inputs, profiles, training
from tallybayes.sources import lines as line_source
from tallybayes.sources import model_store, saved_model, storage


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def fitted(spark, small):
    return training.fitted_model(spark, small)


def test_priors_sum_to_one_over_trained_labels(spark, fitted):
    total = model_ops.class_priors(fitted).agg(F.sum("prior")).first()[0]
    assert total == pytest.approx(1.0, abs=1e-12)


def test_likelihoods_sum_to_one_per_class(spark, fitted):
    vocab = model_ops.vocabulary(fitted.term_class).select("term")
    labels = fitted.class_stats.select("label")
    lik = scoring.term_likelihoods(fitted, vocab, labels)
    sums = lik.groupBy("label").agg(F.sum(F.exp("log_likelihood")).alias("s")).collect()
    assert sums
    for row in sums:
        assert row["s"] == pytest.approx(1.0, abs=1e-9)


def test_scores_do_not_depend_on_partitioning(spark, small):
    base = classify.scores(spark, small).collect()
    train = inputs.train_lines(spark, small).repartition(13)
    test = inputs.score_lines(spark, small).repartition(7)
    model = model_ops.build_model(counts.train_term_counts(line_source.documents(train)))
    again = scoring.score_documents(
        model,
        counts.scoring_term_counts(line_source.documents(test)),
        inputs.scored_classes(spark, small),
    ).collect()
    assert_same_rows(again, base, "repartitioned scores")


def test_text_model_round_trip_gives_same_scores(spark, small, fitted):
    text_lines = saved_model.model_text_lines(fitted)
    as_table = text_lines.select(
        F.lit(7).cast("long").alias("model_id"),
        F.lit(0).alias("shard"),
        F.monotonically_increasing_id().alias("line_no"),
        "value",
    )
    reloaded = saved_model.load_model(as_table, 7)
    test_terms = inputs.test_terms(spark, small)
    classes = inputs.scored_classes(spark, small)
    a = scoring.score_documents(fitted, test_terms, classes).collect()
    b = scoring.score_documents(reloaded, test_terms, classes).collect()
    assert_same_rows(b, a, "reloaded model")


def test_text_model_rejects_long_labels(spark):
    model = model_ops.build_model(
        counts.train_term_counts(line_source.documents(line_table(spark, ["CCAT\tok"])))
    )
    bad = model_ops.CountModel(
        model.term_class, model.class_stats.withColumn("label", F.lit("LONGLABEL")), model.totals
    )
    with pytest.raises(ValueError):
        saved_model.model_text_lines(bad)


def test_number_rows_matches_sorting(spark):
    rng = random.Random(5)
    rows = [(f"f{rng.randrange(7)}", rng.randrange(1000), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "path string, pos long, id long").repartition(11)
    got = number_rows(df, ["path", "pos", "id"], "n", num_partitions=9).collect()
    expected = {r[2]: i + 1 for i, r in enumerate(sorted(rows))}
    assert {r["id"]: r["n"] for r in got} == expected


def test_terms_are_counted_inside_each_document(spark):
    lines = line_table(spark, ["CCAT,GCAT,CCAT\tb a b", "GCAT\tc", "none\td d", "CCAT\t ."])
    docs = line_source.documents(lines)
    by_label, by_doc = counts.train_term_counts(docs), counts.scoring_term_counts(docs)
    assert sorted(map(tuple, by_label.collect())) == [
        (1, "CCAT", "a", 2), (1, "CCAT", "b", 4), (1, "GCAT", "a", 1), (1, "GCAT", "b", 2), (2, "GCAT", "c", 1)
    ]
    assert sorted(map(tuple, by_doc.collect())) == [(1, "a", 1), (1, "b", 2), (2, "c", 1), (3, "d", 2)]
    # no aggregation of term rows, which would hold those of all documents and spill
    steps = lambda df: df._jdf.queryExecution().optimizedPlan().toString().count("Aggregate")
    assert steps(by_label) == steps(by_doc) == steps(docs)


def test_approximations_stay_within_bounds(spark, small):
    docs = inputs.train_docs(spark, small)
    model = model_ops.build_model(counts.train_term_counts(docs))
    exact_v = model.totals.first()["vocab_size"]
    est_v = sketches.approx_vocabulary_size(docs).first()["vocab_estimate"]
    assert abs(est_v - exact_v) <= 0.05 * exact_v

    exact = {r["label"]: r["c"] for r in model.term_class.groupBy("label").agg(F.count("*").alias("c")).collect()}
    for r in sketches.approx_distinct_terms_per_label(docs).collect():
        assert abs(r["distinct_estimate"] - exact[r["label"]]) <= 0.05 * exact[r["label"]]

    totals = sorted(
        ((r["total"], r["term"]) for r in model_ops.vocabulary(model.term_class).collect()), reverse=True
    )
    t100 = totals[99][0]
    true_total = {term: tot for tot, term in totals}
    top = sketches.approx_top_terms(docs).collect()
    assert len({r["term"] for r in top}) == 100
    for r in top:
        assert abs(r["est"] - true_total[r["term"]]) <= 0.01 * true_total[r["term"]]
        assert true_total[r["term"]] >= 0.99 * t100
    returned = {r["term"] for r in top}
    assert all(term in returned for tot, term in totals if tot > 1.01 * t100)


def test_length_quantiles_rank_within_one_percent(spark, small):
    docs = inputs.train_docs(spark, small)
    lengths = sorted(
        r["n"] for r in docs.select(F.size(text.terms("text")).alias("n")).where("n > 0").collect()
    )
    q = sketches.approx_length_quantiles(docs.select(F.size(text.terms("text")).alias("len"))).first()
    for target, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
        share = sum(1 for x in lengths if x <= q[col]) / len(lengths)
        assert abs(share - target) <= 0.01 or (
            sum(1 for x in lengths if x < q[col]) / len(lengths) <= target <= share
        )


def test_resumed_workflow_equals_uninterrupted(spark, small):
    from tallybayes.plans.workflow import STAGES, train_and_score

    args = (
        inputs.train_lines(spark, small),
        inputs.score_lines(spark, small),
        inputs.scored_classes(spark, small),
    )
    full_dir = storage.new_run_dir(spark, "uninterrupted")
    full = train_and_score(spark, *args, full_dir).collect()
    for stop in STAGES[:-1]:
        out = storage.new_run_dir(spark, f"resumed-{stop}")
        train_and_score(spark, *args, out, stop_after=stop)
        # A stopped attempt of the next stage: a folder no reader may ever open.
        spark.range(3).write.parquet(f"{out}/never-published.attempt-0")
        log = []
        resumed = train_and_score(spark, *args, out, log=log).collect()
        assert_same_rows(resumed, full, f"resumed after {stop}")
        assert ("skipped", f"{out}/train_terms") in log
        for stage in ("train_terms", "test_terms", "term_groups"):
            a = spark.read.parquet(f"{out}/{stage}").collect()
            b = spark.read.parquet(f"{full_dir}/{stage}").collect()
            assert_same_rows(a, b, f"{stage} after {stop}")


def test_model_store_merge_is_idempotent(spark, small):
    lines = inputs.train_lines(spark, small)
    store = storage.new_run_dir(spark, "store")
    early = lines.where(F.col("line_id") % 2 == 0)
    model_store.update(spark, store, early)
    v = model_store.update(spark, store, lines)
    again = model_store.update(spark, store, lines)
    assert again == v
    merged = model_store.read_version(spark, store, v)[0].long_form().collect()
    twice = model_store.read_version(spark, store, again)[0].long_form().collect()
    rebuilt = model_ops.build_model(inputs.train_terms(spark, small)).long_form().collect()
    assert_same_rows(merged, rebuilt, "merged model")
    assert_same_rows(twice, rebuilt, "merged twice")


def test_scoring_plan_stays_in_the_jvm(spark, small):
    plan = classify.scores(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_numbering_has_no_single_partition_window(spark, small):
    df = training.number_documents(spark, small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan or "Window" not in plan.split("SinglePartition")[1][:400]


def test_near_duplicates_against_exact_jaccard(spark):
    from tallybayes.operators.near_duplicates import near_duplicate_groups, shingles

    rng = random.Random(11)
    words = [f"w{i}" for i in range(400)]
    stories = []
    for base in range(6):
        text_words = [rng.choice(words) for _ in range(60)]
        stories.append(" ".join(text_words))
        edited = list(text_words)
        edited[rng.randrange(60)] = "edited"
        stories.append(" ".join(edited))
    for _ in range(6):
        stories.append(" ".join(rng.choice(words) for _ in range(60)))
    stories.append(stories[0])
    docs = spark.createDataFrame([(i + 1, s) for i, s in enumerate(stories)], "doc_id long, text string")
    groups = {r["doc_id"]: r["group_id"] for r in near_duplicate_groups(docs, threshold=0.8).collect()}
    sets = {r["doc_id"]: set(r["shingles"]) for r in shingles(docs).collect()}

    def jac(a, b):
        return len(sets[a] & sets[b]) / len(sets[a] | sets[b])

    ids = sorted(sets)
    for i in ids:
        for j in ids:
            if i < j and jac(i, j) >= 0.9:
                assert groups.get(i) is not None and groups.get(i) == groups.get(j)
            if i < j and jac(i, j) < 0.3 and i in groups and j in groups:
                assert groups[i] != groups[j] or any(
                    jac(i, k) >= 0.5 and jac(k, j) >= 0.5 for k in ids
                )


def test_near_duplicates_just_above_the_threshold(spark):
    """200 pairs of stories at a Jaccard similarity of 58 / 70, with a threshold of 0.8."""
    from tallybayes.operators.near_duplicates import near_duplicate_groups

    stories = []
    for pair in range(200):
        words = [f"p{pair}w{i}" for i in range(66)]
        stories.append((2 * pair, " ".join(words)))
        words[20], words[40] = "edited", "changed"
        stories.append((2 * pair + 1, " ".join(words)))
    docs = spark.createDataFrame(stories, "doc_id long, text string")
    rows = near_duplicate_groups(docs, threshold=0.8).collect()
    assert {(r.doc_id, r.group_id, r.n_docs) for r in rows} == {(i, i - i % 2, 2) for i in range(400)}


def test_near_duplicates_beside_a_smaller_story(spark):
    """Two near copies are found in a bucket whose smallest story is like neither."""
    from tallybayes.operators.near_duplicates import near_duplicate_groups, shingles, signatures

    stories = []
    for k in range(0, 90, 3):
        words = [f"s{k}w{i}" for i in range(66)]
        stories += [(k, " ".join(words[:40])), (k + 1, " ".join(words)), (k + 2, " ".join([*words[:-1], "edited"]))]
    docs = spark.createDataFrame(stories, "doc_id long, text string")
    sets = shingles(docs).select("doc_id", F.transform("shingles", lambda s: F.xxhash64(s)).alias("shingles"))
    sig = {r.doc_id: r.sig for r in signatures(sets, 1).collect()}
    groups = {r.doc_id: r.group_id for r in near_duplicate_groups(docs, 0.8, bands=1, rows=1).collect()}
    assert any(sig[k] == sig[k + 1] == sig[k + 2] for k in range(0, 90, 3))
    want = {k + i: k + 1 for k in range(0, 90, 3) if sig[k + 1] == sig[k + 2] for i in (1, 2)}
    assert groups == want


def test_text_files_end_to_end(spark, tmp_path):
    from tallybayes.sources import text_files

    train_dir = tmp_path / "train"
    train_dir.mkdir()
    # Made-up story lines: the textbook example split over two files.
    (train_dir / "a.txt").write_text("CCAT\tChinese Beijing Chinese\n\nCCAT\tChinese Chinese Shanghai\n\n")
    (train_dir / "b.txt").write_text("CCAT\tChinese Macao\nMCAT\tTokyo Japan Chinese\n")
    (tmp_path / "test.txt").write_text("CCAT\tChinese Chinese Chinese Tokyo Japan\n")
    train = text_files.read_text_lines(spark, str(train_dir))
    rows = sorted((r["file_path"].split("/")[-1], r["line_no"], r["line_id"]) for r in train.collect())
    assert [(f, n) for f, n, _ in rows] == [("a.txt", 1), ("a.txt", 2), ("b.txt", 1), ("b.txt", 2)]
    assert [i for _, _, i in rows] == [1, 2, 3, 4]

    model = model_ops.build_model(counts.train_term_counts(line_source.documents(train)))
    out = storage.new_run_dir(spark, "text-files")
    text_files.save_model(model, f"{out}/model.txt", fmt="text")
    text_files.save_model(model, f"{out}/model.parquet")
    test_docs = line_source.documents(text_files.read_text_lines(spark, str(tmp_path / "test.txt")))
    classes = spark.createDataFrame([("CCAT",), ("MCAT",)], "label string")
    for fmt, path in (("text", f"{out}/model.txt"), ("parquet", f"{out}/model.parquet")):
        loaded = text_files.load_model(spark, path, fmt)
        scores = scoring.score_documents(loaded, counts.scoring_term_counts(test_docs), classes)
        got = {r["label"]: r["log_score"] for r in scores.collect()}
        assert got["CCAT"] == pytest.approx(-8.10769031284391, rel=1e-12)
        assert got["MCAT"] == pytest.approx(-8.90668134500126, rel=1e-12)
    text_files.write_scores(scores, f"{out}/scores.txt", fmt="text")
    lines = sorted(r["value"] for r in spark.read.text(f"{out}/scores.txt").collect())
    assert [line.split("\t")[0] for line in lines] == ["CCAT:1", "MCAT:1"]
    assert float(lines[0].split("\t")[1]) == pytest.approx(-8.10769031284391, rel=1e-12)


def test_asof_scores_match_a_model_per_document(spark):
    import datetime as dt

    from tallybayes.operators.asof import asof_scores

    base_time = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
    rng = random.Random(3)
    vocab = ["oil", "price", "vote", "bank", "rate", "game", "goal", "Oil"]
    heads = ["CCAT", "MCAT", "GCAT", "CCAT,MCAT", "ECAT", "UNK"]
    train_vals, train_times = [], []
    for i in range(40):
        train_vals.append(f"{rng.choice(heads)}\t" + " ".join(rng.choice(vocab) for _ in range(5)))
        # Several lines share a landing instant, as a bulk delivery would.
        train_times.append(base_time + dt.timedelta(minutes=37 * (i // 3)))
    score_vals, score_times = [], []
    for i in range(12):
        score_vals.append("X\t" + " ".join(rng.choice(vocab + ["unseen"]) for _ in range(4)))
        score_times.append(base_time + dt.timedelta(minutes=37 * (i * 1.1) - 20))
    train = line_table(spark, train_vals, landed=train_times)
    score = line_table(spark, score_vals, first_id=1001, landed=score_times)
    labels = ["CCAT", "ECAT", "GCAT", "MCAT"]
    classes = spark.createDataFrame([(c,) for c in labels], "label string")

    expected = []
    for doc_id, t in zip(range(1001, 1013), score_times):
        earlier = train.where(F.col("landed_at") < F.lit(t))
        model = model_ops.build_model(counts.train_term_counts(line_source.documents(earlier)))
        if not earlier.count():
            continue
        doc = line_source.documents(score.where(F.col("line_id") == doc_id))
        expected += scoring.score_documents(model, counts.scoring_term_counts(doc), classes).collect()
    got = asof_scores(line_source.documents(train), line_source.documents(score), labels).collect()
    assert_same_rows(got, expected, "as-of scores")

    cutoff = min(score_times)
    early = train.where(F.col("landed_at") < F.lit(cutoff))
    base = model_ops.build_model(counts.train_term_counts(line_source.documents(early)))
    rest = train.where(F.col("landed_at") >= F.lit(cutoff))
    from_base = asof_scores(
        line_source.documents(rest), line_source.documents(score), labels, base
    ).collect()
    assert_same_rows(from_base, expected, "as-of scores from a base model")


def test_class_report_adds_up_to_the_sweep(spark, small):
    sweep = {r["alpha"]: r["n_correct"] for r in evaluate.smoothing_sweep(spark, small).collect()}
    report = evaluate.alpha_per_class_report(spark, small).collect()
    got = {a: sum(r["n_as_class"] for r in report if r["alpha"] == a) for a in sweep}
    assert got == sweep and len(report) == 4 * len(sweep)


def test_scores_for_300_classes(spark):
    rows = [(i, f"c{i % 300}", f"w{i % 7}", 1 + i % 3) for i in range(1, 1500)]
    model = model_ops.build_model(spark.createDataFrame(rows, "doc_id long, label string, term string, tf long"))
    terms = spark.createDataFrame([(1, "w1", 2), (1, "new", 1), (2, "w3", 1)], "doc_id long, term string, tf long")
    classes = model.class_stats.select("label")
    scores = {(r["doc_id"], r["label"]): r["log_score"] for r in scoring.score_documents(model, terms).collect()}
    parts = scoring.term_contributions(model, terms, classes).groupBy("doc_id", "label").agg(F.sum("contribution").alias("s"))
    priors = {r["label"]: math.log(r["n_docs"] / r["doc_total"]) for r in model_ops.class_table(model, classes).collect()}
    got = {(r["doc_id"], r["label"]): r["s"] + priors[r["label"]] for r in parts.collect()}
    assert len(scores) == 600 and all(math.isclose(scores[k], got[k]) for k in scores)


def test_untrained_classes_share_no_probability(spark):
    scores = spark.createDataFrame([(1, "a", float("-inf")), (1, "b", float("-inf"))], "doc_id long, label string, log_score double")
    assert [r["posterior"] for r in scoring.posteriors(scores).collect()] == [0.0, 0.0]


def test_patterns_end_with_the_text(spark):
    row = spark.createDataFrame([("\x85", "CCAT\x85", "k\t5\r")], "blank string, code string, line string").select(
        text.is_blank("blank").alias("a"), text.is_label("code").alias("b"), F.col("line").rlike(saved_model.VALID_LINE).alias("c")
    )
    assert tuple(row.first()) == (False, False, False)


def test_a_first_copy_hours_late_is_passed_on_and_trained(spark, tmp_path):
    """Made-up lines: the second file brings a line three hours behind, and a copy of the first."""
    from tallybayes.streaming import landing

    schema = "line_id long, file_path string, line_no long, value string, filed_at timestamp, landed_at timestamp"
    line = lambda i, hour: (i, "f", i, f"CCAT word{i}", None, dt.datetime(2026, 1, 5, hour))
    sizes = []
    for k, rows in enumerate(([line(1, 9), line(1, 9)], [line(2, 6), line(1, 9)], [line(1, 9)])):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{tmp_path}/in/m{k}")
        for name, start in (("dedup", landing.start_dedup), ("train", landing.start_training)):
            lines = landing.read_landing(spark, f"{tmp_path}/in/m*")
            start(lines, f"{tmp_path}/{name}", f"{tmp_path}/{name}-progress", available_now=True).awaitTermination()
        sizes.append(len(model_store.versions(spark, f"{tmp_path}/train")))
    passed = landing.read_batches(spark, f"{tmp_path}/dedup").collect()
    assert sorted(r["line_id"] for r in passed) == [1, 2]
    assert sizes == [1, 2, 2]
    last = spark.read.parquet(f"{tmp_path}/train/v00000002/seen_lines").collect()
    assert [r["line_id"] for r in last] == [2]
    assert model_store.read_latest(spark, f"{tmp_path}/train")[0].totals.first()["vocab_size"] == 2


def test_overlap_counts_each_matching_line_once(spark, tmp_path):
    train = line_table(spark, ["CCAT same words", "MCAT same words", "CCAT other", "CCAT"])
    score = line_table(spark, ["GCAT same words", "GCAT same words ", "GCAT", ""], first_id=11)
    train.union(train.where("line_id = 1")).write.parquet(f"{tmp_path}/train_lines.parquet")
    score.write.parquet(f"{tmp_path}/score_lines.parquet")
    found = profiles.train_score_overlap(spark, str(tmp_path)).collect()
    assert [tuple(r) for r in found] == [(11, 1, 2)]
