"""Every job with a reference SQL statement gives the same rows as DuckDB running it.

The small scale factor and the odd tables (nulls, repeated rows, repeated keys) are both
checked.
"""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from tallybayes.plans import classify, evaluate, models, profiles, saved, topics, training, trends

CASES = [
    (training.ingest_story_lines, training.INGEST_STORY_LINES_SQL),
    (training.number_documents, training.NUMBER_DOCUMENTS_SQL),
    (training.clean_terms, training.CLEAN_TERMS_SQL),
    (training.count_training_terms, training.TRAIN_TERM_COUNTS_SQL),
    (training.build_count_model, training.COUNT_MODEL_SQL),
    (training.vocabulary, training.VOCABULARY_SQL),
    (training.doc_label_sizes, training.DOC_LABEL_SIZES_SQL),
    (training.model_summary, training.MODEL_SUMMARY_SQL),
    (training.class_table, training.CLASS_TABLE_SQL),
    (training.class_priors, training.CLASS_PRIORS_SQL),
    (training.count_scoring_terms, training.TEST_TERM_COUNTS_SQL),
    (training.scoring_term_counts_by_label, training.SCORING_TERM_COUNTS_BY_LABEL_SQL),
    (training.top_terms_per_class, training.TOP_TERMS_PER_CLASS_SQL),
    (training.discriminative_terms, training.DISCRIMINATIVE_TERMS_SQL),
    (training.doc_length_by_class, training.DOC_LENGTH_BY_CLASS_SQL),
    (training.label_cooccurrence, training.LABEL_COOCCURRENCE_SQL),
    (training.class_priors_by_month, training.CLASS_PRIORS_BY_MONTH_SQL),
    (training.model_for_landing_window, training.MODEL_FOR_LANDING_WINDOW_SQL),
    (classify.term_likelihoods, classify.TERM_LIKELIHOODS_SQL),
    (classify.term_contributions, classify.TERM_CONTRIBUTIONS_SQL),
    (classify.lookup_term_counts, classify.LOOKUP_TERM_COUNTS_SQL),
    (classify.join_model_and_test_terms, classify.TERM_GROUPS_SQL),
    (classify.classify_documents, classify.NAIVE_BAYES_SCORES_SQL),
    (classify.train_and_score, classify.NAIVE_BAYES_SCORES_SQL),
    (classify.sort_scores, classify.SORTED_SCORES_SQL),
    (classify.predict_best_class, classify.BEST_CLASS_SQL),
    (classify.posterior_probabilities, classify.POSTERIORS_SQL),
    (classify.low_margin_documents, classify.LOW_MARGIN_SQL),
    (classify.score_all_trained_labels, classify.ALL_TRAINED_LABEL_SCORES_SQL),
    (classify.score_documents_weighted, classify.LABEL_WEIGHTED_SCORES_SQL),
    (classify.unseen_term_share, classify.UNSEEN_TERM_SHARE_SQL),
    (classify.vocabulary_overlap, classify.VOCABULARY_OVERLAP_SQL),
    (evaluate.evaluate_accuracy, evaluate.ACCURACY_SQL),
    (evaluate.confusion_table, evaluate.CONFUSION_SQL),
    (evaluate.class_precision_recall, evaluate.PRECISION_RECALL_SQL),
    (evaluate.holdout_accuracy, evaluate.HOLDOUT_ACCURACY_SQL),
    (evaluate.smoothing_sweep, evaluate.SMOOTHING_SWEEP_SQL),
    (evaluate.cross_validated_accuracy, evaluate.CROSS_VALIDATED_ACCURACY_SQL),
    (evaluate.learning_curve, evaluate.LEARNING_CURVE_SQL),
    (evaluate.rolling_backtest, evaluate.ROLLING_BACKTEST_SQL),
    (profiles.header_code_report, profiles.HEADER_CODES_SQL),
    (profiles.corpus_profile_by_file, profiles.FILE_PROFILE_SQL),
    (profiles.duplicate_texts, profiles.DUPLICATE_TEXTS_SQL),
    (profiles.train_score_overlap, profiles.TEXT_OVERLAP_SQL),
    (profiles.redelivered_rows, profiles.REDELIVERED_SQL),
    (profiles.late_lines, profiles.LATE_LINES_SQL),
    (profiles.validate_story_lines, profiles.QUARANTINE_SQL),
    (saved.load_saved_model, saved.SAVED_TERM_COUNTS_SQL),
    (saved.load_saved_model_statistics, saved.SAVED_STATISTICS_SQL),
    (saved.saved_model_consistency, saved.SAVED_CONSISTENCY_SQL),
    (saved.saved_model_diff, saved.SAVED_DIFF_SQL),
    (saved.score_with_saved_model, saved.SAVED_MODEL_SCORES_SQL),
    (saved.save_model_text, saved.MODEL_TEXT_SQL),
    (topics.assign_all_topics, topics.ALL_TOPICS_SQL),
    (topics.classify_subtopics, topics.SUBTOPICS_SQL),
    (topics.route_incoming_stories, topics.ROUTES_SQL),
    (topics.audit_training_labels, topics.SUSPECT_LABELS_SQL),
    (models.compact_count_model, models.COMPACT_MODEL_SQL),
    (models.combine_saved_models, models.COMBINED_MODEL_SQL),
    (models.choose_serving_model, models.SERVING_MODEL_SQL),
    (models.explain_model_update, models.MODEL_UPDATE_SQL),
    (trends.trending_terms, trends.TRENDING_TERMS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[f"{j.__module__.split('.')[-1]}.{j.__name__}" for j, _ in CASES])
def test_job_matches_reference_sql(spark, data_root, duck_factory, folder, job, sql):
    path = f"{data_root}/{folder}"
    rows = job(spark, path).collect()
    expected = duck_factory(path).sql(sql).fetchall()
    assert_same_rows(rows, expected, job.__name__)
