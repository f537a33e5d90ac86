"""Every job whose result SQL can state exactly, compared with that SQL in
DuckDB over the same tables: the smallest scale and the odd-rows copy."""

from __future__ import annotations

import os

import pytest

from lodestar.plans import array_jobs as A
from lodestar.plans import bayes_jobs as B
from lodestar.plans import book_jobs as K
from lodestar.plans import graph_jobs as G
from lodestar.plans import reading_jobs as R
from lodestar.plans import text_jobs as T
from tests.conftest import assert_same_rows

CASES = [
    (T.filtering_word_count, T.KEPT_WORD_COUNTS_SQL),
    (T.tokenize_words, T.WORD_POSITIONS_SQL),
    (T.flat_map_user_function, T.WORD_POSITIONS_SQL),
    (T.word_count_per_file, T.WORD_COUNTS_PER_FILE_SQL),
    (T.top_k_words, T.TOP_100_WORDS_SQL),
    (T.distinct_word_count, T.DISTINCT_WORD_TOTALS_SQL),
    (R.monthly_average_temperature, R.MONTHLY_AVERAGE_SQL),
    (R.quarantine_unusable_readings, R.UNUSABLE_READINGS_SQL),
    (R.current_readings, R.LATEST_READINGS_SQL),
    (R.monthly_average_current_readings, R.CURRENT_MONTHLY_AVERAGE_SQL),
    (R.monthly_average_per_station, R.CURRENT_STATION_MONTHLY_AVERAGE_SQL),
    (R.station_delivery_profile, R.STATION_DELIVERY_PROFILE_SQL),
    (K.book_author_broadcast_join, K.BOOKS_WITH_AUTHOR_NAMES_SQL),
    (K.book_author_shuffle_join, K.BOOKS_WITH_AUTHOR_NAMES_SQL),
    (K.books_per_author, K.BOOKS_PER_AUTHOR_SQL),
    (K.orphan_books, K.ORPHAN_BOOKS_SQL),
    (K.authors_without_books, K.AUTHORS_WITHOUT_BOOKS_SQL),
    (K.dedupe_books, K.BOOK_COPIES_SQL),
    (K.books_tsv_roundtrip, K.WRITABLE_BOOKS_READ_BACK_SQL),
    (G.parse_edge_list, G.EDGE_LIST_SQL),
    (G.parse_signed_edge_list, G.SIGNED_EDGE_LIST_SQL),
    (G.quarantine_malformed_link_lines, G.MALFORMED_LINK_LINES_SQL),
    (G.vertex_count, G.GRAPH_SIZE_SQL),
    (G.out_degrees, G.OUT_DEGREES_SQL),
    (G.group_reduce_user_function, G.OUT_DEGREES_SQL),
    (G.out_degree_distribution, G.OUT_DEGREE_DISTRIBUTION_SQL),
    (G.in_degree_distribution, G.IN_DEGREE_DISTRIBUTION_SQL),
    (G.signed_out_degree_distribution, G.SIGNED_OUT_DEGREE_DISTRIBUTION_SQL),
    (G.map_with_side_input, G.DEGREE_COUNTS_WITH_VERTICES_SQL),
    (G.edge_multiplicity_profile, G.EDGE_MULTIPLICITY_SQL),
    (G.select_seeds, G.SEED_FLAGS_SQL),
    (G.sample_edges, G.KEPT_PAIRS_SQL),
    (G.bounded_reach, G.REACH_FROM_VERTEX_1_WITHIN_3_SQL),
    (G.reach_closure_from_hub, G.REACH_CLOSURE_FROM_VERTEX_1_SQL),
    (G.chain_letter_cascade, G.CASCADE_STATE_SQL),
    (G.chain_letter_cascade_with_sinks, G.CASCADE_STATE_WITH_SINKS_SQL),
    (G.cascade_hop_sizes, G.CASCADE_HOP_SIZES_SQL),
    (G.cascade_monte_carlo_reach, G.CASCADE_MONTE_CARLO_SQL),
    (G.cascade_parameter_sweep, G.CASCADE_SWEEP_SQL),
    (B.parse_labelled_documents, B.DOCUMENTS_SQL),
    (B.quarantine_malformed_labelled_lines, B.MALFORMED_DOCUMENT_LINES_SQL),
    (B.naive_bayes_training, B.COUNT_MODEL_SQL),
    (B.model_files_roundtrip, B.COUNT_MODEL_SQL),
    (B.naive_bayes_min_document_frequency, B.MIN_DF_2_COUNT_MODEL_SQL),
    (B.vocabulary_size, B.VOCABULARY_SIZE_SQL),
    (B.label_scores, B.LABEL_SCORES_SQL),
    (B.naive_bayes_classification, B.PREDICTIONS_SQL),
    (B.prediction_files_roundtrip, B.PREDICTIONS_SQL),
    (B.classifier_evaluation, B.ACCURACY_SQL),
    (B.naive_bayes_train_classify_evaluate, B.ACCURACY_SQL),
    (B.confusion_matrix, B.CONFUSION_MATRIX_SQL),
    (B.per_label_precision_recall, B.PRECISION_RECALL_SQL),
    (B.top_terms_per_label, B.TOP_10_TERMS_PER_LABEL_SQL),
    (B.smoothing_sweep, B.SMOOTHING_SWEEP_SQL),
    (B.cross_validated_accuracy, B.CROSS_VALIDATED_ACCURACY_SQL),
    (A.prime_array_roundtrip, A.PRIME_LISTS_SQL),
    (A.prime_list_group_counts, A.PRIME_LIST_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_smallest_scale(spark, sf0001, job, sql):
    assert_same_rows(job(spark, sf0001), sql, sf0001)


ODD_CASES = [c for c in CASES if c[0] not in (G.cascade_monte_carlo_reach, G.cascade_parameter_sweep)]


@pytest.mark.parametrize("job,sql", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_job_matches_sql_on_odd_rows(spark, data_dir, job, sql):
    odd = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")
    if not os.path.isdir(odd):
        odd = os.path.join(data_dir, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows copy of the tables next to TEST_DATA_DIR")
    assert_same_rows(job(spark, odd), sql, odd)
