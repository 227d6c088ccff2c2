import math

import numpy as np
import pytest

from tests.helpers import create_df, collect_row_counts
from tests.llm.corpora import (
    corpus,
    make_edge_case_rows,
    generate_text,
    read_parquet_rows,
)
from threadmill.llm import plans
from threadmill.llm.quality import (
    find_best_threshold,
    compute_log_ratios,
    resample_by_quality,
    select_by_quality,
)

LABELS_SCHEMA = "doc_id long, quality int"


def generate_low_quality_text(seed):
    """Generate synthetic, deliberately corrupted text: symbol noise, all caps or a repeated word."""
    words = generate_text(seed, 80).split()
    return ["### ".join(words), "!! ".join(words).upper(), f"{words[0]} " * 80][
        seed % 3
    ]


HIGH_QUALITY_ROWS = [
    (seed, generate_text(seed, 20 + seed % 200)) for seed in range(300)
]
LOW_QUALITY_ROWS = [(seed, generate_low_quality_text(seed)) for seed in range(300, 390)]
LABEL_ROWS = [(seed, int(seed < 300)) for seed in range(0, 390, 2)]


def test_drops_unlabelled_low_quality_docs_and_keeps_clean_docs_of_any_length(spark):
    noisy_suffix_row = (
        400,
        generate_text(400, 2_000)
        + " "
        + "### ".join(generate_text(401, 60_000).split()),
    )
    docs_df = corpus(
        spark,
        [
            *HIGH_QUALITY_ROWS,
            *LOW_QUALITY_ROWS,
            noisy_suffix_row,
            *make_edge_case_rows(),
        ],
        "kept",
        "rank",
        "quality",
        "row",
    )
    labels_df = create_df(
        spark, LABELS_SCHEMA, [*LABEL_ROWS, (None, 1), (1, None), (77777, 0), (300, 1)]
    )
    dropped_predicate = "doc_id BETWEEN 300 AND 400 OR doc_id BETWEEN 9001 AND 9003"
    ambiguous_predicate = "coalesce(doc_id = 9004 OR doc_id < 0, false)"
    selected_df = select_by_quality(docs_df, labels_df, max_labels=120)
    expected_df = docs_df.filter(
        f"NOT coalesce({dropped_predicate} OR {ambiguous_predicate}, false)"
    )
    assert collect_row_counts(
        selected_df.filter(f"NOT {ambiguous_predicate}")
    ) == collect_row_counts(expected_df)


def test_resampling_selects_exactly_k_docs_deterministically(spark):
    labels_df = create_df(spark, LABELS_SCHEMA, LABEL_ROWS)
    first_df, second_df = (
        resample_by_quality(
            corpus(spark, HIGH_QUALITY_ROWS + LOW_QUALITY_ROWS, partitions=n),
            labels_df,
            k=100,
        )
        for n in (2, 5)
    )
    rows = first_df.collect()
    assert sorted(row.rank for row in rows) == list(range(1, 391))
    assert sum(row.kept for row in rows) == 100 and all(
        row.doc_id < 300 for row in rows if row.kept
    )
    assert collect_row_counts(first_df) == collect_row_counts(second_df)


def test_selection_without_labels_samples_uniformly_or_keeps_all_non_null_texts(spark):
    docs_df = corpus(spark, [(index, "text") for index in range(2_000)] + [(-1, None)])
    labels_df = create_df(spark, LABELS_SCHEMA, [])
    sampled_ids = [
        row.doc_id for row in select_by_quality(docs_df, labels_df, k=500).collect()
    ]
    assert (
        len(sampled_ids) == 500
        and 210 < sum(doc_id < 1_000 for doc_id in sampled_ids) < 290
    )
    assert select_by_quality(docs_df, labels_df).count() == 2_000


def test_target_distribution_is_normalized_and_rare_buckets_are_smoothed():
    raw_counts = np.array([9_000.0, 990, 10, 0])
    target_counts = np.array([1_000.0, 0, 0, 0])
    log_ratios = compute_log_ratios(raw_counts, target_counts)
    assert (raw_counts / raw_counts.sum()) @ np.exp(log_ratios) == pytest.approx(1)
    assert (
        log_ratios[0] == pytest.approx(math.log(1 / 0.9), abs=0.01)
        and log_ratios[1] < -3
        and abs(log_ratios[2]) < 0.5
    )


def test_threshold_is_midpoint_between_classes_despite_label_noise():
    assert (
        find_best_threshold(
            np.array([-9.0, -8, -7, -6, 2, 3]), np.array([0, 1, 0, 0, 1, 1]) == 1
        )
        == -2
    )


def test_empty_corpus_returns_no_rows(spark):
    assert (
        resample_by_quality(
            corpus(spark, []), create_df(spark, LABELS_SCHEMA, LABEL_ROWS)
        )
        .select("log_weight", "kept")
        .isEmpty()
    )


def test_held_out_accuracy_on_sample_documents(spark, data_dir):
    train_labels_df = plans.read(spark, data_dir, "labels").filter("doc_id % 2 = 0")
    resampled_df = resample_by_quality(
        plans.read(spark, data_dir, "documents"), train_labels_df
    )
    predictions = dict(resampled_df.select("doc_id", "kept").collect())
    is_correct = [
        predictions[doc_id] == quality
        for doc_id, quality in read_parquet_rows(
            data_dir, "labels", "doc_id", "quality"
        )
        if doc_id % 2
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)
