import numpy as np
import pytest
from pyspark.sql import Row

from tests.helpers import row_multiset, create_df, get_physical_plan, collect_row_counts
from tests.llm.corpora import (
    corpus,
    make_ngram_set,
    make_edge_case_rows,
    generate_text,
    run_sql,
    words_of,
)
from threadmill.llm import decontamination, plans, tokens
from threadmill.llm.decontamination import decontaminate, find_contamination

BENCHMARK_SCHEMA = "item_id long, text string"
QUESTION = generate_text("question", 30)
QUESTION_13_GRAM = " ".join(QUESTION.split()[5:18])
BENCHMARK = [
    (2, QUESTION),
    (2, QUESTION),
    (10, f"so {QUESTION_13_GRAM}"),
    (3, "Short one?"),
]
BENCHMARK += [(None, "nameless"), (4, None), (5, "?")]
ROWS = [
    (1, f"before {QUESTION} after"),
    (2, " ".join(QUESTION.split()[:12])),
    (3, f"{generate_text(3, 247)} {QUESTION_13_GRAM}"),
    (4, f"{generate_text(4, 248)} {QUESTION_13_GRAM}"),
    (5, "A SHORT,\n one; short ones and a nameless thing"),
    (6, "it ends in short"),
    (7, "one begins it"),
    (8, f"{generate_text(8, 200_000)} {QUESTION_13_GRAM}"),
    *make_edge_case_rows(),
]


def brute_force_contamination(doc_id, text, *_):
    words = words_of(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in BENCHMARK:
        windows = make_ngram_set(words_of(item_text), 13)
        for length in set(map(len, windows)):
            for start in range(len(words) - length + 1):
                if tuple(words[start : start + length]) in windows:
                    matched_positions.update(range(start, start + length))
                    matched_ids.add(item_id)
    joined_ids = ",".join(sorted(map(str, matched_ids - {None})))
    return (
        doc_id,
        len(words),
        len(matched_positions),
        joined_ids,
        bool(matched_positions) and 20 * len(matched_positions) >= len(words),
    )


@pytest.mark.parametrize("max_indexed_bytes", [1 << 20, 400])
def test_contamination_matches_brute_force_with_full_or_chunked_benchmark(
    spark, max_indexed_bytes
):
    docs = corpus(spark, ROWS, "n_hit", "item_ids", "item_id")
    result = find_contamination(
        docs,
        create_df(spark, BENCHMARK_SCHEMA, BENCHMARK),
        max_indexed_bytes=max_indexed_bytes,
    )
    result = result.selectExpr(
        "doc_id", "n_words", "n_hit", "array_join(item_ids, ',')", "contaminated"
    )
    assert collect_row_counts(result) == row_multiset(
        *(brute_force_contamination(*row) for row in ROWS)
    )


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        tokens, "_hash_ranges", lambda _, starts, ends: np.ones(len(starts), np.uint64)
    )
    index = decontamination._build_window_index(
        [Row(item_id="1", text=b"red fox"), Row(item_id="2", text=b"old dog")], 13
    )
    assert list(
        decontamination._find_window_matches(
            tokens.tokenize_lowercase([b"a red fox ran"]), index
        )
    ) == [(0, 1, 2, {"1"})]


def test_document_removal_leaves_remaining_rows_unchanged(spark):
    docs = corpus(spark, ROWS, "contaminated", "row")
    clean_df = decontaminate(docs, create_df(spark, BENCHMARK_SCHEMA, BENCHMARK))
    assert collect_row_counts(clean_df) == collect_row_counts(
        docs.filter("doc_id IS NULL OR doc_id NOT IN (1, 3, 5)")
    )


def test_span_removal_removes_only_matched_words(spark):
    docs = corpus(spark, [*ROWS[:2], ROWS[4], (9, None), (10, QUESTION)])
    clean_df = decontaminate(
        docs, create_df(spark, BENCHMARK_SCHEMA, BENCHMARK), remove="spans"
    )
    assert clean_df.columns == docs.columns
    expected = [
        (1, "before  after"),
        ROWS[1],
        (5, "A ; short ones and a  thing"),
        (9, None),
        (10, ""),
    ]
    assert collect_row_counts(clean_df, "doc_id", "text") == row_multiset(*expected)


def test_empty_tables(spark):
    assert decontaminate(
        corpus(spark, []), create_df(spark, BENCHMARK_SCHEMA, BENCHMARK)
    ).isEmpty()
    assert (
        decontaminate(
            corpus(spark, ROWS[:3]), create_df(spark, BENCHMARK_SCHEMA, [])
        ).count()
        == 3
    )


def test_plan_matches_reference_sql_without_shuffle(spark, data_dir):
    result = plans.benchmark_contamination(spark, data_dir)
    assert "Exchange" not in get_physical_plan(result)
    assert collect_row_counts(result) == row_multiset(
        *run_sql(data_dir, plans.BENCHMARK_CONTAMINATION_SQL)
    )
