from collections import defaultdict

import pytest
from pyspark.sql.functions import length

from tests.helpers import (
    row_multiset,
    evaluate_column_function,
    get_physical_plan,
    collect_row_counts,
)
from tests.llm.corpora import corpus, make_edge_case_rows, generate_text, run_sql
from threadmill.llm import plans
from threadmill.llm.corpus import document_key, lower_ascii
from threadmill.llm.exact_dedup import find_exact_duplicates, merge_runs, sha256

ROWS = [
    (1, "Same text"),
    (2, "same TEXT"),
    (None, "same text"),
    (3, "same text "),
    (4, "other one"),
    (5, "École"),
    (6, "école"),
    (7, "ÉCOLE"),
    (8, generate_text("long", 40_000)[:-1] + "!"),
    *((index, "hot") for index in range(100, 1100)),
    *make_edge_case_rows(),
]


def brute_force_exact_duplicates(select_keep_id):
    groups = defaultdict(list)
    for doc_id, text, *_ in ROWS:
        groups[(text or "").encode().lower()].append(doc_id)
    for ids in groups.values():
        keep_id = select_keep_id(set(ids) - {None}, default=None)
        yield from (
            (doc_id, keep_id, len(ids), doc_id == keep_id, "mine") for doc_id in ids
        )


@pytest.mark.parametrize(
    "keep, choose, digest", [("smallest", min, sha256), ("largest", max, length)]
)
def test_groups_match_brute_force_even_if_digests_collide(spark, keep, choose, digest):
    docs = corpus(spark, ROWS, "run", "digest", "kept", partitions=7)
    result = find_exact_duplicates(docs, keep, lower_ascii, digest, fan_in=2)
    assert collect_row_counts(
        result, "doc_id", "keep_id", "group_size", "kept", "run"
    ) == row_multiset(*brute_force_exact_duplicates(choose))


def test_merge_runs_uses_sort_aggregation_and_logarithmic_shuffle_count(spark):
    df = spark.range(27).selectExpr("id AS doc_id", "id AS run", "'a' AS text")
    merged_df = merge_runs(
        df.select("run", document_key(), "text"), ["text"], "smallest", fan_in=3
    )
    plan = get_physical_plan(merged_df)
    assert plan.count("Exchange") == 3 and "HashAggregate" not in plan
    assert merged_df.collect() == [("a", 0, 27)]


def test_lower_ascii_lowercases_only_ascii_letters(spark):
    assert evaluate_column_function(spark, lower_ascii, ["AbZ [", "İÄKK", None]) == [
        "abz [",
        "İÄkK",
        None,
    ]


def test_empty_corpus(spark):
    assert (
        find_exact_duplicates(corpus(spark, []))
        .select("keep_id", "group_size", "kept")
        .isEmpty()
    )


def test_plan_matches_reference_sql(spark, data_dir):
    assert collect_row_counts(plans.exact_duplicates(spark, data_dir)) == row_multiset(
        *run_sql(data_dir, plans.EXACT_DUPLICATES_SQL)
    )
