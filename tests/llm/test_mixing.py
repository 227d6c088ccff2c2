import math
from collections import defaultdict
from itertools import cycle

import pytest

from tests.helpers import row_multiset, collect_row_counts
from tests.llm.corpora import corpus, make_edge_case_rows, generate_text
from threadmill.llm import plans
from threadmill.llm.mixing import mix_sources, plan_mix

DOC_COUNTS_BY_SOURCE = {"Zed": 5, "big": 1500, "forum": 300, "news": 150, None: 100}
ROWS = [
    (
        10_000 * source_index + index,
        generate_text(index, 5 + index * 7 % 90),
        None,
        source,
    )
    for source_index, (source, count) in enumerate(DOC_COUNTS_BY_SOURCE.items(), 1)
    for index in range(count)
] + [
    (1, "", None, "silent"),
    (2, "a\x0bb\xa0c", None, "solo"),
    *make_edge_case_rows(20_000),
]


def compute_expected_targets(sizes, weights, total_share, max_copies):
    targets, uncapped = {}, set(sizes)
    while True:
        remaining_budget, total_weight = total_share * sum(sizes.values()) - sum(
            targets.values()
        ), sum(weights[source] for source in uncapped)
        allocations = {
            source: remaining_budget * weights[source] / total_weight
            for source in uncapped
        }
        over_cap = {
            source
            for source in uncapped
            if allocations[source] > max_copies * sizes[source]
        }
        if not over_cap:
            return targets | allocations
        targets |= {source: max_copies * sizes[source] for source in over_cap}
        uncapped -= over_cap


def assert_standard_mix(rows):
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    for source, target in compute_expected_targets(sizes, weights, 1.5, 2).items():
        source_rows = rows_by_source[source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert sum(row.rate * row.size for row in source_rows) == pytest.approx(
            target, rel=1e-4
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )
        assert all(
            row.taken == row.copies * row.size and abs(row.copies - row.rate) < 1
            for row in source_rows
        )
        assert all(0 <= row.copies <= 2 for row in source_rows)


@pytest.fixture(scope="module")
def plan(spark):
    return plan_mix(
        corpus(spark, ROWS, "size", "target", "words", "origin"),
        **plans.STANDARD_MIX_OPTIONS,
    ).collect()


def test_each_source_is_within_tolerance_of_target(plan):
    assert row_multiset(
        *((row.doc_id, row.size, row.words) for row in plan)
    ) == row_multiset(
        *(
            (doc_id, len((text or "").encode().split()), "mine")
            for doc_id, text, *_ in ROWS
        )
    )
    assert_standard_mix(plan)
    assert {row.copies for row in plan if row.size == 0} == {0}
    assert {row.copies for row in plan if row.source == "Zed"} == {2}


def test_sampling_rates_are_exponentially_tilted_by_document_size(plan):
    tilts = [
        math.log(row.rate / (2 - row.rate)) / row.size
        for row in plan
        if row.source == "big"
    ]
    assert tilts[0] != 0 and tilts == pytest.approx([tilts[0]] * len(tilts))


def test_mix_replicates_rows_as_planned_regardless_of_partitioning(
    spark, plan, like_large_data
):
    docs = corpus(spark, ROWS[::-1], "copies", "row", partitions=5)
    mixed_df = mix_sources(docs, **plans.STANDARD_MIX_OPTIONS)
    assert mixed_df.columns == docs.columns
    assert collect_row_counts(mixed_df, "doc_id", "copies") == row_multiset(
        *((row.doc_id, "mine") for row in plan for _ in range(row.copies))
    )


def test_explicit_weights_exclude_unlisted_sources(spark):
    rows = [
        (index, "four words each time", None, ["a", "b", None][index % 3])
        for index in range(300)
    ]
    mixed_df = mix_sources(corpus(spark, rows), {"a": 3, None: 1}, total_share=2 / 3)
    assert collect_row_counts(mixed_df, "source") == {("a",): 150, (None,): 50}


def test_handles_empty_corpus_and_rejects_invalid_weights(spark):
    assert (
        plan_mix(corpus(spark, []), **plans.STANDARD_MIX_OPTIONS)
        .select("size", "source_size", "target", "taken")
        .isEmpty()
    )
    with pytest.raises(ValueError, match="weights"):
        plan_mix(corpus(spark, []), {"a": -1})


def test_plan_meets_mix_targets_on_sample_documents(spark, data_dir):
    assert_standard_mix(plans.source_mix(spark, data_dir).collect())
