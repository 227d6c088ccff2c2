"""Test that optimizations for oversized LSH buckets avoid quadratic work without changing results."""

from collections import Counter

import pytest

from tests.helpers import row_multiset, create_df, collect_row_counts
from tests.llm.corpora import (
    mutate_text,
    find_component_roots,
    make_ngram_set,
    generate_text,
    find_similar_set_pairs,
    words_of,
)
from threadmill.llm.jaccard_join import NgramSimilarity
from threadmill.llm.minhash import MinHashJoin
from threadmill.storage import temporary_scratch_dir

NEAR_DUPLICATE_TEXTS = [
    generate_text("much edited", 200),
    *(mutate_text(generate_text("much edited", 200), seed) for seed in range(199)),
]
SHARED_PREFIX_TEXTS = [
    f"{generate_text('much quoted', 70)} {generate_text(seed, 25)}"
    for seed in range(300)
]


@pytest.fixture
def join_of(spark):
    def build_join(texts):
        df = create_df(
            spark,
            "key long, bytes binary",
            [(key, text.encode()) for key, text in enumerate(texts)],
        )
        return MinHashJoin(df, NgramSimilarity(block_texts=8), scratch_dir)

    with temporary_scratch_dir(spark) as scratch_dir:
        yield build_join


def test_near_duplicates_and_shared_prefix_texts_need_few_pairwise_comparisons(join_of):
    oversized_buckets = join_of(NEAR_DUPLICATE_TEXTS + SHARED_PREFIX_TEXTS)._crowds(
        closeness=0.9
    )
    assert sorted(
        collect_row_counts(
            oversized_buckets.circles.filter("original < 200"), "circle"
        ).values()
    ) == [200]
    assignments = oversized_buckets.seats.collect()
    assert len({row.original for row in assignments}) < 20 and all(
        row.partners <= 2 for row in assignments
    )


def test_buckets_with_clusters_outliers_and_singletons_match_brute_force(join_of):
    texts = [
        mutate_text(generate_text("cloud", 150), seed, 1 + seed % 7)
        for seed in range(90)
    ]
    texts += [mutate_text(texts[6], seed) for seed in range(100, 120)]
    texts += [
        *SHARED_PREFIX_TEXTS[:80],
        generate_text("much quoted", 70),
        mutate_text(SHARED_PREFIX_TEXTS[0], 1),
        *texts[:5],
        SHARED_PREFIX_TEXTS[1],
    ]
    texts += [
        f"{generate_text('much quoted', 70)} {generate_text(seed, seed)}"
        for seed in range(1, 20)
    ]
    edges = find_similar_set_pairs(
        {key: make_ngram_set(words_of(text), 5) for key, text in enumerate(texts)}
    )
    roots = find_component_roots(range(len(texts)), edges)
    degree = Counter(key for edge in edges for key in edge)

    join = join_of(texts)
    assert collect_row_counts(join.roots()) == row_multiset(
        *((key, roots[key]) for key in degree)
    )
    assert collect_row_counts(join.classes(), "key", "root", "n_links") == row_multiset(
        *((key, roots[key], degree[key]) for key in degree)
    )
