from collections import Counter
from itertools import combinations

import pytest

from tests.helpers import row_multiset, collect_row_counts
from tests.llm.corpora import (
    by_id,
    corpus,
    mutate_text,
    find_component_roots,
    make_ngram_set,
    make_edge_case_rows,
    generate_text,
    find_similar_set_pairs,
    read_parquet_rows,
    words_of,
)
from threadmill.llm import plans
from threadmill.llm.jaccard_join import (
    NgramSimilarity,
    drop_near_duplicates,
    cluster_near_duplicates,
    find_similar_pairs,
)

SMALL_TILE_SIMILARITY = NgramSimilarity(block_texts=16)


def make_synthetic_rows():
    chain = [generate_text("chain", 100)]
    for step in range(5):
        chain.append(mutate_text(chain[-1], step, 2))
    return [
        (1, "a b c d e f g h"),
        (2, "A, b c d e f g h i"),
        (3, "a b c d e f g"),
        (4, "Two words"),
        (5, "two WORDS!"),
        (6, "two words more"),
        (7, "***"),
        (8, "***"),
        (9, "!!!"),
        (10, mutate_text(generate_text("long", 40_000), 1, 300)),
        (11, generate_text("long", 20_000) + " " + generate_text("other end", 20_000)),
        *((20 + index, text) for index, text in enumerate(chain[::2] + chain[1::2])),
        *(
            (
                100 + index,
                mutate_text(generate_text("crowd", 120), index % 60, 1 + index % 3),
            )
            for index in range(70)
        ),
        *((200 + index, generate_text("crowd", 120)) for index in range(200)),
        *make_edge_case_rows(),
    ]


ROWS = make_synthetic_rows()


def brute_force_near_duplicates(rows):
    """Yield the expected (doc_id, class_id, n_links, copy_of, kept) tuples by comparing all pairs of rows."""
    docs = sorted(((doc_id, text or "") for doc_id, text, *_ in rows), key=by_id)
    edges = set(
        find_similar_set_pairs(
            {
                index: make_ngram_set(words_of(text), 5)
                for index, (_, text) in enumerate(docs)
            }
        )
    )
    edges |= {
        (left, right)
        for left, right in combinations(range(len(docs)), 2)
        if docs[left][1] == docs[right][1]
    }
    roots = find_component_roots(range(len(docs)), edges)
    degree = Counter(index for edge in edges for index in edge)
    first_id_by_text = {text: doc_id for doc_id, text in reversed(docs)}
    for index, (doc_id, text) in enumerate(docs):
        yield doc_id, docs[roots[index]][0], degree[index], first_id_by_text[
            text
        ], docs[roots[index]] == docs[index]


@pytest.mark.parametrize("similarity", [NgramSimilarity(), SMALL_TILE_SIMILARITY])
def test_clusters_and_edge_counts_match_brute_force_regardless_of_tile_size(
    spark, similarity
):
    result = cluster_near_duplicates(
        corpus(spark, ROWS, "class_id", "kept", "bands", "bytes"), similarity
    )
    assert collect_row_counts(
        result, "doc_id", "class_id", "n_links", "copy_of", "kept"
    ) == row_multiset(*brute_force_near_duplicates(ROWS))
    assert collect_row_counts(result, "bands", "bytes") == {("mine", "mine"): len(ROWS)}


def test_similar_pairs_of_distinct_texts_appear_once_with_exact_similarity(
    spark, like_large_data
):
    rows = [row for row in ROWS if row[0] is not None and row[0] > 0]
    distinct_texts = dict(
        sorted(
            (key, text)
            for text, key in {row[1]: row[0] for row in reversed(rows)}.items()
            if text
        )
    )
    expected = find_similar_set_pairs(
        {key: make_ngram_set(words_of(text), 5) for key, text in distinct_texts.items()}
    )
    assert expected[1, 2] == 0.8
    pairs_df = find_similar_pairs(corpus(spark, rows), SMALL_TILE_SIMILARITY)
    assert collect_row_counts(pairs_df) == row_multiset(
        *((*ids, jaccard) for ids, jaccard in expected.items())
    )


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    docs = corpus(spark, [*ROWS[:9], *make_edge_case_rows(10)], "kept")
    deduplicated_df = drop_near_duplicates(docs)
    assert collect_row_counts(deduplicated_df) == collect_row_counts(
        docs.filter("doc_id IS NULL OR doc_id NOT IN (2, 5, 8, 9002)").distinct()
    )


def test_empty_corpus(spark):
    assert (
        cluster_near_duplicates(corpus(spark, []))
        .select("class_id", "n_links")
        .isEmpty()
    )


def test_plan_matches_brute_force(spark, data_dir):
    expected = brute_force_near_duplicates(
        read_parquet_rows(data_dir, "documents", "doc_id", "text")
    )
    assert collect_row_counts(
        plans.near_duplicate_classes(spark, data_dir)
    ) == row_multiset(*expected)
