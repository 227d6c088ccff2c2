import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import create_df
from tests.llm.corpora import find_component_roots, words_of
from threadmill.llm.arrays import batch_by_size
from threadmill.llm.banding import Banding
from threadmill.llm.components import connected_components
from threadmill.llm.suffixes import SuffixArray
from threadmill.llm.tokens import tokenize_lowercase, ngrams
from threadmill.storage import temporary_scratch_dir

hypothesis_settings = settings(deadline=None, database=None, derandomize=True)


@hypothesis_settings
@given(st.lists(st.text("aAb1 ,\né東\x00", max_size=40), max_size=6))
def test_tokens_and_ngram_hashes_match_regex_tokenizer(texts):
    words = tokenize_lowercase([text.encode() for text in texts])
    decoded = [word.decode() for word in words.spell(0, len(words.hashes))]
    assert [
        decoded[start:end] for start, end in zip(words.bounds, words.bounds[1:])
    ] == list(map(words_of, texts))

    bigrams = ngrams(words.hashes, words.bounds, 2)
    expected = [
        bigram for text in texts for bigram in zip(words_of(text), words_of(text)[1:])
    ]
    assert [tuple(decoded[start : start + 2]) for start in bigrams.firsts] == expected
    assert (
        len(set(expected))
        == len(set(bigrams.hashes))
        == len(set(zip(expected, bigrams.hashes)))
    )


@hypothesis_settings
@given(st.text("ab\x00", min_size=1, max_size=60).map(str.encode), st.integers(1, 20))
def test_suffix_order_and_longest_previous_factors_match_brute_force(data, depth):
    suffixes = SuffixArray(np.frombuffer(data, np.uint8), depth)
    prefixes = [data[start : start + depth] for start in range(len(data))]
    assert [prefixes[start] for start in suffixes.order] == sorted(prefixes)

    lengths, sources = suffixes.longest_previous_factors(np.ones(len(data), bool))
    for start, (length, source) in enumerate(zip(lengths, sources)):
        lcp_lengths = [
            len(os.path.commonprefix([prefixes[start], previous]))
            for previous in prefixes[:start]
        ]
        assert length == max(lcp_lengths, default=0)
        assert length == 0 or lcp_lengths[source] == length


def test_batch_by_size_preserves_values_and_respects_limit():
    assert list(batch_by_size(["abc", "d", "efghij", "", "k"], 4)) == [
        ["abc", "d"],
        ["efghij"],
        ["", "k"],
    ]


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.95, 1.0])
def test_banding_maximizes_rows_per_band_for_target_recall(threshold):
    bands, rows = banding = Banding.sharpest(threshold, 0.999, 128)
    assert bands * rows <= 128 and banding.recall(threshold) >= 0.999
    assert Banding(128 // (rows + 1), rows + 1).recall(threshold) < 0.999


def test_banding_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="cannot give"):
        Banding.sharpest(0.01, 0.999, 16)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = (
        [(node, node + 1) for node in range(40)]
        + [(300, node) for node in range(100, 300)]
        + [(7, 7), (3, 2)]
    )
    edges += [(rng.randrange(400, 500), rng.randrange(400, 500)) for _ in range(50)]
    expected = find_component_roots(
        sorted({node for edge in edges for node in edge}), edges
    )
    with temporary_scratch_dir(spark) as scratch_dir:
        roots = connected_components(
            create_df(spark, "a long, b long", edges), scratch_dir
        ).collect()
    assert sorted(roots) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
