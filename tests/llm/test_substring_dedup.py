import hashlib
import random
import re
from collections import Counter

import pytest

from tests.helpers import row_multiset, collect_row_counts
from tests.llm.corpora import (
    by_id,
    corpus,
    make_edge_case_rows,
    generate_text,
    read_parquet_rows,
)
from threadmill.llm import plans
from threadmill.llm.substring_dedup import SubstringDedupRule, dedup_substrings


def brute_force_substring_dedup(rows, rule):
    """Yield (doc_id, removed spans, kept bytes) for each document by counting every sliding window."""
    docs = [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]
    docs.sort(key=by_id)

    def hash_windows(data):
        return enumerate(
            hash(data[start : start + rule.window])
            for start in range(len(data) - rule.window + 1)
        )

    counts = Counter(
        window_hash for _, data in docs for _, window_hash in hash_windows(data)
    )
    first_seen = {}
    for doc_id, data in docs:
        mask = bytearray(len(data))
        for start, window_hash in hash_windows(data):
            is_first = counts[window_hash] > 1 and first_seen.setdefault(
                window_hash, (doc_id, start)
            ) == (doc_id, start)
            if counts[window_hash] > 1 and not (rule.keep_first and is_first):
                mask[start : start + rule.window] = b"\1" * rule.window
        kept_bytes = b"".join(
            data[slice(*match.span())] for match in re.finditer(b"\0+", mask)
        )
        yield doc_id, tuple(
            match.span() for match in re.finditer(b"\1+", mask)
        ), kept_bytes


def collect_dedup_results(df):
    return row_multiset(
        *(
            (row.doc_id, tuple(map(tuple, row.spans)), bytes(row.kept_bytes))
            for row in df.collect()
        )
    )


@pytest.mark.parametrize("keep_first", [True, False])
def test_dedup_matches_brute_force_on_boundaries_overlaps_skew_and_edge_cases(
    spark, keep_first
):
    passage = generate_text("passage", 70)
    letters = "".join(random.Random(0).choices("abcdefgh", k=800))
    rows = [
        (1, f"<{letters[:200]}>"),
        (2, f"[{letters[:200]}]"),
        (3, f"<{letters[200:399]}>"),
        (4, f"[{letters[200:399]}]"),
        (5, letters[400:550]),
        (6, letters[550:700]),
        (7, letters[400:700]),
        (8, "z" * 200),
        (9, "y" * 201),
        (10, "ab" * 40_000 + " tail"),
        (11, f"{generate_text(11, 50)} | {generate_text(11, 50)}"),
        (12, f"a{generate_text(12, 50)}é"),
        (13, f"b{generate_text(12, 50)}è"),
        (14, generate_text("long", 40_000)[-300:]),
        *(
            (
                100 + index,
                f"{generate_text(index + 100, 30)} {passage} {generate_text(index + 500, 30)}",
            )
            for index in range(60)
        ),
        *((200 + index, generate_text("copied", 80)) for index in range(300)),
        *[(15, generate_text("long and repeated", 12_000))] * 4,
        *make_edge_case_rows(),
    ]
    rule = SubstringDedupRule(keep_first=keep_first, max_anchor_bytes=3_000)
    result_df = dedup_substrings(
        corpus(spark, rows, "spans", "bytes", "offset", "kept_bytes"), rule
    )
    assert collect_dedup_results(result_df) == row_multiset(
        *brute_force_substring_dedup(rows, rule)
    )
    assert result_df.filter("doc_id = 13").select("kept_text", "offset").first() == (
        "b\ufffd",
        "mine",
    )


@pytest.mark.parametrize(
    "rule",
    [SubstringDedupRule(14, True), SubstringDedupRule(15, False, max_anchor_bytes=500)],
)
def test_dedup_matches_brute_force_on_random_texts_over_binary_alphabet(
    spark, like_large_data, rule
):
    rng = random.Random(rule.window)
    rows = [
        (index, "".join(rng.choices("ab", k=rng.randrange(80)))) for index in range(150)
    ]
    assert collect_dedup_results(
        dedup_substrings(corpus(spark, rows), rule)
    ) == row_multiset(*brute_force_substring_dedup(rows, rule))


def test_empty_corpus_returns_no_rows(spark):
    assert (
        dedup_substrings(corpus(spark, []))
        .select("spans", "kept_bytes", "kept_text")
        .isEmpty()
    )


def test_repeated_substrings_plan_matches_brute_force(spark, data_dir):
    rows = read_parquet_rows(data_dir, "documents", "doc_id", "text")
    expected = []
    for doc_id, spans, kept_bytes in brute_force_substring_dedup(
        rows, SubstringDedupRule(200, keep_first=False)
    ):
        n_removed_bytes = sum(end - start for start, end in spans)
        expected.append(
            (
                doc_id,
                len(kept_bytes) + n_removed_bytes,
                n_removed_bytes,
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert collect_row_counts(
        plans.repeated_substrings(spark, data_dir)
    ) == row_multiset(*expected)
