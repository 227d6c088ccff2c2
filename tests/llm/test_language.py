import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import collect_row_counts
from tests.llm.corpora import (
    corpus,
    make_edge_case_rows,
    generate_text,
    read_parquet_rows,
)
from threadmill.llm import plans
from threadmill.llm.language import (
    build_automaton,
    count_phrases,
    identify_languages,
    train_language_models,
)

# Synthetic languages; "aa" and "bb" share the same alphabet.
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "ten"],
    "bb": ["ak", "ol", "im", "net"],
    "cc": list("東京天気明日晴予報"),
}


def brute_force_phrase_count(text, sample):
    count, start = 0, 0
    while start < len(text):
        end = start + 1
        while end <= len(text) and text[start:end] in sample:
            end += 1
        count, start = count + 1, end
    return count


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.text("abé", min_size=1, max_size=80),
    st.lists(st.text("abéz", max_size=60), max_size=5),
)
def test_automaton_phrase_counts_match_brute_force(sample, texts):
    phrase_counts, _ = count_phrases(texts, [build_automaton(sample)])
    assert phrase_counts[:, 0].tolist() == [
        brute_force_phrase_count(text, sample) for text in texts
    ]


@pytest.fixture(scope="module")
def model(spark):
    doc_counts = {"aa": 400, "bb": 3, "cc": 20}
    rows = [
        (seed, generate_text(seed, 50, SYLLABLES[lang]), lang)
        for lang, count in doc_counts.items()
        for seed in range(count)
    ]
    rows += [
        (1, "q", "tiny"),
        (2, None, "void"),
        (3, "12 !", "void"),
        (None, "unlabelled", None),
    ]
    return train_language_models(
        corpus(spark, rows, "rank"), sample_rows=50, sample_chars=5_000
    )


def test_training_caps_sample_size_and_skips_languages_without_alphabetic_text(model):
    assert sorted(model) == ["aa", "bb", "cc", "tiny"]
    assert 4_000 < model["aa"].length <= 5_050


def test_identifies_low_resource_languages_and_scores_full_text(spark, model):
    rows = [
        (seed, generate_text(seed, 8, SYLLABLES[lang]).upper(), lang)
        for lang in SYLLABLES
        for seed in range(500, 520)
    ]
    rows.append(
        (
            0,
            generate_text(0, 3_000, SYLLABLES["aa"])
            + " "
            + generate_text(0, 100_000, SYLLABLES["bb"]),
            "bb",
        )
    )
    result = identify_languages(corpus(spark, rows), model).collect()
    assert all(row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in result)


def test_edge_case_rows(spark, model):
    result = identify_languages(
        corpus(spark, make_edge_case_rows(), "score", "lang_pred", "other"), model
    ).collect()
    assert len(result) == len(make_edge_case_rows()) and {
        row.other for row in result
    } == {"mine"}
    assert {(row.doc_id, row.score) for row in result if row.lang_pred == "und"} == {
        (9001 + n, 0) for n in range(4)
    }


def test_empty_tables(spark, model):
    assert (
        identify_languages(corpus(spark, []), model)
        .select("lang_pred", "score")
        .isEmpty()
    )
    untrained_result = identify_languages(
        corpus(spark, [(1, "text")]), train_language_models(corpus(spark, []))
    )
    assert collect_row_counts(untrained_result, "lang_pred", "score") == {
        ("und", 0.0): 1
    }


def test_training_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 2"):
        train_language_models(
            corpus(spark, [(1, "a", "a"), (2, "b", "b"), (3, "c", "c")]),
            max_languages=2,
        )


def test_held_out_accuracy_on_sample_documents(spark, data_dir):
    labels = dict(read_parquet_rows(data_dir, "documents", "doc_id", "lang"))
    result = plans.language_id(spark, data_dir).collect()
    assert {row.doc_id: row.held_out for row in result} == {
        key: zlib.crc32(b"%d" % key) % 3 == 1 for key in labels
    }
    is_correct = [row.lang_pred == labels[row.doc_id] for row in result if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct)
