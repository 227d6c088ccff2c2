import re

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
)
from threadmill.llm import line_links, plans
from threadmill.llm.line_dedup import LineSimilarity, dedup_lines
from threadmill.storage import spool

HIGH_RECALL_SIMILARITY = LineSimilarity(recall=0.99999, max_hashes=96, block_texts=16)


def brute_force_line_dedup(rows):
    """Yield the expected (doc_id, n_lines, kept text, removed lines) tuples by comparing all pairs of lines."""
    docs = [(doc_id, text or "") for doc_id, text, *_ in rows]
    first_occurrence = {}
    for doc_id, text in sorted(set(docs), key=by_id):
        for line_no, line in enumerate(text.split("\n")):
            if line.strip(" \t\r"):
                first_occurrence.setdefault(line, (doc_id, line_no))
    roots = find_component_roots(
        first_occurrence,
        find_similar_set_pairs(
            {line: make_ngram_set(line, 9) for line in first_occurrence}
        ),
    )
    for doc_id, text in docs:
        lines = dict(enumerate(text.split("\n")))
        root_positions = {
            line_no: first_occurrence[roots[line]]
            for line_no, line in lines.items()
            if line in roots
        }
        removed = {
            line_no: (line_no, *position)
            for line_no, position in root_positions.items()
            if position != (doc_id, line_no)
        }
        kept_text = "\n".join(
            line for line_no, line in lines.items() if line_no not in removed
        )
        yield doc_id, len(lines), kept_text, tuple(removed.values())


def collect_dedup_results(df):
    rows = df.collect()
    return row_multiset(
        *(
            (row.doc_id, row.n_lines, row.kept_text, tuple(map(tuple, row.removed)))
            for row in rows
        )
    )


def test_duplicates_near_duplicates_chains_and_edge_cases_match_brute_force(spark):
    line = generate_text("line", 50)
    chain = [generate_text("chain", 50)]
    for step in range(6):
        chain.append(mutate_text(chain[-1], step, 2))
    rows = [
        (1, f"{line}\n\nok\n{line}\n\n"),
        (2, f"ok\nOK\n{mutate_text(line, 1)}\n{mutate_text(line, 2, 12)}"),
        (
            3,
            "All rights reserved\n東京の😀天気は明日から晴れるでしょうと予報されています",
        ),
        (
            4,
            "All rights reserved.\n東京の😀天気は明日から晴れるでしょうと予報されています。",
        ),
        *((10 + index, text) for index, text in enumerate(chain[::2] + chain[1::2])),
        *(
            (
                100 + index,
                mutate_text(generate_text(index % 8, 40), index, 1 + index % 3),
            )
            for index in range(80)
        ),
        *make_edge_case_rows(),
    ]
    result = dedup_lines(
        corpus(spark, rows, "removed", "line", "node", "kept_text"),
        HIGH_RECALL_SIMILARITY,
    )
    assert collect_dedup_results(result) == row_multiset(*brute_force_line_dedup(rows))
    assert collect_row_counts(result, "line", "node") == {("mine", "mine"): len(rows)}


def test_tiling_oversized_bucket_preserves_all_matches(spark, like_large_data):
    rows = [
        (index, mutate_text(generate_text("crowd", 45), index, 1 + index % 3))
        for index in range(150)
    ]
    rows += [(index, "the same footer") for index in range(150, 1500)]
    assert collect_dedup_results(
        dedup_lines(corpus(spark, rows), HIGH_RECALL_SIMILARITY)
    ) == row_multiset(*brute_force_line_dedup(rows))


def test_lines_with_shared_prefix_match_only_when_similar(spark):
    long_suffix_lines = [
        f"{generate_text('much quoted', 60)} {generate_text(seed, 20)}"
        for seed in range(120)
    ]
    short_suffix_lines = [
        f"{generate_text('much quoted', 60)} {generate_text(-seed, seed)}"
        for seed in range(1, 16)
    ]
    rows = list(
        enumerate(
            [
                *long_suffix_lines,
                *short_suffix_lines,
                mutate_text(long_suffix_lines[0], 1),
                long_suffix_lines[1],
            ]
        )
    )
    assert collect_dedup_results(
        dedup_lines(corpus(spark, rows), HIGH_RECALL_SIMILARITY)
    ) == row_multiset(*brute_force_line_dedup(rows))


def test_oversized_bucket_generates_few_candidate_pairs_per_line(spark, monkeypatch):
    pair_counts = []
    original_fn = line_links._linked_circles

    def record_pair_count(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_fn(pairs_df, *args)

    monkeypatch.setattr(line_links, "_linked_circles", record_pair_count)
    rows = [
        (
            seed,
            f"{generate_text('much quoted', 60)} {generate_text(seed, 4 + seed % 9)}",
        )
        for seed in range(500)
    ]
    assert collect_dedup_results(dedup_lines(corpus(spark, rows))) == row_multiset(
        *brute_force_line_dedup(rows)
    )
    assert sum(pair_counts) < 2 * len(rows)


def test_physical_plans_contain_no_python_udfs(spark, monkeypatch, capsys):
    def explain_and_spool(df, scratch_dir):
        df.explain()
        return spool(df, scratch_dir)

    monkeypatch.setattr("threadmill.llm.corpus.spool", explain_and_spool)
    rows = [
        (1, generate_text("line", 80)),
        (2, f"{mutate_text(generate_text('line', 80), 1)}\nok\nok"),
    ]
    result = dedup_lines(corpus(spark, rows))
    result.explain()
    explain_output = capsys.readouterr().out
    assert explain_output.count("Physical Plan") > 1 and not re.search(
        "EvalPython|InArrow|InPandas", explain_output
    )
    assert collect_dedup_results(result) == row_multiset(*brute_force_line_dedup(rows))


def test_default_banding_finds_pairs_just_above_threshold(spark):
    pairs = [
        (generate_text(seed, 22), mutate_text(generate_text(seed, 22), seed))
        for seed in range(600)
    ]
    similarities = [
        find_similar_set_pairs(
            dict(enumerate(make_ngram_set(line, 9) for line in pair))
        ).get((0, 1), 0)
        for pair in pairs
    ]
    result = dedup_lines(corpus(spark, list(enumerate(map("\n".join, pairs)))))
    detected_ids = {row.doc_id for row in result.collect() if row.removed}
    near_threshold_ids = {
        index for index, jaccard in enumerate(similarities) if 0 < jaccard < 0.83
    }
    assert len(near_threshold_ids) > 100 and len(
        detected_ids & near_threshold_ids
    ) >= 0.97 * len(near_threshold_ids)
    assert all(similarities[index] for index in detected_ids)


def test_empty_corpus(spark):
    assert (
        dedup_lines(corpus(spark, []))
        .select("n_lines", "kept_text", "removed")
        .isEmpty()
    )


def test_plan_removes_duplicate_lines_from_sample_documents(spark, data_dir):
    texts = dict(read_parquet_rows(data_dir, "documents", "doc_id", "text"))
    result = plans.fuzzy_line_dedup(spark, data_dir).collect()
    output_lines = [
        line for row in result for line in row.text.split("\n") if line.strip()
    ]
    assert len(result) == len(texts) and len(output_lines) == len(set(output_lines))
    canonical_lines = {
        texts[doc_id].split("\n")[line_no]
        for row in result
        for _, doc_id, line_no in row.removed
    }
    assert canonical_lines and canonical_lines <= set(output_lines)
