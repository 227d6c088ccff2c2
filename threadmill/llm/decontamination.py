"""Detect and remove benchmark contamination in training data.

The benchmark's word n-gram hashes are broadcast. Each task scans its texts with a sliding window and verifies every
hash match token by token, so the corpus is read once and never shuffled.
"""

from collections.abc import Iterator, Sequence
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array_union,
    arrow_udf,
    coalesce,
    col,
    size,
    sort_array,
    when,
)

from threadmill.llm.arrays import (
    to_list_array,
    ranges_to_mask,
    batch_by_size,
    find_segment_indices,
    make_batched_text_udf,
    find_true_runs,
)
from threadmill.llm.corpus import (
    select_with_row_struct,
    store,
    text_bytes,
    flatten_struct,
)
from threadmill.llm.tokens import Tokens, tokenize_lowercase, ngrams

# Indexing this much benchmark text takes about 100 MB.
MAX_INDEXED_BYTES = 8 << 20

_PREFILTER_BITS = 22
_SCAN_RESULT_SCHEMA = "n_words long, hit_words array<long>, item_ids array<string>"


def _build_window_index(items: Sequence[Row], window: int) -> dict:
    """Index the n-grams of the benchmark items, grouped by length in words and sorted by hash within each group."""
    tokens = tokenize_lowercase([bytes(item.text) for item in items])
    lengths = np.minimum(np.diff(tokens.bounds), window)
    windows = {}
    prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
    for length in np.unique(lengths[lengths > 0]).tolist():
        item_ngrams = ngrams(tokens.hashes, tokens.bounds, length)
        indices = np.flatnonzero(lengths[item_ngrams.texts] == length)
        indices = indices[np.argsort(item_ngrams.hashes[indices])]
        windows[length] = tuple(column[indices] for column in item_ngrams)
        prefilter[item_ngrams.hashes[indices] >> 64 - _PREFILTER_BITS] = True
    return {
        "ids": [item.item_id for item in items],
        "words": tuple(tokens),
        "windows": windows,
        "sieve": prefilter,
    }


def _find_window_matches(
    tokens: Tokens, index: dict
) -> Iterator[tuple[int, int, int, frozenset[str]]]:
    """Yield (text index, first token index, length, benchmark item IDs) for each verified n-gram match."""
    item_tokens = Tokens(*index["words"])
    for length, (hashes, starts, item_indices) in index["windows"].items():
        doc_ngrams = ngrams(tokens.hashes, tokens.bounds, length)
        candidates = np.flatnonzero(
            index["sieve"][doc_ngrams.hashes >> 64 - _PREFILTER_BITS]
        )
        lows, highs = (
            np.searchsorted(hashes, doc_ngrams.hashes[candidates], side)
            for side in ("left", "right")
        )
        ids_by_ngram: dict[tuple[bytes, ...], frozenset[str]] = {}
        for hit, low, high in np.stack([candidates, lows, highs], axis=1)[
            lows < highs
        ].tolist():
            ngram = tokens.spell(doc_ngrams.firsts[hit], length)
            if ngram not in ids_by_ngram:
                matches = (
                    entry
                    for entry in range(low, high)
                    if item_tokens.spell(starts[entry], length) == ngram
                )
                ids_by_ngram[ngram] = frozenset(
                    index["ids"][item_indices[entry]] for entry in matches
                )
            if ids_by_ngram[ngram]:
                yield doc_ngrams.texts[hit], doc_ngrams.firsts[
                    hit
                ], length, ids_by_ngram[ngram]


def _scan(spark: SparkSession, items: Sequence[Row], window: int) -> Column:
    index = spark.sparkContext.broadcast(_build_window_index(items, window))

    def scan_batch(texts: list[bytes]) -> pa.Array:
        tokens = tokenize_lowercase(texts)
        is_hit = np.zeros(len(tokens.hashes), bool)
        id_sets_by_text = [set() for _ in texts]
        for text_index, start, length, item_ids in _find_window_matches(
            tokens, index.value
        ):
            is_hit[start : start + length] = True
            id_sets_by_text[text_index].add(item_ids)
        hits = np.flatnonzero(is_hit)
        columns = [
            np.diff(tokens.bounds),
            to_list_array(
                hits - tokens.bounds[find_segment_indices(hits, tokens.bounds)],
                np.searchsorted(hits, tokens.bounds),
            ),
            pa.array(
                [sorted(set().union(*id_sets) - {None}) for id_sets in id_sets_by_text],
                pa.list_(pa.string()),
            ),
        ]
        return pa.StructArray.from_arrays(columns, ["n_words", "hit_words", "item_ids"])

    return make_batched_text_udf(scan_batch, _SCAN_RESULT_SCHEMA)(text_bytes())


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    max_share: float = 0.05,
    max_indexed_bytes: int = MAX_INDEXED_BYTES,
) -> DataFrame:
    """Flag the words in ``docs`` covered by an n-gram of ``window`` words that also occurs in a benchmark item.

    Words are runs of ASCII alphanumeric or non-ASCII characters, with A-Z lowercased. An item shorter than ``window``
    is treated as a single n-gram. Adds ``n_words``, ``hit_words`` (positions of matched words), ``n_hit`` (their
    count), ``item_ids`` (sorted, distinct strings) and ``contaminated`` (true if the document has matches and the
    fraction of matched words is at least ``max_share``).

    At most ``max_indexed_bytes`` of the benchmark (``item_id``, ``text``) are broadcast at a time. A larger benchmark
    is processed in batches, with one pass over the corpus per batch.

    Null and empty texts in either input have no words, and long texts are not truncated. An item with a null ID still
    flags words but is omitted from ``item_ids``, and a duplicate item is listed once. Each row's result depends only
    on its text. Result columns overwrite input columns of the same name. An empty benchmark matches nothing, and an
    empty corpus produces an empty result.
    """
    items = benchmark.select(
        col("item_id").cast("string"), text_bytes().alias("text")
    ).toLocalIterator()
    batches = batch_by_size(
        items, max_indexed_bytes, size=lambda item: len(item.text) + 1
    )
    results = flatten_struct(docs, _scan(docs.sparkSession, next(batches, []), window))
    for batch in batches:
        merged_columns = {
            name: sort_array(array_union(name, f"_more.{name}"))
            for name in ("hit_words", "item_ids")
        }
        results = store(results).withColumn(
            "_more", _scan(docs.sparkSession, batch, window)
        )
        results = results.withColumns(merged_columns).drop("_more")
    n_hit = size("hit_words").cast("long")
    contaminated = when(n_hit > 0, n_hit / col("n_words") >= max_share).otherwise(False)
    return results.withColumns({"n_hit": n_hit, "contaminated": contaminated})


def _remove_words(text: bytes, positions: np.ndarray) -> bytes:
    tokens = tokenize_lowercase([text])
    starts, ends = find_true_runs(
        ranges_to_mask(len(tokens.hashes), positions, positions + 1)
    )
    retained_spans = zip(
        [0, *tokens.ends[ends - 1]], [*tokens.begins[starts], len(text)]
    )
    return b"".join(text[start:end] for start, end in retained_spans)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    remove: Literal["documents", "spans"] = "documents",
    **options,
) -> DataFrame:
    """Drop contaminated documents from ``docs``, or remove every span of matched words from their text.

    Everything else is returned unchanged, including null texts and all other columns. See ``find_contamination``
    for ``options`` and edge case handling.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"cannot remove {remove!r}")
    results = find_contamination(
        select_with_row_struct(docs, "text"), benchmark, **options
    )
    if remove == "documents":
        return results.filter(~col("contaminated")).select("row.*")

    @arrow_udf("binary")
    def remove_spans(texts: pa.Array, hits: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), hits)
        return pa.array(
            [
                text and _remove_words(text, positions.values.to_numpy())
                for text, positions in pairs
            ],
            pa.binary(),
        )

    cleaned_text = remove_spans(when(col("n_hit") > 0, text_bytes()), "hit_words").cast(
        "string"
    )
    return results.select(
        col("row").withField("text", coalesce(cleaned_text, "text")).alias("row")
    ).select("row.*")
