"""Exact substring deduplication using longest-previous-factor arrays.

A suffix array of the whole corpus does not fit on one machine, so suffixes are partitioned to co-locate equal windows:

1. A window's *anchor* is its fixed-length substring with the lowest hash (a minimizer; Roberts et al., 2004). Equal
   windows have equal anchors. Adjacent windows usually share an anchor, and together form one *segment*.
2. Segments whose anchor occurs only once contain no duplicates and are filtered out. So far, only hashes are shuffled.
3. Identical segments are deduplicated, keeping the earliest, so a passage with a billion copies is sorted only once.
4. A suffix array is built over the segments of each batch of anchors to find every window's longest earlier match.
5. Hot anchors, with too many distinct segments for one task, are repartitioned using whole windows as anchors.

Hashes are used only for partitioning. Matches are found by comparing bytes, so the result is exact.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    make_valid_utf8,
    size,
    sort_array,
    struct,
    substring,
    when,
)

from threadmill.llm.arrays import (
    ranges_to_mask,
    sliding_uint64,
    batch_by_size,
    mix64,
    sizes_to_offsets,
    find_segment_indices,
    find_true_runs,
)
from threadmill.llm.corpus import (
    DOC_KEY_COLUMN,
    join_document_results,
    document_key,
    store,
    text_bytes,
)
from threadmill.llm.suffixes import SuffixArray
from threadmill.operators.keys import KeySet
from threadmill.storage import Location, temporary_scratch_dir

_WINDOWS_PER_BATCH = 1 << 15
_POSITION_MASK = np.uint64((1 << 24) - 1)
_MAX_SEGMENT_WINDOWS = 512
_SUFFIX_ARRAY_BYTES = 1 << 16
# A text or segment is identified by its document key and its byte offset in that document.
_POSITION_COLUMNS = [DOC_KEY_COLUMN, "offset"]


@dataclass(frozen=True)
class SubstringDedupRule:
    """Settings for removing duplicate ``window``-byte substrings. ``keep_first`` retains the earliest occurrence.

    ``max_anchor_bytes`` limits how much one anchor contributes to a suffix array, which needs about 100 bytes of memory
    per input byte. It does not affect the result.
    """

    window: int = 200
    keep_first: bool = True
    max_anchor_bytes: int = 1 << 21

    def __post_init__(self):
        if not 8 <= self.window <= 1 << 20:
            raise ValueError("the window must be between 8 bytes and 1 MB long")


def _hash_substrings(data: bytes, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes, starting from eight bytes and doubling the span."""
    hashes, span = sliding_uint64(data)[:-7].copy(), 8
    while span < length:
        shift = min(span, length - span)
        hashes = mix64(hashes[:-shift]) + hashes[shift:]
        span = span + shift
    return hashes


def _sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the position of the first minimum in each sliding window of ``window_size`` hashes."""
    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < window_size:
        shift = min(span, window_size - span)
        minima = np.minimum(minima[:-shift], minima[shift:])
        span = span + shift
    return minima & _POSITION_MASK


def _split_into_segments(
    texts: list[bytes], window: int, anchor_bytes: int
) -> Iterator[np.ndarray]:
    """Yield the segments of ``texts`` as array columns: (text index, start, window count, anchor, anchor count)."""
    data = b"".join(texts)
    offsets = sizes_to_offsets([len(text) for text in texts])
    text_bounds = np.union1d(offsets, offsets - window + 1)
    base = 0
    while base + window <= len(data):
        hashes = _hash_substrings(
            data[base : base + _WINDOWS_PER_BATCH + 2 * window], anchor_bytes
        )
        anchor_positions = _sliding_argmin(hashes, window - anchor_bytes + 1)
        is_boundary = np.ones(len(anchor_positions) + 1, bool)
        is_boundary[1:-1] = anchor_positions[1:] != anchor_positions[:-1]
        is_boundary[
            text_bounds[
                slice(
                    *np.searchsorted(text_bounds, [base, base + len(anchor_positions)])
                )
            ]
            - base
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        begins = base + boundaries[:-1]
        text_indices = find_segment_indices(begins, offsets)
        runs = np.stack(
            [
                text_indices,
                begins - offsets[text_indices],
                np.diff(boundaries),
                hashes[anchor_positions[boundaries[:-1]]].view(np.int64),
            ]
        )
        text_indices, starts, window_counts, anchors = runs[
            :, begins + window <= offsets[text_indices + 1]
        ]

        # In periodic text the same anchor recurs every few bytes, so merge those consecutive runs.
        group_keys = np.stack([text_indices, anchors, starts // _MAX_SEGMENT_WINDOWS])
        first_runs = np.flatnonzero(np.diff(group_keys, prepend=-1).any(axis=0))
        merged_counts = np.add.reduceat(window_counts, first_runs)
        segments = np.stack(
            [
                text_indices[first_runs],
                starts[first_runs],
                merged_counts,
                anchors[first_runs],
                np.diff(first_runs, append=len(text_indices)),
            ]
        )

        # Defer a possibly incomplete segment to the next iteration, so that a text is split the same way regardless of
        # its position in the batch.
        base += len(anchor_positions)
        is_deferred = (
            offsets[text_indices[first_runs]] + starts[first_runs] + merged_counts
            == base
        ) & (base + window <= len(data))
        base -= merged_counts[is_deferred].sum()
        yield segments[:, ~is_deferred]


def _find_candidate_segments(
    texts: DataFrame, window: int, anchor_bytes: int, output_dir: Location
) -> DataFrame:
    """Return each text's segments with a repeated anchor (``stretches``) and its input row count (``rows``)."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if chunks := list(
                _split_into_segments(batch["bytes"].to_pylist(), window, anchor_bytes)
            ):
                text_indices, *columns = np.concatenate(chunks, axis=1)
                position_columns = (
                    batch.select(_POSITION_COLUMNS).take(text_indices).columns
                )
                yield pa.record_batch(
                    [*position_columns, *columns],
                    [*_POSITION_COLUMNS, "start", "windows", "anchor", "occurrences"],
                )

    schema = (
        texts.select(*_POSITION_COLUMNS).schema.toDDL()
        + ", start long, windows long, anchor long, occurrences long"
    )
    with temporary_scratch_dir(texts.sparkSession) as scratch_dir:
        segments = store(texts.mapInArrow(split_batches, schema), scratch_dir)
        anchor_counts = segments.groupBy("anchor").agg(
            F.sum("occurrences").alias("total")
        )
        candidates = segments.join(
            store(anchor_counts.filter("total > 1").select("anchor"), scratch_dir),
            "anchor",
            "left_semi",
        )
        segment_set = collect_set(struct("start", "windows", "anchor", "occurrences"))
        segments_by_text = candidates.groupBy(*_POSITION_COLUMNS).agg(
            segment_set.alias("stretches"),
            (count("*") / size(segment_set)).alias("rows"),
        )
        return store(segments_by_text, output_dir)


def _match_segments(
    segments: list[bytes], rule: SubstringDedupRule
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return duplicate byte ranges as (segment indices, begins, ends). ``segments`` must be ordered earliest first."""
    offsets = sizes_to_offsets([len(segment) for segment in segments])
    suffix_array = SuffixArray(np.frombuffer(b"".join(segments), np.uint8), rule.window)
    is_window_start = ranges_to_mask(
        offsets[-1], offsets[:-1], offsets[1:] - rule.window + 1
    )
    lengths, match_positions = suffix_array.longest_previous_factors(is_window_start)
    is_duplicate = lengths >= rule.window
    if not rule.keep_first:
        is_duplicate[match_positions[is_duplicate]] = True
    begins, ends = find_true_runs(is_duplicate)
    segment_indices = find_segment_indices(begins, offsets)
    return (
        segment_indices,
        begins - offsets[segment_indices],
        ends - offsets[segment_indices] + rule.window - 1,
    )


def _match_by_anchor(segments: DataFrame, rule: SubstringDedupRule) -> DataFrame:
    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["size"].to_pylist()
            for anchor_indices in batch_by_size(
                range(len(sizes)), _SUFFIX_ARRAY_BYTES, sizes.__getitem__
            ):
                keys, offsets, contents = (
                    batch["pieces"]
                    .slice(anchor_indices[0], len(anchor_indices))
                    .flatten()
                    .flatten()
                )
                segment_indices, begins, ends = _match_segments(
                    contents.to_pylist(), rule
                )
                base = offsets.to_numpy()[segment_indices]
                yield pa.record_batch(
                    [keys.take(segment_indices), base + begins, base + ends],
                    [DOC_KEY_COLUMN, "begin", "end"],
                )

    segments_by_anchor = segments.groupBy("anchor").agg(
        sort_array(collect_list(struct(*_POSITION_COLUMNS, "bytes"))).alias("pieces"),
        F.sum(F.length("bytes")).alias("size"),
    )
    return segments_by_anchor.mapInArrow(
        match_batches,
        segments.select(DOC_KEY_COLUMN).schema.toDDL() + ", begin long, end long",
    )


def _find_duplicate_ranges(
    texts: DataFrame, rule: SubstringDedupRule, anchor_bytes: int, scratch_dir: Location
) -> DataFrame:
    """Return document byte ranges (``begin``, ``end``) that together cover exactly the duplicates in ``texts``."""
    segments_by_text = _find_candidate_segments(
        texts, rule.window, anchor_bytes, scratch_dir
    )
    length = col("windows") + (rule.window - 1)
    begin = col("offset") + col("start")

    candidate_texts = (
        KeySet(segments_by_text.select(*_POSITION_COLUMNS))
        .keep(texts)
        .dropDuplicates(_POSITION_COLUMNS)
    )
    segments = candidate_texts.join(segments_by_text, _POSITION_COLUMNS).select(
        *_POSITION_COLUMNS, "bytes", "rows", inline("stretches")
    )
    content = substring("bytes", (col("start") + 1).cast("int"), length.cast("int"))
    deduplicated = segments.select(
        "anchor",
        content.alias("bytes"),
        DOC_KEY_COLUMN,
        begin.alias("offset"),
        "occurrences",
        "rows",
    )
    deduplicated = deduplicated.groupBy("anchor", "bytes").agg(
        F.min(struct(*_POSITION_COLUMNS)).alias("first"),
        F.sum("rows").alias("copies"),
        F.max("occurrences").alias("occurrences"),
    )
    distinct_segments = store(
        deduplicated.select("first.*", "*", F.length("bytes").alias("size")).drop(
            "first"
        ),
        scratch_dir,
    )

    first_occurrences = distinct_segments.select(
        DOC_KEY_COLUMN, "offset", col("offset") + col("size"), "copies"
    ).toDF(DOC_KEY_COLUMN, "begin", "end", "copies")
    ranges = (
        segments_by_text.select(*_POSITION_COLUMNS, inline("stretches"))
        .select(DOC_KEY_COLUMN, begin.alias("begin"), (begin + length).alias("end"))
        .join(first_occurrences, [DOC_KEY_COLUMN, "begin"], "left_anti")
    )
    if not rule.keep_first:
        ranges = ranges.union(first_occurrences.filter("copies > 1").drop("copies"))

    is_hot = (F.sum("size") > rule.max_anchor_bytes) & lit(anchor_bytes < rule.window)
    anchor_stats = distinct_segments.groupBy("anchor").agg(
        F.sum("occurrences").alias("total"), is_hot.alias("is_hot")
    )
    candidates = distinct_segments.join(
        store(anchor_stats.filter("total > 1"), scratch_dir), "anchor"
    )
    candidates = store(
        candidates.select("anchor", *_POSITION_COLUMNS, "bytes", "is_hot"), scratch_dir
    )
    ranges = ranges.union(_match_by_anchor(candidates.filter(~col("is_hot")), rule))
    hot_segments = candidates.filter("is_hot").select(*_POSITION_COLUMNS, "bytes")
    return (
        ranges
        if hot_segments.isEmpty()
        else ranges.union(
            _find_duplicate_ranges(hot_segments, rule, rule.window, scratch_dir)
        )
    )


def find_duplicate_spans(
    docs: DataFrame, rule: SubstringDedupRule = SubstringDedupRule()
) -> DataFrame:
    """Return the key and merged duplicate ``spans`` (``begin``, ``end``) of each document that has any."""
    texts = docs.select(
        document_key(), lit(0).cast("long").alias("offset"), text_bytes().alias("bytes")
    )
    anchor_bytes = max(8, 1 << (rule.window // 3).bit_length() - 1)
    window_spec = Window.partitionBy(DOC_KEY_COLUMN).orderBy("begin", "end")
    max_previous_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    with temporary_scratch_dir(docs.sparkSession) as scratch_dir:
        spans = (
            _find_duplicate_ranges(texts, rule, anchor_bytes, scratch_dir)
            .withColumn("after_gap", col("begin") > max_previous_end)
            .withColumn(
                "span",
                count_if("after_gap").over(
                    window_spec.rowsBetween(Window.unboundedPreceding, 0)
                ),
            )
            .groupBy(DOC_KEY_COLUMN, "span")
            .agg(
                struct(F.min("begin").alias("begin"), F.max("end").alias("end")).alias(
                    "range"
                )
            )
        )
        return store(
            spans.groupBy(DOC_KEY_COLUMN).agg(
                sort_array(collect_list("range")).alias("spans")
            )
        )


def _remove_spans(text: bytes, spans: list[dict[str, int]]) -> bytes:
    kept_ranges = zip(
        [0, *(span["end"] for span in spans)],
        [*(span["begin"] for span in spans), len(text)],
    )
    return b"".join(text[begin:end] for begin, end in kept_ranges)


def dedup_substrings(
    docs: DataFrame, rule: SubstringDedupRule = SubstringDedupRule()
) -> DataFrame:
    """Remove all bytes covered by duplicate substrings. Duplicates are detected in the original input and may overlap.

    Adds ``spans`` (the removed UTF-8 byte ranges), ``kept_bytes`` and ``kept_text``, in which partially removed
    characters become U+FFFD. The earliest occurrence is determined by ``doc_id`` (nulls first), then by position.

    A substring never crosses a document boundary, but may be duplicated within one document. Null text is treated as
    empty, and texts shorter than the window are unchanged. Duplicate rows match each other and get the same result;
    neither counts as the later occurrence. Result columns replace input columns of the same name, and empty input
    produces empty output.
    """

    @arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), spans.to_pylist())
        return pa.array(
            [text and _remove_spans(text, text_spans) for text, text_spans in pairs],
            pa.binary(),
        )

    kept_bytes = coalesce(
        remove_spans_udf(when(isnotnull("spans"), text_bytes()), "spans"), text_bytes()
    )
    return (
        join_document_results(docs, find_duplicate_spans(docs, rule))
        .withColumns({"kept_bytes": kept_bytes, "spans": coalesce("spans", array())})
        .withColumn("kept_text", make_valid_utf8(col("kept_bytes").cast("string")))
    )
