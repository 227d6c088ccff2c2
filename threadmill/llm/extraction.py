"""Main text extraction from web pages, using suffix arrays to detect per-host boilerplate.

Each page is serialized to a token stream of its blocks' words and enclosing elements. A suffix array over a host's
concatenated streams finds the n-grams that repeat across many distinct pages. Blocks covered by these n-grams are
removed as part of the host's template; blocks with a unique token run are kept.

Repetition cannot detect ads or comments that vary between pages, or any boilerplate on a single-page host, so blocks
that the markup identifies as boilerplate are also removed.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    ceil,
    col,
    collect_list,
    collect_set,
    inline,
    isnotnull,
    length,
    lit,
    lower,
    nullif,
    pmod,
    regexp_extract,
    struct,
    when,
    xxhash64,
)

from threadmill.llm.arrays import (
    ranges_to_mask,
    expand_counts,
    batch_by_size,
    sizes_to_offsets,
    find_segment_indices,
    make_batched_text_udf,
    find_true_runs,
)
from threadmill.llm.corpus import store, text_bytes
from threadmill.llm.html_blocks import ARTICLE, UNMARKED, Block, extract_text_blocks
from threadmill.llm.suffixes import SuffixArray
from threadmill.llm.tokens import NON_SPACE_BYTE_CLASSES, Ngrams, ngrams, tokenize
from threadmill.storage import temporary_scratch_dir

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)"
)
# Each partition of a large host emits the n-grams that reach this fraction of the host-level share threshold.
_REPORTED_FRACTION = 0.1
# Each block has one opening and one closing marker in the token stream.
_MARKER_TOKENS_PER_BLOCK = 2
_COUNTS_SCHEMA = "host string, part_pages long, string array<long>, n_pages array<long>"


@dataclass(frozen=True)
class TemplateRule:
    """Thresholds for classifying an n-gram of ``run_tokens`` tokens as template text.

    The n-gram must occur on at least ``min_pages`` and at least ``min_share`` of a host's distinct pages. Articles
    quote and copy each other, so the stricter ``*_in_article`` thresholds apply inside article markup.
    A host with more than ``part_bytes`` of HTML is split into partitions, each with its own suffix array.
    """

    run_tokens: int = 5
    min_pages: int = 3
    min_share: float = 0.3
    min_pages_in_article: int = 5
    min_share_in_article: float = 0.8
    part_bytes: int = 2 << 20


def _host() -> Column:
    return nullif(lower(regexp_extract("url", _HOST_PATTERN, 1)), lit(""))


def _serialize_blocks(blocks: Sequence[Block]) -> bytes:
    return " ".join(f"<{block.element}> {block.text} </>" for block in blocks).encode()


def _parse_blocks(page: bytes) -> list[Block]:
    return extract_text_blocks(page.decode("utf-8-sig", errors="replace"))


def _serialize_pages(pages: list[bytes]) -> pa.Array:
    return pa.array(
        [_serialize_blocks(_parse_blocks(page)) for page in pages], pa.binary()
    )


def count_ngram_doc_frequencies(
    streams: Sequence[bytes], ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each distinct n-gram and the number of streams that contain it.

    Suffixes starting with the same n-gram are adjacent in the suffix array. Longer repeats appear as chains of n-grams.
    """
    tokens = tokenize(streams, NON_SPACE_BYTE_CLASSES)
    token_ngrams = ngrams(tokens.hashes, tokens.bounds, ngram_size)
    suffix_array = SuffixArray(tokens.hashes, ngram_size)
    ngram_indices = np.full(len(tokens.hashes), -1)
    ngram_indices[token_ngrams.firsts] = np.arange(len(token_ngrams.firsts))
    positions = suffix_array.order[ngram_indices[suffix_array.order] >= 0]
    is_new = np.ones(len(positions), bool)
    is_new[1:] = suffix_array.common_prefix(positions[1:], positions[:-1]) < ngram_size
    pair_keys = np.sort(
        (np.cumsum(is_new) - 1) * len(streams)
        + token_ngrams.texts[ngram_indices[positions]]
    )
    distinct_keys = pair_keys[np.diff(pair_keys, prepend=-1) > 0]
    return token_ngrams.hashes[ngram_indices[positions[is_new]]].view(
        np.int64
    ), np.bincount(distinct_keys // len(streams))


def learn_templates(pages: DataFrame, rule: TemplateRule = TemplateRule()) -> DataFrame:
    """Return the ``common`` and ``pervasive`` n-gram hashes for each ``host`` that has a template.

    ``common`` holds all template n-grams; ``pervasive`` holds those that also meet the in-article thresholds.

    Pages with identical text count once. Each partition of a large host is a random sample of its pages, and counts
    are summed across partitions before the thresholds apply. A template has at most 1 / ``min_share`` times as many
    tokens as an average page.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, streams in enumerate(batch["streams"]):
                hashes, n_pages = count_ngram_doc_frequencies(
                    streams.as_py(), rule.run_tokens
                )
                threshold = rule.min_share * len(streams)
                is_split = batch["parts"][row].is_valid
                is_frequent = n_pages >= (
                    threshold * _REPORTED_FRACTION
                    if is_split
                    else max(threshold, rule.min_pages)
                )
                columns = [
                    batch["host"].slice(row, 1),
                    [len(streams)],
                    [hashes[is_frequent]],
                    [n_pages[is_frequent]],
                ]
                yield pa.record_batch(
                    columns, ["host", "part_pages", "string", "n_pages"]
                )

    def meets_thresholds(min_pages: int, min_share: float) -> Column:
        return (col("n_pages") >= min_pages) & (
            col("n_pages") / col("host_pages") >= min_share
        )

    pages_with_host = pages.select(
        _host().alias("host"), text_bytes("html").alias("html")
    ).filter(isnotnull("host"))
    with temporary_scratch_dir(pages.sparkSession) as scratch_dir:
        sizes = pages_with_host.groupBy("host").agg(
            ceil(F.sum(length("html")) / rule.part_bytes).alias("parts")
        )
        streams = pages_with_host.select(
            "host",
            make_batched_text_udf(_serialize_pages, "binary")("html").alias("stream"),
        )
        streams = streams.join(
            store(sizes.filter("parts > 1"), scratch_dir), "host", "left"
        ).filter(length("stream") > 0)
        partitions = streams.groupBy(
            "host", "parts", pmod(xxhash64("stream"), "parts").alias("part")
        )
        partitions = partitions.agg(collect_set("stream").alias("streams"))
        partial_counts = store(
            partitions.mapInArrow(count_ngrams, _COUNTS_SCHEMA), scratch_dir
        )

        host_totals = store(
            partial_counts.groupBy("host").agg(F.sum("part_pages").alias("host_pages")),
            scratch_dir,
        )
        ngram_counts = partial_counts.select(
            "host", inline(arrays_zip("string", "n_pages"))
        )
        ngram_counts = (
            ngram_counts.groupBy("host", "string")
            .agg(F.sum("n_pages").alias("n_pages"))
            .join(host_totals, "host")
        )
        pervasive = when(
            meets_thresholds(rule.min_pages_in_article, rule.min_share_in_article),
            col("string"),
        )
        templates = ngram_counts.filter(
            meets_thresholds(rule.min_pages, rule.min_share)
        ).groupBy("host")
        aggregations = collect_list("string").alias("common"), collect_list(
            pervasive
        ).alias("pervasive")
        return store(templates.agg(*aggregations))


def _is_template(
    token_ngrams: Ngrams,
    offsets: np.ndarray,
    template_hashes: pa.ListArray,
    ngram_size: int,
) -> np.ndarray:
    """Flag blocks that are mostly covered by their page's template n-grams and contain no unique token run.

    ``offsets`` holds the block boundaries as token positions.
    """
    page_indices, _ = expand_counts(
        template_hashes.value_lengths().fill_null(0).to_numpy()
    )
    is_match = pc.is_in(
        token_ngrams.hashes.view(np.int64) + token_ngrams.texts,
        pa.array(template_hashes.flatten().to_numpy() + page_indices),
    )
    match_starts = token_ngrams.firsts[is_match.to_numpy(zero_copy_only=False)]
    is_unique = ~ranges_to_mask(offsets[-1], match_starts, match_starts + ngram_size)
    sizes = np.diff(offsets)
    is_template = 2 * np.add.reduceat(is_unique, offsets[:-1], dtype=int) < sizes

    is_unique[offsets[:-1]] = is_unique[offsets[1:] - 1] = False
    starts, ends = find_true_runs(is_unique)
    block_indices = find_segment_indices(starts, offsets)
    is_template[
        block_indices[
            ends - starts
            >= np.minimum(ngram_size, sizes[block_indices] - _MARKER_TOKENS_PER_BLOCK)
        ]
    ] = False
    return is_template


def _select_main_text(
    blocks: Sequence[Block], is_common: np.ndarray, is_pervasive: np.ndarray
) -> str:
    candidates = [
        index
        for index, block in enumerate(blocks)
        if block.region == ARTICLE or not block.is_mostly_links
    ]
    region = max([UNMARKED, *(blocks[index].region for index in candidates)])
    selected = [
        index
        for index in candidates
        if blocks[index].region == region and not is_pervasive[index]
    ]
    if region != ARTICLE:
        # If every remaining block is common, treat the page as a widely copied article and keep them.
        selected = [index for index in selected if not is_common[index]] or selected
    return "\n\n".join(blocks[index].text for index in selected)


def _iter_main_texts(
    pages: Sequence[bytes], templates: Sequence[pa.ListArray], ngram_size: int
) -> Iterator[str]:
    """Iterate over the main text of each page, given its common and pervasive n-gram hashes."""
    blocks = list(map(_parse_blocks, pages))
    tokens = tokenize(list(map(_serialize_blocks, blocks)), NON_SPACE_BYTE_CLASSES)
    token_ngrams = ngrams(tokens.hashes, tokens.bounds, ngram_size)
    offsets = sizes_to_offsets(
        [
            block.text.count(" ") + 1 + _MARKER_TOKENS_PER_BLOCK
            for page_blocks in blocks
            for block in page_blocks
        ]
    )
    page_ends = sizes_to_offsets(list(map(len, blocks)))[1:]
    template_masks = (
        np.split(_is_template(token_ngrams, offsets, hashes, ngram_size), page_ends)
        for hashes in templates
    )
    return map(_select_main_text, blocks, *template_masks)


def extract_main_text(
    pages: DataFrame,
    rule: TemplateRule = TemplateRule(),
    templates: DataFrame | None = None,
) -> DataFrame:
    """Add the main ``text`` of each page (``url``, ``html``), with blocks in page order separated by blank lines.

    ``templates`` may come from ``learn_templates`` on an earlier crawl; otherwise they are learned from ``pages``.

    Null, empty and boilerplate-only HTML produce an empty string. Malformed markup is parsed on a best-effort basis,
    and long pages are not truncated. If the URL is null or has no host, only the markup is used to detect boilerplate.
    Duplicate rows are preserved. An existing ``text`` column is overwritten, and empty input produces empty output.
    """

    @arrow_udf("string")
    def main_text(html: pa.Array, common: pa.Array, pervasive: pa.Array) -> pa.Array:
        texts: list[str] = []
        for batch in batch_by_size(html.to_pylist()):
            batch_templates = [
                column.slice(len(texts), len(batch)) for column in (common, pervasive)
            ]
            texts += _iter_main_texts(batch, batch_templates, rule.run_tokens)
        return pa.array(texts, pa.string())

    templates = learn_templates(pages, rule) if templates is None else templates
    host_templates = templates.select(
        col("host").alias("_host"), struct("common", "pervasive").alias("_template")
    )
    joined = (
        pages.drop("_template")
        .withColumn("_host", _host())
        .join(host_templates, "_host", "left")
    )
    text = main_text.asNondeterministic()(
        text_bytes("html"), "_template.common", "_template.pervasive"
    )
    return joined.withColumn("text", text).drop("_host", "_template")
