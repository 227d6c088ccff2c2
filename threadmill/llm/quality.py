"""Quality-based document selection by importance resampling (Xie et al., 2023).

Two generative models are fitted on hashed unigrams and bigrams: a raw model on the whole corpus and a target model on
documents labelled high quality. A document's importance weight is its target-to-raw likelihood ratio. Adding Gumbel
noise to the log weights and taking the top k samples k documents in proportion to their weights, without replacement.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, desc, lit, log, row_number

from threadmill.llm.arrays import GOLDEN_RATIO_64, batch_by_size, make_batched_text_udf
from threadmill.llm.corpus import (
    DOC_KEY_COLUMN,
    join_document_results,
    select_with_row_struct,
    document_key,
    store,
    text_bytes,
    deterministic_uniform,
)
from threadmill.llm.tokens import WORD_AND_SYMBOL_BYTE_CLASSES, ngrams, tokenize
from threadmill.operators.ordered import add_row_numbers
from threadmill.storage import temporary_scratch_dir

_BUCKET_BITS = 16
_NUM_BUCKETS = 1 << _BUCKET_BITS
# Per-bucket pseudocount that smooths the target model towards the raw model, limiting the influence of rare n-grams.
_PRIOR_COUNT = 2.0
# Normalise weights to a passage of this many n-grams so that long documents do not dominate.
_PASSAGE_NGRAMS = 512
# Smooth each text's score with this many neutral n-grams so that one unusual word cannot over-penalise a short text.
_NEUTRAL_NGRAMS = 32


def _extract_hashed_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and text index of every unigram and bigram in ``texts``.

    Tokens are case-sensitive words and runs of symbols. A token equal to its predecessor is replaced with a sentinel,
    so the models can learn a weight for repetition regardless of which word is repeated.
    """
    tokens = tokenize(texts, WORD_AND_SYMBOL_BYTE_CLASSES)
    is_repeat = np.zeros(len(tokens.hashes) + 1, bool)
    is_repeat[1:-1] = tokens.hashes[1:] == tokens.hashes[:-1]
    is_repeat[tokens.bounds] = False
    hashes = np.where(is_repeat[:-1], GOLDEN_RATIO_64, tokens.hashes)
    unigrams = ngrams(hashes, tokens.bounds, 1)
    bigrams = ngrams(hashes, tokens.bounds, 2)
    buckets = np.concatenate([unigrams.hashes, bigrams.hashes]) >> 64 - _BUCKET_BITS
    return buckets.view(np.int64), np.concatenate([unigrams.texts, bigrams.texts])


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    raw_counts, target_counts = np.zeros((2, _NUM_BUCKETS), np.int64)
    for batch in batches:
        rows = zip(batch["bytes"].to_pylist(), batch["is_target"].to_pylist())
        for chunk in batch_by_size(rows, size=lambda row: len(row[0])):
            texts, is_target = zip(*chunk)
            buckets, text_indices = _extract_hashed_features(list(texts))
            raw_counts += np.bincount(buckets, minlength=_NUM_BUCKETS)
            target_counts += np.bincount(
                buckets[np.array(is_target)[text_indices]], minlength=_NUM_BUCKETS
            )
    nonzero_buckets = np.flatnonzero(raw_counts)
    yield pa.record_batch(
        [nonzero_buckets, raw_counts[nonzero_buckets], target_counts[nonzero_buckets]],
        ["bucket", "raw", "target"],
    )


def compute_log_ratios(raw_counts: np.ndarray, target_counts: np.ndarray) -> np.ndarray:
    """Compute each bucket's target-to-raw log probability ratio from the bucket counts."""
    if not target_counts.any():
        return np.zeros(len(raw_counts))
    raw_probs = raw_counts / raw_counts.sum()
    lift = (target_counts + _PRIOR_COUNT) / (
        raw_probs * target_counts.sum() + _PRIOR_COUNT
    )
    return np.log(lift / (raw_probs @ lift))


def fit_log_ratios(docs: DataFrame, is_target: Column) -> np.ndarray:
    """Fit the raw model on all ``docs`` and the target model on ``is_target`` rows in one pass; return log ratios."""
    training_df = docs.select(
        text_bytes().alias("bytes"), coalesce(is_target, lit(False)).alias("is_target")
    )
    partial_counts = training_df.mapInArrow(
        _count_buckets, "bucket long, raw long, target long"
    )
    counts = np.zeros((2, _NUM_BUCKETS))
    for bucket, *totals in (
        partial_counts.groupBy("bucket").sum("raw", "target").collect()
    ):
        counts[:, bucket] = totals
    return compute_log_ratios(*counts)


def log_weight(log_ratios: np.ndarray) -> Column:
    """Compute the log importance weight of ``text`` from its n-grams. A text with no tokens gets -inf (weight 0)."""

    def compute_log_weights(texts: list[bytes]) -> pa.Array:
        buckets, text_indices = _extract_hashed_features(texts)
        total = np.bincount(text_indices, log_ratios[buckets], len(texts))
        count = np.bincount(text_indices, minlength=len(texts))
        return pa.array(
            np.where(
                count > 0, total * _PASSAGE_NGRAMS / (count + _NEUTRAL_NGRAMS), -np.inf
            )
        )

    return make_batched_text_udf(compute_log_weights, "double")(text_bytes())


def find_best_threshold(priorities: np.ndarray, is_positive: np.ndarray) -> float:
    """Return the threshold that minimises classification errors, midway between two adjacent priorities.

    If either class has no examples, return -inf so that everything passes.
    """
    if is_positive.all() or not is_positive.any():
        return -np.inf
    order = np.argsort(priorities)
    errors = np.concatenate([[0], np.cumsum(np.where(is_positive[order], 1, -1))])
    edges = np.concatenate([[-np.inf], priorities[order], [np.inf]])
    return float(edges[errors.argmin() : errors.argmin() + 2].mean())


def resample_by_quality(
    docs: DataFrame,
    labels: DataFrame,
    k: int | None = None,
    max_labels: int = 50_000,
    seed: int = 0,
) -> DataFrame:
    """Sample ``k`` documents resembling those with ``quality`` 1 in ``labels`` (``doc_id``, ``quality``).

    Adds each document's ``log_weight``, 1-based sampling ``rank`` and ``kept`` flag. If ``k`` is omitted, it is derived
    from the threshold that best separates held-out positive examples from negative ones. The raw model and the sampling
    cover all documents. The target model and the threshold use up to ``max_labels`` labels, sampled by hash, which also
    bounds the data that is broadcast and collected.

    Null or blank texts rank last and are never kept. Null and unmatched labels are ignored, and the lowest label is
    used if an ID has several. With no positive labels, all weights are equal. If ``k`` is omitted and either class is
    missing, every non-blank text is kept. Duplicate rows are sampled together as one document. Result columns replace
    input columns of the same name, and empty input produces empty output.
    """
    valid_labels = (
        labels.select("doc_id", "quality")
        .dropna()
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        (F.min("quality") == 1).alias("is_good")
    )
    with temporary_scratch_dir(docs.sparkSession) as scratch_dir:
        doc_labels = store(doc_labels, scratch_dir)
        sample_key = deterministic_uniform(lit(seed), "doc_id")
        sampled_labels = (
            doc_labels.filter(sample_key * doc_labels.count() < 2 * max_labels)
            .orderBy(sample_key)
            .limit(max_labels)
        )
        # Training texts have inflated scores that would bias the threshold, so hold out every fourth one.
        is_held_out = (
            row_number().over(Window.partitionBy("is_good").orderBy(sample_key)) % 4
            == 2
        )
        split_labels = broadcast(
            store(
                sampled_labels.withColumn("is_target", col("is_good") & ~is_held_out),
                scratch_dir,
            )
        )
        log_ratios = fit_log_ratios(
            docs.select("doc_id", "text").join(split_labels, "doc_id", "left"),
            col("is_target"),
        )

        gumbel_noise = -log(-log(deterministic_uniform(lit(seed), DOC_KEY_COLUMN)))
        weights = docs.select(
            document_key(), log_weight(log_ratios).alias("log_weight")
        ).distinct()
        weights = store(
            weights.withColumn("priority", col("log_weight") + gumbel_noise),
            scratch_dir,
        )
        has_weight = col("log_weight") > float("-inf")
        if k is None:
            validation_df = weights.filter(has_weight).join(
                split_labels, col(DOC_KEY_COLUMN)["doc_id"] == col("doc_id")
            )
            validation_df = validation_df.filter(~col("is_target"))
            priorities, is_positive = (
                np.array(
                    validation_df.select("priority", "is_good").take(2 * max_labels)
                )
                .reshape(-1, 2)
                .T
            )
            k = weights.filter(
                col("priority") > find_best_threshold(priorities, is_positive == 1)
            ).count()
        ranked, _ = add_row_numbers(
            weights.orderBy(desc("priority"), DOC_KEY_COLUMN), "rank"
        )
    return join_document_results(
        docs,
        ranked.select(
            DOC_KEY_COLUMN,
            "log_weight",
            "rank",
            (has_weight & (col("rank") <= k)).alias("kept"),
        ),
    )


def select_by_quality(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """Return the unmodified rows of ``docs`` that ``resample_by_quality`` selects with the given ``options``."""
    return (
        resample_by_quality(
            select_with_row_struct(docs, "doc_id", "text"), labels, **options
        )
        .filter("kept")
        .select("row.*")
    )
