"""Lossless candidate pruning for hot buckets: MinHash buckets whose quadratic pair count is too large for one task.

Hot buckets arise from texts with many variants or from frequently quoted passages. Each member is compared with a
single pivot (the ``centre`` column), and two bounds then resolve most pairs without comparing them:

- Texts close to the same pivot form a cluster (the ``circle`` column). They are connected through the pivot, and by
  the triangle inequality, any two within half the maximum Jaccard distance of it also match each other.
- A text with too many shingles unique to it cannot reach the threshold with any other member, and is pruned.

The remaining candidate pairs are partitioned into tiles and verified individually.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    explode,
    inline,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from threadmill.llm.arrays import to_list_array, batch_by_size, sizes_to_offsets
from threadmill.llm.corpus import store, flatten_struct
from threadmill.llm.similarity import Similarity
from threadmill.storage import Location

BUCKET_KEY = ["band", "bucket"]


class HotBucketPlan(NamedTuple):
    """Cluster and block assignments for hot buckets. ``circles`` maps each clustered ``original`` to its ``circle``.

    ``seats`` assigns each ``original`` to a ``block`` of a bucket, to be verified against blocks 0 to ``partners`` - 1.
    """

    circles: DataFrame
    seats: DataFrame


def _iter_shingle_sets(
    texts: Sequence[bytes], similarity: Similarity
) -> Iterator[np.ndarray]:
    for batch in batch_by_size(texts):
        shingles = similarity.shingles(batch)
        for hashes in np.split(
            shingles.hashes.view(np.int64),
            np.searchsorted(shingles.texts, range(1, len(batch))),
        ):
            hashes.sort()
            yield np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def _compare_shingles(text: Column, pivot: Column, similarity: Similarity) -> Column:
    """Return the distinct shingle counts of ``text`` and ``pivot``, and the ``novel`` shingles found only in ``text``."""

    @arrow_udf("n_shingles long, n_central long, novel array<long>")
    def compare(texts: pa.Array, pivots: pa.Array) -> pa.Array:
        pivots = pivots.dictionary_encode()
        pivot_sets = list(_iter_shingle_sets(pivots.dictionary.to_pylist(), similarity))
        pairs = zip(
            _iter_shingle_sets(texts.to_pylist(), similarity),
            map(pivot_sets.__getitem__, pivots.indices.to_pylist()),
        )
        *counts, novel = zip(
            *(
                (len(text_set), len(pivot_set), np.setdiff1d(text_set, pivot_set, True))
                for text_set, pivot_set in pairs
            )
        )
        novel_array = to_list_array(
            np.concatenate(novel), sizes_to_offsets(list(map(len, novel)))
        )
        return pa.StructArray.from_arrays(
            [*map(pa.array, counts), novel_array], ["n_shingles", "n_central", "novel"]
        )

    return compare.asNondeterministic()(text, pivot)


def _choose_centres(texts: DataFrame, scratch_dir: Location) -> DataFrame:
    """Choose each text's pivot: the member of its hot buckets with the largest total hot bucket size."""
    total_bucket_size = aggregate(
        "buckets.texts", lit(0).cast("long"), lambda total, count: total + count
    )
    members = texts.select(
        "original",
        struct(-total_bucket_size, -col("copies"), "original").alias("rank"),
        "buckets",
    )
    members = members.select("original", "rank", inline("buckets"))
    bucket_pivots = store(
        members.groupBy(*BUCKET_KEY).agg(F.min("rank").alias("favourite")), scratch_dir
    )
    by_text = members.join(bucket_pivots, BUCKET_KEY).groupBy("original")
    return store(
        by_text.agg(F.min("favourite")["original"].alias("centre")), scratch_dir
    )


def _compare_with_centres(
    texts: DataFrame, similarity: Similarity, scratch_dir: Location
) -> DataFrame:
    """Compute each text's ``jaccard`` similarity to its pivot. If it is its own pivot, all its shingles are ``novel``."""
    contents = texts.select("original", "bytes")
    pairs = contents.join(_choose_centres(texts, scratch_dir), "original").join(
        contents.toDF("centre", "central"), "centre"
    )
    is_own_pivot = col("original") == col("centre")
    pivot_bytes = when(is_own_pivot, lit(b"")).otherwise(col("central"))
    comparisons = flatten_struct(
        pairs, _compare_shingles(col("bytes"), pivot_bytes, similarity)
    )
    jaccard = (col("n_shingles") - size("novel")) / (col("n_central") + size("novel"))
    new_columns = {
        "jaccard": when(is_own_pivot, 1.0).otherwise(jaccard),
        "number": monotonically_increasing_id(),
    }
    return store(
        comparisons.withColumns(new_columns).select(
            "original", "centre", "n_shingles", "novel", *new_columns
        ),
        scratch_dir,
    )


def _prune_unmatchable_texts(comparisons: DataFrame, threshold: float) -> DataFrame:
    """Drop texts whose fraction of shared shingles, an upper bound on their similarity, is below ``threshold``.

    Pivots are always retained, because the texts assigned to a pivot do not list the shingles they share with it.
    """
    by_shingle = comparisons.select(
        "number", explode("novel").alias("shingle")
    ).groupBy("shingle")
    unshared = by_shingle.agg(
        F.count("*").alias("holders"), F.min("number").alias("number")
    ).filter("holders = 1")
    with_counts = comparisons.join(
        unshared.groupBy("number").agg(F.count("*").alias("n_unshared")),
        "number",
        "left",
    )
    pivots = comparisons.select(
        col("centre").alias("original"), lit(True).alias("is_centre")
    ).distinct()
    upper_bound = (col("n_shingles") - zeroifnull("n_unshared")) / col("n_shingles")
    return with_counts.join(pivots, "original", "left").filter(
        col("is_centre") | (upper_bound >= threshold)
    )


def _assign_blocks(
    members: DataFrame, similarity: Similarity, scratch_dir: Location
) -> DataFrame:
    """Partition each hot bucket into blocks. Its largest cluster gets the last ones, which are not compared with each other."""
    clusters = members.groupBy(*BUCKET_KEY, "circle").agg(
        F.count("*").alias("texts"), F.sum("size").alias("size")
    )
    largest = F.max(when(isnotnull("circle"), struct("texts", "size", "circle")))
    largest_count = zeroifnull(largest["texts"])
    largest_size = zeroifnull(largest["size"])
    layouts = clusters.groupBy(*BUCKET_KEY).agg(
        largest["circle"].alias("largest"),
        similarity.blocks(largest_count, largest_size).alias("inside"),
        similarity.blocks(
            F.sum("texts") - largest_count, F.sum("size") - largest_size
        ).alias("outside"),
    )
    in_largest = col("circle") == col("largest")
    n_other_blocks = col("outside")
    key_hash = xxhash64("original")
    return members.join(
        store(layouts.filter(n_other_blocks > 0), scratch_dir), BUCKET_KEY
    ).select(
        "original",
        *BUCKET_KEY,
        when(in_largest, n_other_blocks + pmod(key_hash, "inside"))
        .otherwise(pmod(key_hash, n_other_blocks))
        .alias("block"),
        when(in_largest, n_other_blocks)
        .otherwise(n_other_blocks + col("inside"))
        .alias("partners"),
    )


def prune_hot_buckets(
    texts: DataFrame,
    similarity: Similarity,
    min_pivot_similarity: float,
    scratch_dir: Location,
) -> HotBucketPlan:
    """Prune and cluster hot bucket members, and assign blocks for the pairs that still need verification.

    ``texts`` has the columns ``original``, ``copies``, ``size``, ``bytes`` and ``buckets``. Each hot bucket is a struct
    of ``band``, ``bucket`` hash and ``texts`` count. A text joins its pivot's cluster if their similarity is at least
    ``min_pivot_similarity``, which must not be below ``similarity.threshold``.
    """
    candidates = _prune_unmatchable_texts(
        _compare_with_centres(texts, similarity, scratch_dir), similarity.threshold
    )
    candidates = candidates.select(
        "original",
        when(col("jaccard") >= min_pivot_similarity, col("centre")).alias("circle"),
    )
    candidates = store(
        candidates.join(texts.select("original", "size", "buckets"), "original"),
        scratch_dir,
    )
    members = candidates.select("original", "size", "circle", inline("buckets"))
    return HotBucketPlan(
        candidates.select("original", "circle").filter(isnotnull("circle")),
        _assign_blocks(members, similarity, scratch_dir),
    )
