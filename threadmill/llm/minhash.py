"""A self-join of texts on the Jaccard similarity of their shingles, using MinHash LSH banding.

1. Each text gets a signature with enough bands to reach the target recall. Exact duplicates collapse into the one with
   the lowest key, their *original*, so a text is compared once regardless of how many copies it has.
2. Originals are shuffled on their band hashes, and each bucket forms a *tile*. A bucket too large for one task is
   pruned by ``crowds`` and split into blocks, with a tile for each pair of blocks that may contain a new link.
3. Each tile verifies its candidate pairs on their full shingle sets. A pair is processed only in its first matching
   band, so it is counted exactly once and pairs never need to be shuffled.
"""

import hashlib
import math
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    inline,
    least,
    length,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from threadmill.llm.arrays import (
    to_list_array,
    expand_counts,
    batch_by_size,
    mix64,
    sizes_to_offsets,
    make_batched_text_udf,
)
from threadmill.llm.components import connected_components, map_to_roots
from threadmill.llm.corpus import store, flatten_struct
from threadmill.llm.crowds import BUCKET_KEY, HotBucketPlan, prune_hot_buckets
from threadmill.llm.similarity import Similarity
from threadmill.llm.tokens import Ngrams
from threadmill.operators.keys import KeySet
from threadmill.storage import Location

_SLICE_BYTES = 1 << 17
_BITSET_WORDS_PER_BATCH = 1 << 16


def _compute_signatures(texts: Sequence[bytes], similarity: Similarity) -> pa.Array:
    """Compute each text's digest and one hash per band. Texts without shingles get no band hashes."""
    shingles, (bands, rows) = similarity.shingles(texts), similarity.banding
    offsets = np.searchsorted(shingles.texts, np.arange(len(texts) + 1))
    has_shingles = np.diff(offsets) > 0
    starts = offsets[:-1][has_shingles]
    shingle_hashes = mix64(shingles.hashes).astype(np.uint32)
    # Multiplying by an odd number permutes the 32-bit values.
    seeds = mix64(np.arange(1, bands * rows + 1, dtype=np.uint64))
    minhashes = np.stack(
        [
            np.minimum.reduceat(shingle_hashes * multiplier, starts)
            for multiplier in seeds.astype(np.uint32) | 1
        ]
    )
    band_hashes = seeds[:bands, None]
    for row in np.split(minhashes, rows):
        band_hashes = mix64(band_hashes + row)
    digests = pa.array(
        [hashlib.blake2b(text, digest_size=16).digest() for text in texts], pa.binary()
    )
    signatures = to_list_array(
        band_hashes.T.ravel().view(np.int64), sizes_to_offsets(has_shingles * bands)
    )
    return pa.StructArray.from_arrays([digests, signatures], ["digest", "bands"])


def _build_shared_bitsets(
    shingles: Ngrams, tile_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct shingle count and a bitset of the shingles it shares with other texts in its tile.

    The bitsets are concatenated, and the third array holds their offsets. All bitsets in a tile have the same length.
    """
    _, columns = np.unique(
        shingles.hashes + mix64(tile_ids.astype(np.uint64))[shingles.texts],
        return_inverse=True,
    )
    cells = np.sort(columns << 32 | shingles.texts)
    cells = cells[np.diff(cells, prepend=-1) > 0]
    set_sizes = np.bincount(cells & 0xFFFFFFFF, minlength=len(tile_ids))
    doc_freqs = np.bincount(cells >> 32)
    text_ids = cells[np.repeat(doc_freqs > 1, doc_freqs)] & 0xFFFFFFFF
    doc_freqs = doc_freqs[doc_freqs > 1]

    column_tiles = tile_ids[text_ids[sizes_to_offsets(doc_freqs)[:-1]]]
    widths = np.bincount(column_tiles, minlength=tile_ids[-1] + 1)
    bit_indices = np.empty(len(doc_freqs), np.int64)
    bit_indices[np.argsort(column_tiles)] = expand_counts(widths)[1]
    bit_indices = np.repeat(bit_indices, doc_freqs)
    offsets = sizes_to_offsets((widths // 64 + 1)[tile_ids])
    bitsets = np.zeros(offsets[-1], np.int64)
    np.add.at(bitsets, offsets[text_ids] + (bit_indices >> 6), 1 << (bit_indices & 63))
    return set_sizes, bitsets.view(np.uint64), offsets


def _compute_jaccard(
    shingles: Ngrams, tile_ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the exact Jaccard similarity of each pair (``left[i]``, ``right[i]``). Both texts must share a tile."""
    set_sizes, bitsets, offsets = _build_shared_bitsets(shingles, tile_ids)
    n_words = np.diff(offsets)[left]
    overlap = np.zeros(len(left))
    for batch in np.array_split(
        np.arange(len(left)), n_words.sum() // _BITSET_WORDS_PER_BATCH + 1
    ):
        pair_idx, word_idx = expand_counts(n_words[batch])
        intersection = (
            bitsets[offsets[left[batch]][pair_idx] + word_idx]
            & bitsets[offsets[right[batch]][pair_idx] + word_idx]
        )
        overlap[batch] = np.bincount(
            pair_idx, np.bitwise_count(intersection), len(batch)
        )
    return overlap / (set_sizes[left] + set_sizes[right] - overlap)


def _new_pairs(
    tiles: pa.RecordBatch, seats: pa.StructArray, tile_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate pairs across each tile's blocks, as indices into the tile members (``seats``).

    Pairs that are already in the same cluster (``circle``) or that match in an earlier band are excluded.
    """
    band = tiles["band"].to_numpy()[tile_ids]
    in_low_block = seats.field("block").to_numpy() == tiles["low"].to_numpy()[tile_ids]
    offsets = np.searchsorted(tile_ids, np.arange(len(tiles) + 1))
    next_block_start = np.where(
        in_low_block,
        (offsets[:-1] + np.bincount(tile_ids[in_low_block], minlength=len(tiles)))[
            tile_ids
        ],
        offsets[tile_ids + 1],
    )
    first_partner = np.where(
        np.equal(tiles["low"], tiles["high"])[tile_ids],
        np.arange(len(tile_ids)) + 1,
        next_block_start,
    )
    left, partner_offset = expand_counts(offsets[tile_ids + 1] - first_partner)
    right = first_partner[left] + partner_offset
    cluster_ids = seats.field("circle").fill_null(0).to_numpy()
    is_unresolved = (cluster_ids[left] == 0) | (cluster_ids[left] != cluster_ids[right])
    left = left[is_unresolved]
    right = right[is_unresolved]
    for band_idx, band_hashes in enumerate(
        seats.field("bands").flatten().to_numpy().reshape(len(tile_ids), -1).T
    ):
        is_new = (band[left] <= band_idx) | (band_hashes[left] != band_hashes[right])
        left, right = left[is_new], right[is_new]
    return left, right


def _verify_tiles(
    tiles: pa.RecordBatch, similarity: Similarity
) -> tuple[pa.StructArray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the tile members, their verified links as two arrays of member indices, and each link's similarity."""
    members = tiles["seats"].flatten()
    tile_ids, _ = expand_counts(tiles["seats"].value_lengths().to_numpy())
    left, right = _new_pairs(tiles, members, tile_ids)
    is_needed = np.zeros(len(members), bool)
    is_needed[left] = is_needed[right] = True
    texts = [
        text if needed else b""
        for text, needed in zip(members.field("bytes").to_pylist(), is_needed)
    ]
    jaccard = _compute_jaccard(similarity.shingles(texts), tile_ids, left, right)
    is_link = jaccard >= similarity.threshold
    return members, left[is_link], right[is_link], jaccard[is_link]


def _find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the lowest node index in each node's connected component, given the edges (``left[i]``, ``right[i]``)."""
    roots = np.arange(n_nodes)
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _list_edges(
    seats: pa.StructArray, left: np.ndarray, right: np.ndarray, jaccard: np.ndarray
) -> dict:
    originals = seats.field("original")
    return {
        "left": originals.take(left),
        "right": originals.take(right),
        "jaccard": jaccard,
    }


def _aggregate_edges(
    seats: pa.StructArray, left: np.ndarray, right: np.ndarray, _: np.ndarray
) -> dict:
    """Return one row per linked tile member, with its link count (including copies) and its root within the tile."""
    copies = seats.field("copies").to_numpy()
    link_counts = np.bincount(left, copies[right], len(seats)) + np.bincount(
        right, copies[left], len(seats)
    )
    linked_indices = np.flatnonzero(link_counts)
    member_columns = {
        name: seats.field(name).take(linked_indices)
        for name in ("digest", "original", "copies")
    }
    roots = seats.field("original").take(
        _find_component_roots(len(seats), left, right)[linked_indices]
    )
    return member_columns | {
        "links": link_counts[linked_indices].astype(np.int64),
        "root": roots,
    }


class MinHashJoin:
    """A similarity self-join of ``texts``, which must have an orderable ``key`` column and a ``bytes`` column.

    Results remain valid only as long as ``scratch_dir`` exists.
    """

    def __init__(self, texts: DataFrame, similarity: Similarity, scratch_dir: Location):
        self._texts = texts
        self._similarity = similarity
        self._area = scratch_dir
        self._key_type = texts.schema["key"].dataType.simpleString()
        signature_udf = make_batched_text_udf(
            lambda batch: _compute_signatures(batch, similarity),
            "digest binary, bands array<long>",
            _SLICE_BYTES,
        )
        signatures = (
            flatten_struct(texts, signature_udf("bytes"))
            .withColumn("size", length("bytes"))
            .drop("bytes")
        )
        self._signed = store(signatures, scratch_dir)
        originals = self._signed.groupBy("digest").agg(
            F.min("key").alias("original"),
            count("*").alias("copies"),
            *(first(name).alias(name) for name in ("size", "bands")),
        )
        self._originals = store(originals, scratch_dir)

    def pairs(self) -> DataFrame:
        """Return each linked pair of originals once, as keys ``left`` and ``right`` (ascending) with ``jaccard``."""
        schema = f"left {self._key_type}, right {self._key_type}, jaccard double"
        links = self._from_tiles(self._crowds(closeness=math.inf), _list_edges, schema)
        return links.withColumns(
            {"left": least("left", "right"), "right": greatest("left", "right")}
        )

    def classes(self) -> DataFrame:
        """Return each ``key`` that has a duplicate or a link, with its ``original``, ``n_links`` and ``root``.

        The root is the lowest key in the connected component. Tiles emit only spanning trees of their links.
        """
        return self._classes(
            self._crowds(closeness=(1 + self._similarity.threshold) / 2)
        )

    def roots(self) -> DataFrame:
        """Return only the ``key`` and ``root`` columns of ``classes``.

        Link counts are not needed, so a hot-bucket cluster can include every text that links to it.
        """
        return self._classes(self._crowds(closeness=self._similarity.threshold)).select(
            "key", "root"
        )

    def _classes(self, plan: HotBucketPlan) -> DataFrame:
        text_cols = ["digest", "original", "copies"]
        schema = f"digest binary, original {self._key_type}, copies long, links long, root {self._key_type}"
        clustered = plan.circles.join(self._candidates.select(*text_cols), "original")
        cluster_stats = clustered.groupBy("circle").agg(
            F.sum("copies").alias("members"), F.min("original").alias("root")
        )
        clustered = clustered.join(store(cluster_stats, self._area), "circle")
        intra_cluster_counts = clustered.select(
            *text_cols, col("members") - col("copies"), "root"
        )
        link_counts = store(
            self._from_tiles(plan, _aggregate_edges, schema).union(
                intra_cluster_counts
            ),
            self._area,
        )

        roots = connected_components(link_counts.select("original", "root"), self._area)
        duplicated = self._originals.filter("copies > 1").select(*text_cols, lit(0))
        n_links = F.sum("links") + col("copies") - 1
        link_totals = (
            link_counts.drop("root")
            .union(duplicated)
            .groupBy(*text_cols)
            .agg(n_links.alias("n_links"))
        )
        link_totals = store(
            map_to_roots(
                link_totals.withColumn("root", col("original")), "root", roots
            ),
            self._area,
        )
        members = (
            KeySet(link_totals.select("digest"))
            .keep(self._signed)
            .join(link_totals, "digest")
        )
        return members.select("key", "original", "n_links", "root").distinct()

    def _shared_buckets(self) -> DataFrame:
        """Return each original that shares a bucket with another, along with its shared ``buckets``."""
        entries = self._originals.select(
            "original", "size", posexplode("bands").alias(*BUCKET_KEY)
        )
        shared_buckets = store(
            entries.groupBy("bucket").count().filter("count > 1").select("bucket"),
            self._area,
        )
        entries = store(KeySet(shared_buckets).keep(entries), self._area)
        buckets = entries.groupBy(*BUCKET_KEY).agg(
            bit_xor(xxhash64("original")).alias("roster"),
            count("*").alias("texts"),
            F.sum("size").alias("size"),
        )
        buckets = buckets.withColumn(
            "is_crowd", self._similarity.blocks(col("texts"), col("size")) > 1
        )
        # Deduplicate buckets with identical members: those in later bands contribute no new pairs.
        bucket = struct(*BUCKET_KEY, "texts", "is_crowd")
        buckets = (
            buckets.groupBy("roster", "size")
            .agg(F.min(bucket).alias("first"))
            .select("first.*")
        )
        entries = entries.join(store(buckets, self._area), BUCKET_KEY)
        return store(
            entries.groupBy("original").agg(collect_list(bucket).alias("buckets")),
            self._area,
        )

    @cached_property
    def _candidates(self) -> DataFrame:
        """The originals that share a bucket, with those ``buckets`` and their ``bytes``."""
        buckets = self._shared_buckets()
        candidate_keys = KeySet(buckets.select("original"))
        texts = candidate_keys.keep(
            self._texts.withColumnRenamed("key", "original")
        ).dropDuplicates(["original"])
        return store(
            buckets.join(candidate_keys.keep(self._originals), "original").join(
                texts, "original"
            ),
            self._area,
        )

    def _crowds(self, closeness: float) -> HotBucketPlan:
        with_hot_buckets = self._candidates.withColumn(
            "buckets", F.filter("buckets", lambda bucket: bucket["is_crowd"])
        )
        return prune_hot_buckets(
            with_hot_buckets.filter(size("buckets") > 0),
            self._similarity,
            closeness,
            self._area,
        )

    def _tiles(self, plan: HotBucketPlan) -> DataFrame:
        single_block_members = self._candidates.select(
            "original", inline("buckets")
        ).filter(~col("is_crowd"))
        block_assignments = plan.seats.union(
            single_block_members.select("original", *BUCKET_KEY, lit(0), lit(1))
        )
        member = struct(
            "block", "original", "digest", "copies", "circle", "bands", "bytes"
        )
        return (
            self._candidates.join(
                plan.circles.withColumn("circle", xxhash64("circle")),
                "original",
                "left",
            )
            .join(block_assignments, "original")
            .withColumn("other", explode(sequence(lit(0), col("partners") - 1)))
            .withColumns(
                {"low": least("block", "other"), "high": greatest("block", "other")}
            )
            .groupBy(*BUCKET_KEY, "low", "high")
            .agg(
                sort_array(collect_list(member)).alias("seats"),
                (F.sum("size") + count("*") ** 2).alias("work"),
            )
        )

    def _from_tiles(
        self, plan: HotBucketPlan, build_columns: Callable[..., dict], schema: str
    ) -> DataFrame:
        """Run ``_verify_tiles`` on every tile and convert the results to output columns with ``build_columns``."""
        similarity = self._similarity

        def verify_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                costs = batch["work"].to_pylist()
                for rows in batch_by_size(
                    range(len(costs)), _SLICE_BYTES, costs.__getitem__
                ):
                    yield pa.record_batch(
                        build_columns(
                            *_verify_tiles(batch.slice(rows[0], len(rows)), similarity)
                        )
                    )

        return self._tiles(plan).mapInArrow(verify_batches, schema)
