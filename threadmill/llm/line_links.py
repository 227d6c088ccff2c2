"""Connected components of similar lines within MinHash buckets, using built-in Spark functions.

The result is equivalent to an all-pairs comparison within each bucket, but most pairs are never generated:

1. Each line is compared with one *centre*. Lines that link to their centre form a cluster (the ``circle`` column),
   within which no further comparisons are needed. This resolves a group of near-duplicates in linear time.
2. A line with too many unique shingles cannot reach the threshold with any other line, so it is pruned from hot
   buckets. This resolves lines that only quote the same passage, also in linear time.
3. The remaining lines outside a bucket's main (largest) cluster are its *outliers*, counted in ``strays``. They are
   compared with growing samples of that cluster and merge into it if their closest candidate links. An outlier with
   many links is therefore merged before all of them are enumerated.
4. The remaining outliers are compared with all members of their bucket, in tiles of bounded size. Bitmaps give a
   guaranteed upper bound on each similarity, and the pairs that pass are verified on their full shingle sets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_position,
    array_union,
    bit_xor,
    ceil,
    col,
    count,
    explode,
    explode_outer,
    expr,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
    zeroifnull,
)

from threadmill.llm.components import compress_paths, connected_components, map_to_roots
from threadmill.llm.corpus import store
from threadmill.llm.line_shingles import CODEGEN_METHOD_LIMIT_CONF, LineSimilarity
from threadmill.session import using_settings
from threadmill.storage import Location

_BITMAP_COLUMNS = [f"word_{word}" for word in range(32)]
_FLOAT_TOLERANCE = 1e-9
# A shingle is no more likely to hash to this value than to collide with any other given shingle.
_NO_SHINGLE_SENTINEL = 2**63 - 1
# For buckets up to this size, verifying all pairs costs no more than building the bitmaps.
_SMALL_BUCKET_SIZE = 3
# Approximate initial sample size from the main cluster, and its growth factor per pass.
_FIRST_REACH, _WIDENING = 32, 64


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Add ``is_link``: whether the exact Jaccard similarity of the nodes ``left`` and ``right`` reaches the threshold.

    ``array_union`` preserves order, so the position of a sentinel between the two lines gives the left line's distinct
    shingle count. The right line's shingles are deduplicated only if the pair passes assuming they are all distinct.
    """
    line_pairs = pairs.join(texts.toDF("right", "right_line"), "right").join(
        texts.toDF("left", "left_line"), "left"
    )
    sentinel = lit(_NO_SHINGLE_SENTINEL)
    union = array_union(array_append(similarity.shingles("left_line"), sentinel), "b")
    shingled_pairs = line_pairs.withColumn(
        "b", similarity.shingles("right_line")
    ).withColumn("union", union)
    left_size = array_position("union", sentinel) - 1
    union_size = size("union") - 1

    def meets_threshold(right_shingles: Column) -> Column:
        return (
            least(left_size + size(right_shingles) - union_size, left_size) / union_size
            >= similarity.threshold
        )

    return shingled_pairs.select(
        *pairs.columns,
        (meets_threshold(col("b")) & meets_threshold(array_distinct("b"))).alias(
            "is_link"
        ),
    )


def _pair_with_centres(members: DataFrame, area: Location) -> DataFrame:
    """Pair each node with its centre: the node with the highest ``company`` across all of its buckets."""
    bucket_centres = members.groupBy("bucket").agg(
        F.max(struct("company", "node")).alias("best")
    )
    node_centres = (
        members.join(store(bucket_centres, area), "bucket")
        .groupBy("node")
        .agg(F.max("best")["node"])
    )
    return node_centres.toDF("left", "right").filter(col("left") != col("right"))


def _find_unresolved_buckets(members: DataFrame, area: Location) -> DataFrame:
    """Return members of multi-cluster buckets, with the bucket's ``size``, ``main`` cluster and ``strays`` count."""
    cluster_sizes = members.groupBy("bucket", "circle").count()
    bucket_stats = cluster_sizes.groupBy("bucket").agg(
        F.sum("count").alias("size"),
        (F.sum("count") - F.max("count")).alias("strays"),
        max_by("circle", "count").alias("main"),
    )
    return store(
        members.join(store(bucket_stats.filter("strays > 0"), area), "bucket"), area
    )


def _prune_unmatchable_lines(
    members: DataFrame, texts: DataFrame, similarity: LineSimilarity, area: Location
) -> DataFrame:
    """Remove lines from hot buckets if too many of their shingles occur in no other line of any hot bucket."""
    is_hot_bucket = col("strays") > similarity.block_texts
    shingle_sets = texts.join(
        members.filter(is_hot_bucket), "node", "left_semi"
    ).withColumn("set", similarity.shingle_set("line"))
    shingles = shingle_sets.select(
        "node", size("set").alias("total"), explode_outer("set").alias("shingle")
    )
    shingle_frequencies = shingles.groupBy("shingle").agg(
        count("*").alias("holders"),
        *(F.min(name).alias(name) for name in ("node", "total")),
    )
    unique_counts = (
        shingle_frequencies.filter("holders = 1").groupBy("node", "total").count()
    )
    unmatchable = unique_counts.filter(
        (col("total") - col("count")) / col("total") < similarity.threshold
    )
    unmatchable = store(unmatchable.select(col("node").alias("loner")), area)
    return members.join(
        unmatchable, is_hot_bucket & (col("node") == col("loner")), "left_anti"
    )


def _build_shingle_bitmaps(texts: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return each node's distinct shingle count (``total``) and an XOR bitmap in which each shingle toggles one bit."""
    shingles = texts.select(
        "node", explode_outer(similarity.shingle_set("line")).alias("shingle")
    )
    bit_masks = shingles.selectExpr(
        "node",
        f"shiftright(shingle, 6) & {len(_BITMAP_COLUMNS) - 1} AS word",
        "shiftleft(1L, int(shingle & 63)) AS bit",
    )
    by_word = bit_masks.groupBy("node", "word").agg(
        bit_xor("bit").alias("bits"), count("*").alias("total")
    )
    word_columns = [
        expr(f"max(bits) FILTER (WHERE word = {word}) AS {name}")
        for word, name in enumerate(_BITMAP_COLUMNS)
    ]
    return by_word.groupBy("node").agg(F.sum("total").alias("total"), *word_columns)


def _balanced_sum(terms: Sequence[Column]) -> Column:
    """Sum columns as a balanced tree, because Spark takes exponential time to plan a long chain of additions."""
    half = len(terms) // 2
    return (
        _balanced_sum(terms[:half]) + _balanced_sum(terms[half:]) if half else terms[0]
    )


def _difference_lower_bound() -> Column:
    """Return a lower bound on the symmetric difference of two shingle sets, as a fraction of their summed sizes.

    The bound is 0 if either bitmap is missing. Each differing bit implies at least one shingle that is in only one of
    the sets. This is the bitmap filter of Sandes, Teodoro and Melo (2020).
    """
    hamming_distance = _balanced_sum(
        [expr(f"bit_count(a_{word} ^ b_{word})") for word in _BITMAP_COLUMNS]
    )
    a_total = col("a_total")
    b_total = col("b_total")
    return zeroifnull(
        greatest(hamming_distance, F.abs(a_total - b_total)) / (a_total + b_total)
    )


def _find_bitmap_candidates(
    members: DataFrame,
    is_partner: Column,
    n_partners: Column,
    similarity: LineSimilarity,
) -> DataFrame:
    """Return cross-cluster (outlier ``a``, partner ``b``) pairs that pass the bitmap filter, with ``difference``."""
    block_size = max(
        min(
            similarity.block_texts, similarity.block_bytes // (8 * len(_BITMAP_COLUMNS))
        ),
        1,
    )

    def assign_tiles(
        df: DataFrame, side: str, count_col: str, other_count_col: str
    ) -> DataFrame:
        """Hash each row into one block of its own side, and replicate it for each block of the other side."""
        n_blocks = {
            name: ceil(col(name) / block_size) for name in (count_col, other_count_col)
        }
        return df.select(
            "bucket",
            *(
                col(name).alias(f"{side}_{name}")
                for name in ("node", "circle", "is_main", "total")
            ),
            *(
                expr(f"coalesce({word}, 0L) AS {side}_{word}")
                for word in _BITMAP_COLUMNS
            ),
            pmod(xxhash64("node"), n_blocks[count_col]).alias(f"{count_col}_block"),
            explode(sequence(lit(0), n_blocks[other_count_col] - 1)).alias(
                f"{other_count_col}_block"
            ),
        )

    members = members.withColumns(
        {"is_main": col("circle") == col("main"), "partners": n_partners}
    )
    outliers = assign_tiles(members.filter("NOT is_main"), "a", "strays", "partners")
    partners = assign_tiles(members.filter(is_partner), "b", "partners", "strays")
    max_difference = (1 - similarity.threshold) / (
        1 + similarity.threshold
    ) + _FLOAT_TOLERANCE
    return (
        outliers.join(partners, ["bucket", "strays_block", "partners_block"])
        .filter(
            expr("b_is_main OR a_circle < b_circle")
            & (_difference_lower_bound() <= max_difference)
        )
        .select(
            "a_node",
            "b_node",
            "a_circle",
            "b_circle",
            _difference_lower_bound().alias("difference"),
        )
    )


def _find_cluster_merges(
    members: DataFrame,
    texts: DataFrame,
    similarity: LineSimilarity,
    reach: int,
    area: Location,
) -> DataFrame:
    """Map each outlier cluster (``node``) to a main cluster (``root``) if its closest candidate pair is a link.

    About ``reach`` lines are sampled from each main cluster. A ``root`` is never itself merged into another cluster,
    so the mapping has no chains or cycles.
    """
    is_partner = expr(
        f"is_main AND pmod(xxhash64(bucket, node), size - strays) < {reach}"
    )
    pairs = _find_bitmap_candidates(
        members, is_partner, expr(f"least(size - strays, {reach})"), similarity
    )
    best_pair = expr(
        "min(struct(difference, a_node AS left, b_node AS right, b_circle AS root)) AS best"
    )
    closest_pairs = (
        pairs.groupBy(col("a_circle").alias("node"))
        .agg(best_pair)
        .select("node", "best.*")
    )
    with using_settings(members.sparkSession, CODEGEN_METHOD_LIMIT_CONF):
        merges = (
            store(_verify_pairs(closest_pairs, texts, similarity), area)
            .filter("is_link")
            .select("node", "root")
        )
    return merges.join(merges.select(col("root").alias("node")), "node", "left_anti")


def _find_cross_cluster_pairs(
    members: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return all cross-cluster pairs within each bucket that pass the bitmap filter, with their ``difference``."""
    pairs = _find_bitmap_candidates(
        members, lit(True), col("size"), similarity
    ).distinct()
    nodes = _canonical_pair("a_node", "b_node").alias("nodes")
    clusters = _canonical_pair("a_circle", "b_circle").alias("circles")
    return pairs.select(nodes, clusters, "difference")


def _canonical_pair(col_a: str, col_b: str) -> Column:
    return struct(
        least(col_a, col_b).alias("left"), greatest(col_a, col_b).alias("right")
    )


def _linked_circles(
    pairs: DataFrame, texts: DataFrame, similarity: LineSimilarity, area: Location
) -> DataFrame:
    """Return the pairs of clusters connected by a verified link.

    One link is enough to merge two clusters, so their closest pair is verified first and the rest only if it fails.
    """

    def find_links(candidates: DataFrame) -> DataFrame:
        verified = store(
            _verify_pairs(
                candidates.select("circles", "nodes.*").distinct(), texts, similarity
            ),
            area,
        )
        return verified.filter("is_link").select("circles")

    closest_pairs = pairs.groupBy("circles").agg(
        F.min(struct("difference", "nodes"))["nodes"].alias("nodes")
    )
    linked_clusters = find_links(closest_pairs)
    remaining_pairs = pairs.join(linked_clusters, "circles", "left_anti").join(
        closest_pairs, "nodes", "left_anti"
    )
    return linked_clusters.union(find_links(remaining_pairs)).select("circles.*")


def cluster_similar_lines(
    members: DataFrame, texts: DataFrame, similarity: LineSimilarity, area: Location
) -> DataFrame:
    """Map each linked ``node`` to the ``root`` of its connected component, omitting the roots themselves.

    ``members`` has one row per ``bucket`` and ``node``, with the sum of that node's bucket sizes as ``company``.
    ``texts`` has the ``line`` of each ``node``. Both should be materialised tables.
    """
    centre_pairs = store(
        _verify_pairs(_pair_with_centres(members, area), texts, similarity), area
    )
    clusters = compress_paths(
        centre_pairs.filter("is_link").select("left", "right").toDF("node", "root"),
        area,
    )

    members = _find_unresolved_buckets(
        map_to_roots(
            members.selectExpr("bucket", "node", "node AS circle"), "circle", clusters
        ),
        area,
    )
    texts = store(texts.join(members, "node", "left_semi"), area)
    members = _prune_unmatchable_lines(members, texts, similarity, area)
    texts_needing_bitmaps = texts.join(
        members.filter(col("size") > _SMALL_BUCKET_SIZE), "node", "left_semi"
    )
    bitmaps = store(_build_shingle_bitmaps(texts_needing_bitmaps, similarity), area)

    sample_size = _FIRST_REACH
    while not (
        large_bucket_members := members.filter(col("size") > sample_size)
    ).isEmpty():
        merges = _find_cluster_merges(
            large_bucket_members.join(bitmaps, "node"),
            texts,
            similarity,
            sample_size,
            area,
        )
        clusters = store(
            map_to_roots(clusters, "root", merges).unionByName(merges), area
        )
        members = _find_unresolved_buckets(
            map_to_roots(members.select("bucket", "node", "circle"), "circle", merges),
            area,
        )
        sample_size *= _WIDENING

    members = members.join(bitmaps, "node", "left")
    with using_settings(members.sparkSession, CODEGEN_METHOD_LIMIT_CONF):
        compared_pairs = centre_pairs.select(
            _canonical_pair("left", "right").alias("nodes")
        )
        pairs = store(
            _find_cross_cluster_pairs(members, similarity).join(
                compared_pairs, "nodes", "left_anti"
            ),
            area,
        )

    components = connected_components(
        _linked_circles(pairs, texts, similarity, area), area
    )
    return store(
        map_to_roots(clusters, "root", components).unionByName(components), area
    )
