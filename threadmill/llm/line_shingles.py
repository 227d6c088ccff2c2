"""Character shingles and MinHash signatures for lines, using built-in Spark functions."""

import random
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    encode,
    explode,
    expr,
    greatest,
    inline,
    least,
    length,
    lit,
    monotonically_increasing_id,
    sequence,
    substring,
    transform,
    xxhash64,
)

from threadmill.functions.values import bind_once
from threadmill.llm.banding import Banding
from threadmill.llm.corpus import store
from threadmill.session import using_settings
from threadmill.storage import Location

# Two 64-bit hashes with different seeds identify the text of a line.
DIGEST_COLUMNS = ["digest_high", "digest_low"]
# The JVM does not JIT-compile methods over this many bytes, so whole-stage codegen must not produce a larger one.
CODEGEN_METHOD_LIMIT_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}

_CHAR_BYTES = 4
# Updating an aggregate costs far more than hashing, so each row pre-aggregates the minima of many shingles. It covers
# only a few permutations, so that the generated code is a loop short enough to be JIT-compiled.
_SHINGLES_PER_ROW, _PERMUTATIONS_PER_ROW = 28, 3
_ANSI_DISABLED_CONF = {"spark.sql.ansi.enabled": "false"}
# Each row updates only a few minima, so one method call per aggregate would dominate the cost. Above this count,
# however, a single method for all aggregates would be too large to be JIT-compiled.
_MAX_MINIMA_PER_METHOD = 48


@dataclass(frozen=True)
class LineSimilarity:
    """Settings for linking lines whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Shingles are substrings of ``shingle_chars`` characters. Bands and rows are chosen, within ``max_hashes``, so that a
    pair exactly at the threshold is found with probability ``recall``; more similar pairs are more likely to be found.
    ``block_texts`` and ``block_bytes`` limit the size of each side of a tile and do not affect recall.
    """

    threshold: float = 0.8
    recall: float = 0.99
    max_hashes: int = 36
    block_texts: int = 512
    block_bytes: int = 1 << 19
    shingle_chars: int = 9

    @property
    def banding(self) -> Banding:
        return Banding.sharpest(self.threshold, self.recall, self.max_hashes)

    def last_start(self, encoded: Column) -> Column:
        return greatest(
            length(encoded) - (_CHAR_BYTES * self.shingle_chars - 1), lit(1)
        )

    def shingle(self, encoded: Column, start: Column) -> Column:
        return xxhash64(substring(encoded, start, _CHAR_BYTES * self.shingle_chars))

    def shingles(self, line_col: str) -> Column:
        """Return a line's shingles as 64-bit hashes, including duplicates. A line shorter than a shingle yields one."""

        def hash_shingles(encoded: Column) -> Column:
            starts = sequence(lit(1), self.last_start(encoded), lit(_CHAR_BYTES))
            return transform(starts, lambda start: self.shingle(encoded, start))

        return bind_once(_encode_fixed_width(line_col), hash_shingles)

    def shingle_set(self, line_col: str) -> Column:
        return array_distinct(self.shingles(line_col))


def _encode_fixed_width(line_col: str) -> Column:
    """Encode a line with four bytes per character, so shingles can be sliced by offset without scanning the prefix."""
    return coalesce(encode(line_col, "UTF-32"), lit(b""))


def with_digest(lines: DataFrame) -> DataFrame:
    return lines.withColumns(
        {name: xxhash64(lit(seed), "line") for seed, name in enumerate(DIGEST_COLUMNS)}
    )


def _permutation_multiplier(permutation: int) -> int:
    """Return a deterministic odd multiplier. Multiplying by an odd number permutes the 32-bit values."""
    return random.Random(permutation).getrandbits(31) | 1


def _select_branchless_minima(
    df: DataFrame, passthrough_cols: Sequence[str], terms: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Select ``passthrough_cols`` and the minimum of each list in ``terms`` (equal-length lists of 31-bit integers).

    ``least`` would branch on every term, and comparing hashes defeats branch prediction. Instead, the terms are reduced
    pairwise, using the sign of each difference as a mask to select the smaller value.
    """
    (n_terms,) = set(map(len, terms.values()))
    exprs = [
        f"{term} AS {name}_{i}" for name in terms for i, term in enumerate(terms[name])
    ]
    while n_terms > 1:
        n_pairs, n_terms = n_terms // 2, n_terms - n_terms // 2
        left_cols = {f"{name}_{i}": (name, i) for name in terms for i in range(n_terms)}
        right_cols = {
            left: f"{name}_{i + n_terms}"
            for left, (name, i) in left_cols.items()
            if i < n_pairs
        }
        diff_exprs = (
            f"{right} - {left} AS {left}_gap" for left, right in right_cols.items()
        )
        df = df.selectExpr(*passthrough_cols, *exprs).selectExpr(
            *passthrough_cols, *left_cols, *diff_exprs
        )
        min_exprs = {
            left: f"{left} + ({left}_gap & shiftright({left}_gap, 31)) AS {left}"
            for left in right_cols
        }
        exprs = [min_exprs.get(left, left) for left in left_cols]
    return df.selectExpr(*passthrough_cols, *exprs).toDF(*passthrough_cols, *terms)


def _compute_minhashes(
    lines: DataFrame, similarity: LineSimilarity, n_permutations: int
) -> DataFrame:
    """Return each digest's row count (``copies``) and its MinHash per permutation (``min_0``, ``min_1``, ...)."""
    encoded = col("wide")
    start = col("start")
    last_start = col("last")
    hashes = {
        f"hash_{offset}": similarity.shingle(
            encoded, least(start + offset * _CHAR_BYTES, last_start)
        ).cast("int")
        for offset in range(_SHINGLES_PER_ROW)
    }
    chunks = (
        lines.select(*DIGEST_COLUMNS, _encode_fixed_width("line").alias("wide"))
        .withColumn("last", similarity.last_start(encoded))
        .withColumn(
            "start",
            explode(sequence(lit(1), last_start, lit(_SHINGLES_PER_ROW * _CHAR_BYTES))),
        )
        .withColumns(hashes)
    )

    lanes = range(_PERMUTATIONS_PER_ROW)
    permutation_batches = [
        (first, *(_permutation_multiplier(first + lane) for lane in lanes))
        for first in range(0, n_permutations, len(lanes))
    ]
    multipliers = inline(
        array(*(expr(f"struct{batch}") for batch in permutation_batches))
    )
    permuted_hashes = {
        f"least_{lane}": [f"shiftright({name} * factor_{lane}, 1)" for name in hashes]
        for lane in lanes
    }
    chunks = chunks.select(
        "*", multipliers.alias("turn", *(f"factor_{lane}" for lane in lanes))
    )
    chunk_minima = _select_branchless_minima(
        chunks, [*DIGEST_COLUMNS, "start", "turn"], permuted_hashes
    )

    def aggregate_minhash(permutation: int) -> Column:
        lane = permutation % len(lanes)
        return expr(
            f"min(least_{lane}) FILTER (WHERE turn = {permutation - lane}) AS min_{permutation}"
        )

    copies = expr("count(*) FILTER (WHERE turn = 0 AND start = 1) AS copies")
    return chunk_minima.groupBy(*DIGEST_COLUMNS).agg(
        copies, *map(aggregate_minhash, range(n_permutations))
    )


def compute_line_signatures(
    lines: DataFrame, similarity: LineSimilarity, scratch_dir: Location
) -> DataFrame:
    """Materialise one row per distinct ``line`` with its digest, ``node`` ID, ``copies`` and one bucket per band.

    Lines are hashed map-side, so only signatures are shuffled, and each task emits one per digest.
    """
    bands, rows = similarity.banding
    band_columns = [
        [f"min_{band * rows + row}" for row in range(rows)] for band in range(bands)
    ]
    buckets = array(
        *(xxhash64(lit(band), *names) for band, names in enumerate(band_columns))
    )
    split_aggregates = bands * rows > _MAX_MINIMA_PER_METHOD
    codegen_conf = CODEGEN_METHOD_LIMIT_CONF | {
        "spark.sql.codegen.aggregate.splitAggregateFunc.enabled": str(
            split_aggregates
        ).lower()
    }
    with using_settings(lines.sparkSession, _ANSI_DISABLED_CONF | codegen_conf):
        signatures = _compute_minhashes(lines, similarity, bands * rows).select(
            *DIGEST_COLUMNS, "copies", buckets.alias("buckets")
        )
        return store(
            signatures.withColumn("node", monotonically_increasing_id()), scratch_dir
        )
