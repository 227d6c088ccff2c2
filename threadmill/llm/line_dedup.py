"""Remove exact and near-duplicate lines across a corpus, using only built-in Spark functions.

1. Group identical lines into one *node* with a MinHash signature, so a line with many copies is compared only once.
2. Map each signature band to an LSH bucket. Only lines with an exact duplicate or a shared bucket are read again.
3. Verify candidates by exact Jaccard similarity and cluster them with union-find (see ``line_links``).
4. Keep the first line of each connected component.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode_outer,
    isnull,
    lit,
    ltrim,
    octet_length,
    posexplode,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from threadmill.functions.values import bind_once
from threadmill.llm.components import map_to_roots
from threadmill.llm.corpus import (
    DOC_KEY_COLUMN,
    join_document_results,
    document_key,
    store,
    text_or_empty,
)
from threadmill.llm.line_links import cluster_similar_lines
from threadmill.llm.line_shingles import (
    DIGEST_COLUMNS,
    LineSimilarity,
    compute_line_signatures,
    with_digest,
)
from threadmill.operators.keys import KeySet
from threadmill.session import using_settings
from threadmill.storage import Location, temporary_scratch_dir

_LINE_POSITION_COLUMNS = ["doc_id", "text_hash", "line_no"]
_HASH_DATA_CONF = {
    # Hashes rarely repeat, so Parquet would build dictionaries only to fall back to plain encoding.
    "parquet.enable.dictionary": "false",
    # Use a shuffled hash join for small partitions to avoid sorting. It cannot spill, so keep the threshold low.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "16m",
}


def _split_lines() -> Column:
    return split(text_or_empty(), "\n")


def _explode_non_blank_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank ``line``, with its digest and position."""
    lines = docs.select(document_key(), "text").select(f"{DOC_KEY_COLUMN}.*", "text")
    lines = lines.select(
        "doc_id", "text_hash", posexplode(_split_lines()).alias("line_no", "line")
    )
    return with_digest(lines.filter(ltrim("line", lit(" \t\r")) != ""))


def _candidates(nodes: DataFrame, scratch_dir: Location) -> DataFrame:
    """Return each ``node`` with shared ``buckets``, with its digest and the buckets' total size as ``company``."""
    entries = nodes.select(
        "node", *DIGEST_COLUMNS, explode_outer("buckets").alias("bucket")
    )
    shared_buckets = store(
        entries.groupBy("bucket").count().filter("count > 1"), scratch_dir
    )
    by_node = (
        KeySet(shared_buckets.select("bucket"))
        .keep(entries)
        .join(shared_buckets, "bucket")
        .groupBy("node", *DIGEST_COLUMNS)
    )
    return store(
        by_node.agg(
            F.sum("count").alias("company"), collect_list("bucket").alias("buckets")
        ),
        scratch_dir,
    )


def _find_candidate_occurrences(
    lines: DataFrame, nodes: DataFrame, candidates: DataFrame, scratch_dir: Location
) -> DataFrame:
    """Return the position and ``node`` of each exact duplicate or candidate. Only candidates keep their ``line``."""
    exact_duplicates = nodes.filter("copies > 1").select(
        "node", *DIGEST_COLUMNS, lit(False).alias("is_candidate")
    )
    flagged_nodes = exact_duplicates.union(
        candidates.select("node", *DIGEST_COLUMNS, lit(True))
    ).groupBy("node", *DIGEST_COLUMNS)
    flagged_nodes = store(
        flagged_nodes.agg(F.max("is_candidate").alias("is_candidate")), scratch_dir
    )
    occurrences = (
        KeySet(flagged_nodes.select(*DIGEST_COLUMNS))
        .keep(lines)
        .join(flagged_nodes, DIGEST_COLUMNS)
    )
    return store(
        occurrences.select(
            "node",
            *_LINE_POSITION_COLUMNS,
            when(col("is_candidate"), col("line")).alias("line"),
        ),
        scratch_dir,
    )


def _find_first_occurrences(
    occurrences: DataFrame, roots: DataFrame, scratch_dir: Location
) -> DataFrame:
    """Map each ``node`` to the ``first`` position of any line in its connected component."""
    first_by_node = occurrences.groupBy("node").agg(
        F.min(struct(*_LINE_POSITION_COLUMNS)).alias("first")
    )
    first_by_node = store(
        map_to_roots(first_by_node.withColumn("root", col("node")), "root", roots),
        scratch_dir,
    )
    first_by_root = store(
        first_by_node.groupBy("root").agg(F.min("first").alias("first")), scratch_dir
    )
    return first_by_node.drop("first").join(first_by_root, "root").drop("root")


def find_duplicate_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Return the key and ``removed`` list of each document that has duplicate lines to remove."""
    lines = _explode_non_blank_lines(docs)
    with temporary_scratch_dir(docs.sparkSession) as scratch_dir, using_settings(
        docs.sparkSession, _HASH_DATA_CONF
    ):
        nodes = compute_line_signatures(lines, similarity, scratch_dir)
        candidates = _candidates(nodes, scratch_dir)
        occurrences = _find_candidate_occurrences(lines, nodes, candidates, scratch_dir)
        texts = store(
            occurrences.select("node", "line").dropna().distinct(), scratch_dir
        )
        bucket_members = candidates.select(
            "node", "company", explode_outer("buckets").alias("bucket")
        )
        first_occurrences = _find_first_occurrences(
            occurrences,
            cluster_similar_lines(bucket_members, texts, similarity, scratch_dir),
            scratch_dir,
        )

        duplicates = occurrences.join(first_occurrences, "node").filter(
            struct(*_LINE_POSITION_COLUMNS) != col("first")
        )
        kept_position_columns = (
            col("first")[name].alias(f"kept_{name}") for name in ("doc_id", "line_no")
        )
        removed = sort_array(collect_set(struct("line_no", *kept_position_columns)))
        by_document = duplicates.groupBy("doc_id", "text_hash").agg(
            removed.alias("removed")
        )
        return store(
            by_document.select(
                struct("doc_id", "text_hash").alias(DOC_KEY_COLUMN), "removed"
            )
        )


def dedup_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Deduplicate lines, keeping the first by ``doc_id`` and line number in each connected component of similar lines.

    Adds ``n_lines``, ``kept_text`` and ``removed``. Each ``removed`` entry holds the dropped line's 0-based
    ``line_no`` and the ``kept_doc_id`` and ``kept_line_no`` of the line retained in its place.

    Lines are split on line feeds and may be any length; a line shorter than the shingle size is a single shingle.
    Blank lines are always kept, and null or empty text counts as one blank line. A null ``doc_id`` sorts first.
    Duplicate rows get the same result. Output columns overwrite input columns of the same name, and empty input
    produces empty output.
    """
    annotated_docs = join_document_results(docs, find_duplicate_lines(docs, similarity))

    def build_kept_text(lines: Column) -> Column:
        kept_line_nos = array_except(
            sequence(lit(0), size(lines) - 1), col("removed.line_no")
        )
        return array_join(
            transform(kept_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    return annotated_docs.withColumns(
        {
            "n_lines": octet_length(text_or_empty())
            - octet_length(replace(text_or_empty(), lit("\n")))
            + 1,
            "kept_text": when(isnull("removed"), text_or_empty()).otherwise(
                bind_once(_split_lines(), build_kept_text)
            ),
            "removed": coalesce("removed", array()),
        }
    )
