"""Exact deduplication by tree-merging sorted runs of digests. Uses only built-in Spark functions.

Each input partition is a run, sorted by digest. As in a binomial tree, runs are merged ``fan_in`` at a time, level by
level, until one remains, and each merge keeps one entry per digest. No merge receives more than ``fan_in`` entries for
a text, regardless of its duplicate count. Each run is itself partitioned by digest, so no task holds an entire run.

The first pass merges all documents by digest only. The second reprocesses those that share a digest and compares their
full text at every level, so hash collisions never group different texts and unique texts are never merged.
"""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    sha2,
    spark_partition_id,
    struct,
    unhex,
    when,
)

from threadmill.llm.corpus import (
    DOC_KEY_COLUMN,
    join_document_results,
    document_key,
    store,
    text_or_empty,
)
from threadmill.operators.keys import KeySet
from threadmill.storage import temporary_scratch_dir

_KEEP_AGGREGATES = {"smallest": F.min, "largest": F.max}


def sha256(text: Column) -> Column:
    return unhex(sha2(text, 256))


def merge_runs(
    entries: DataFrame, group_columns: list[str], keep: str, fan_in: int
) -> DataFrame:
    """Merge the materialized ``entries`` of all runs into one row per group, with ``keep_id`` and ``group_size``."""
    last_run = entries.agg(F.max("run")).first()[0] or 0
    # Wrapping the ID in a struct makes Spark use sort-based aggregation instead of hash aggregation.
    doc_id = col(DOC_KEY_COLUMN)["doc_id"]
    runs = entries.select(
        "run",
        *group_columns,
        when(doc_id.isNotNull(), struct(doc_id.alias("id"))).alias("winner")
    )
    runs = runs.withColumn("group_size", lit(1))
    stride = 1
    while stride <= max(last_run, 1):
        stride *= fan_in
        target_run = col("run") - col("run") % stride
        runs = runs.groupBy(target_run.alias("run"), *group_columns).agg(
            _KEEP_AGGREGATES[keep]("winner").alias("winner"),
            F.sum("group_size").alias("group_size"),
        )
    return runs.select(*group_columns, col("winner.id").alias("keep_id"), "group_size")


def find_exact_duplicates(
    docs: DataFrame,
    keep: Literal["smallest", "largest"] = "smallest",
    normalise: Callable[[Column], Column] = lambda text: text,
    digest: Callable[[Column], Column] = sha256,
    fan_in: int = 8,
) -> DataFrame:
    """Group documents whose texts are identical after ``normalise``, and select one ``doc_id`` per group to ``keep``.

    Adds the ``digest`` of the normalised text, the group's ``keep_id`` and ``group_size``, and a per-row ``kept``
    flag.

    Null text is treated as empty, and texts are compared without truncation. A null ``doc_id`` is selected only if
    the group has no other ID. Duplicate rows all count towards ``group_size``, and every row with the selected ID is
    kept. Result columns overwrite input columns of the same name, and an empty corpus produces an empty result.
    """
    if keep not in _KEEP_AGGREGATES or fan_in < 2:
        raise ValueError("keep must be 'smallest' or 'largest', and fan_in at least 2")
    keyed_docs = docs.select(document_key(), "text")
    run = spark_partition_id().alias("run")
    text = normalise(text_or_empty())
    with temporary_scratch_dir(docs.sparkSession) as scratch_dir:
        digests = store(
            keyed_docs.select(run, DOC_KEY_COLUMN, digest(text).alias("digest")),
            scratch_dir,
        )
        duplicate_digests = store(
            merge_runs(digests, ["digest"], keep, fan_in)
            .filter("group_size > 1")
            .select("digest"),
            scratch_dir,
        )
        candidate_keys = KeySet(
            store(
                digests.join(duplicate_digests, "digest", "left_semi").select(
                    DOC_KEY_COLUMN
                ),
                scratch_dir,
            )
        )

        candidates = candidate_keys.keep(keyed_docs).select(
            run, DOC_KEY_COLUMN, text.alias("text")
        )
        candidates = store(
            candidates.withColumn("digest", digest(col("text"))), scratch_dir
        )
        groups = store(
            merge_runs(candidates, ["digest", "text"], keep, fan_in), scratch_dir
        )
        members = candidates.join(groups, ["digest", "text"]).select(
            DOC_KEY_COLUMN, "digest", "keep_id", "group_size"
        )
        singletons = digests.join(duplicate_digests, "digest", "left_anti").select(
            DOC_KEY_COLUMN, "digest", col(DOC_KEY_COLUMN)["doc_id"], lit(1)
        )
        results = store(members.union(singletons).distinct())
    return join_document_results(docs, results).withColumn(
        "kept", col("doc_id").eqNullSafe(col("keep_id"))
    )
