"""Predefined corpus pipelines over a directory of Parquet tables, some with an equivalent DuckDB reference query.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html), each stored as ``<name>.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, length, lit, lower, sha2, size

from threadmill.llm.corpus import lower_ascii, text_bytes
from threadmill.llm.decontamination import find_contamination
from threadmill.llm.exact_dedup import find_exact_duplicates
from threadmill.llm.extraction import extract_main_text
from threadmill.llm.jaccard_join import cluster_near_duplicates
from threadmill.llm.language import identify_languages, train_language_models
from threadmill.llm.line_dedup import dedup_lines
from threadmill.llm.mixing import plan_mix
from threadmill.llm.quality import resample_by_quality
from threadmill.llm.sharding import assign_shards
from threadmill.llm.substring_dedup import SubstringDedupRule, dedup_substrings
from threadmill.sources.tables import get_table_path
from threadmill.storage import new_scratch_path

# Source weights cycle through 5, 2 and 1. The total budget is 1.5x the corpus, with at most two copies per document.
STANDARD_MIX_OPTIONS = {"weights": (5, 2, 1), "total_share": 1.5, "max_copies": 2}
NUM_SHARDS = 24


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(get_table_path(data_dir, table_name))


def fuzzy_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines, and report which lines were removed from each document."""
    result = dedup_lines(read(spark, data_dir, "documents"))
    return result.select(
        "doc_id",
        "n_lines",
        size("removed").alias("n_removed"),
        "removed",
        col("kept_text").alias("text"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on two thirds of them. The rest are ``held_out`` for evaluation."""
    is_held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    docs = read(spark, data_dir, "documents").withColumn("held_out", is_held_out)
    model = train_language_models(docs.filter(~col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_char"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and compute a digest of the matching item IDs."""
    contamination = find_contamination(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark UNION ALL SELECT false, doc_id, text FROM documents
), split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), lengths AS (
    SELECT DISTINCT least(len(words), 13) AS n FROM split WHERE is_item AND len(words) > 0
), windows AS (
    SELECT is_item, id, n, unnest(range(1, len(words) - n + 2)) AS first,
           unnest([array_to_string(words[i:i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)]) AS phrase
    FROM split JOIN lengths ON NOT is_item OR n = least(len(words), 13)
), hits AS (
    SELECT d.id, CAST(i.id AS VARCHAR) AS item, unnest(range(d.first, d.first + d.n)) AS word
    FROM windows d JOIN windows i USING (phrase) WHERE i.is_item AND NOT d.is_item
), totals AS (
    SELECT id, len(any_value(words)) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256
    FROM split LEFT JOIN hits USING (id) WHERE NOT is_item GROUP BY id
)
SELECT id AS doc_id, n_words, n_hit, n_items, items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM totals
"""


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after removing all repeated 200-byte substrings, including first occurrences."""
    result = dedup_substrings(
        read(spark, data_dir, "documents"),
        SubstringDedupRule(window=200, keep_first=False),
    )
    n_bytes = length(text_bytes()).cast("long")
    return result.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark the highest ``doc_id`` in each group as kept."""
    result = find_exact_duplicates(
        read(spark, data_dir, "documents"), keep="largest", normalise=lower_ascii
    )
    return result.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


EXACT_DUPLICATES_SQL = """
WITH folded AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = max(doc_id) OVER equal AS kept, sha256(text) AS text_sha256
FROM folded WINDOW equal AS (PARTITION BY text)
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix takes from each document, with its source's size and target."""
    plan = plan_mix(read(spark, data_dir, "documents"), **STANDARD_MIX_OPTIONS)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "rate", "copies"
    )


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log importance weight, its sampling rank and whether it was selected."""
    resampled = resample_by_quality(
        read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    )
    return resampled.select("doc_id", "log_weight", "rank", "kept")


def byte_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 24 size-balanced shards, with its position (``slot``) and a text checksum.

    ``law`` names the sharding strategy, here balancing by bytes. ``grown_shard`` is null because a record's assignment
    after adding a shard depends on all other records.
    """
    sharded = assign_shards(
        read(spark, data_dir, "documents").withColumn(
            "text_crc32", crc32(text_bytes())
        ),
        NUM_SHARDS,
        new_scratch_path(spark),
    )
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    pages = extract_main_text(read(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster (word 5-grams, Jaccard >= 0.8) and its number of matches."""
    return cluster_near_duplicates(read(spark, data_dir, "documents")).select(
        "doc_id", "class_id", "n_links", "copy_of", "kept"
    )
