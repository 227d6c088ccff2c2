"""Build training shards from raw documents: quality filtering, deduplication, decontamination and source mixing.

Each stage consumes the full output of the previous stage. Retained rows keep all their columns and values; only the
last stage adds columns, overwriting any with the same name. Every stage returns empty output for an empty corpus.
"""

from pyspark.sql import DataFrame, SparkSession

from threadmill.llm.corpus import store
from threadmill.llm.decontamination import decontaminate
from threadmill.llm.jaccard_join import drop_near_duplicates
from threadmill.llm.mixing import mix_sources
from threadmill.llm.plans import STANDARD_MIX_OPTIONS, NUM_SHARDS, read
from threadmill.llm.quality import select_by_quality
from threadmill.llm.sharding import assign_shards
from threadmill.storage import temporary_scratch_dir, new_scratch_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with the quality classifier and drop null or blank texts. Duplicate rows are kept or dropped together."""
    return select_by_quality(docs, read(spark, sf_dir, "labels"))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row per cluster with the lowest ``doc_id`` (nulls first)."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in benchmark passages. Documents with no words are kept."""
    return decontaminate(docs, read(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including null, to its target share of words. Documents with no words are dropped."""
    return mix_sources(docs, **STANDARD_MIX_OPTIONS)


def split_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row, including duplicates and rows with nulls, a shard and a unique position within it."""
    return assign_shards(docs, NUM_SHARDS, new_scratch_path(spark))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("ngram_jaccard_join", keep_one_per_group),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_to_weights),
    ("sharding", split_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read(spark, sf_dir, "documents")
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    with temporary_scratch_dir(spark) as scratch_dir:
        for stage in intermediate_stages:
            docs = store(stage(spark, docs, sf_dir), scratch_dir)
        return store(final_stage(spark, docs, sf_dir))
