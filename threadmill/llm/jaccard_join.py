"""Self-join documents on the Jaccard similarity of their word n-grams. See ``minhash`` for the implementation."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, nvl2

from threadmill.llm.corpus import (
    DOC_KEY_COLUMN,
    join_document_results,
    select_with_row_struct,
    document_key,
    store,
    text_bytes,
)
from threadmill.llm.minhash import MinHashJoin
from threadmill.llm.similarity import Similarity
from threadmill.llm.tokens import Ngrams, tokenize_lowercase, padded_ngrams
from threadmill.storage import temporary_scratch_dir


@dataclass(frozen=True)
class NgramSimilarity(Similarity):
    """Similarity over word n-gram shingles, where ``words`` is the n-gram size."""

    words: int = 5

    def shingles(self, texts: Sequence[bytes]) -> Ngrams:
        tokens = tokenize_lowercase(texts)
        return padded_ngrams(tokens.hashes, tokens.bounds, self.words)


def _run_similarity_join(
    docs: DataFrame,
    similarity: NgramSimilarity,
    get_result: Callable[[MinHashJoin], DataFrame],
) -> DataFrame:
    """Run the join and materialize the output of ``get_result`` so that it outlives the scratch directory."""
    texts = docs.select(document_key(), text_bytes()).toDF("key", "bytes")
    with temporary_scratch_dir(docs.sparkSession) as scratch_dir:
        return store(
            get_result(MinHashJoin(texts, similarity, scratch_dir)).withColumnRenamed(
                "key", DOC_KEY_COLUMN
            )
        )


def find_similar_pairs(
    docs: DataFrame, similarity: NgramSimilarity = NgramSimilarity()
) -> DataFrame:
    """Return each matching pair of distinct texts once: ``left_id``, the higher ``right_id`` and the exact ``jaccard``.

    Each text is identified by its lowest ``doc_id``, the ``copy_of`` value from ``cluster_near_duplicates``. See that
    function for edge case handling.
    """
    pairs = _run_similarity_join(docs, similarity, MinHashJoin.pairs)
    return pairs.select("left.doc_id", "right.doc_id", "jaccard").toDF(
        "left_id", "right_id", "jaccard"
    )


def cluster_near_duplicates(
    docs: DataFrame, similarity: NgramSimilarity = NgramSimilarity()
) -> DataFrame:
    """Cluster near-duplicates, returning one row per document instead of a quadratic number of pairs.

    Adds ``n_links``, the number of other documents it matches; ``copy_of``, the lowest ``doc_id`` with identical text;
    ``class_id``, the lowest ``doc_id`` in its connected component; and ``kept``, whether it is that representative.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A text shorter than the
    n-gram size is a single n-gram, and long texts are not truncated. Identical texts always match, and a text without
    words matches nothing else. Null text is treated as empty, and a null ``doc_id`` sorts first. Duplicate rows count
    as matches of each other and get the same result. Output columns overwrite input columns of the same name, and
    empty input produces empty output.
    """
    clusters = _run_similarity_join(docs, similarity, MinHashJoin.classes).select(
        DOC_KEY_COLUMN,
        col("root.doc_id").alias("class_id"),
        "n_links",
        col("original.doc_id").alias("copy_of"),
        (col(DOC_KEY_COLUMN) == col("root")).alias("kept"),
    )
    singleton_defaults = {
        "class_id": col("doc_id"),
        "n_links": lit(0),
        "copy_of": col("doc_id"),
        "kept": lit(True),
    }
    return join_document_results(docs, clusters).withColumns(
        {
            name: nvl2("n_links", name, default)
            for name, default in singleton_defaults.items()
        }
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: NgramSimilarity = NgramSimilarity()
) -> DataFrame:
    """Keep exactly one unchanged row per ``cluster_near_duplicates`` cluster, choosing the lowest ``doc_id``."""
    duplicates = _run_similarity_join(docs, similarity, MinHashJoin.roots).filter(
        col(DOC_KEY_COLUMN) != col("root")
    )
    return (
        select_with_row_struct(docs, document_key())
        .join(duplicates, DOC_KEY_COLUMN, "left_anti")
        .dropDuplicates([DOC_KEY_COLUMN])
        .select("row.*")
    )
