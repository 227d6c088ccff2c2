"""Column expressions and DataFrame utilities shared by the corpus operators."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    shiftrightunsigned,
    translate,
    when,
    xxhash64,
)

from threadmill.session import using_settings
from threadmill.storage import Location, spool

DOC_KEY_COLUMN = "_document"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# The JVM and every Python worker retain buffers several times the size of the largest batch they have processed.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column), lit(""))


def text_bytes(column: str = "text") -> Column:
    return text_or_empty(column).cast("binary")


def document_key(*extra_columns: str) -> Column:
    """Build the composite document key. It sorts by ``doc_id`` and, as a struct, is null-safe in joins."""
    return F.struct(
        "doc_id", xxhash64(text_or_empty()).alias("text_hash"), *extra_columns
    ).alias(DOC_KEY_COLUMN)


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z only. Uses the much faster ``lower`` for pure ASCII text, where the result is the same."""
    is_ascii = length(text) == octet_length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def deterministic_uniform(*values: Column | str) -> Column:
    """Hash ``values`` to a pseudorandom number in the open interval (0, 1) that is stable across task retries."""
    return (shiftrightunsigned(xxhash64(*values), 12) + 0.5) / 2.0**52


def store(df: DataFrame, scratch_dir: Location | None = None) -> DataFrame:
    """Materialize ``df`` to shared storage, clean up its upstream shuffle files, and read it back.

    When materialized tables are joined, both sides come directly from a shuffle, which adaptive query execution
    requires to split skewed partitions. Aggregates are therefore materialized before they are joined back.
    """
    with using_settings(
        df.sparkSession, _SHUFFLE_CLEANUP_CONF | _SMALL_ARROW_BATCH_CONF
    ):
        return spool(df, scratch_dir)


def join_document_results(
    docs: DataFrame, results: DataFrame, *key_columns: str
) -> DataFrame:
    """Left-join ``docs`` with ``results``, which must have at most one row per ``document_key(*key_columns)``."""
    result_columns = [name for name in results.columns if name != DOC_KEY_COLUMN]
    return (
        docs.withColumn(DOC_KEY_COLUMN, document_key(*key_columns))
        .drop(*result_columns)
        .join(results, DOC_KEY_COLUMN, "left")
        .drop(DOC_KEY_COLUMN)
    )


def select_with_row_struct(docs: DataFrame, *columns: str | Column) -> DataFrame:
    """Select ``columns`` plus the full input as a ``row`` struct, so result columns cannot overwrite its fields."""
    return docs.select(F.struct("*").alias("row"), *columns)


def flatten_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a top-level column."""
    with_struct = df.withColumn("_fields", struct)
    field_names = with_struct.schema["_fields"].dataType.names
    return with_struct.withColumns(
        {name: col("_fields")[name] for name in field_names}
    ).drop("_fields")
