"""Operators that prepare a text corpus for training language models.

A corpus is a DataFrame with ``doc_id`` and ``text`` columns. Unless documented otherwise, an operator returns every
input row with its result columns added, and handles edge cases as follows:

* Null text is treated as an empty string. Text is never truncated.
* A document is identified by its ``doc_id`` and text together, so IDs may be null or non-unique. Rows that match on
  both are indistinguishable; all of them are returned, with the same result.
* A result column overwrites an input column of the same name. All other input columns pass through.
* An empty corpus produces an empty result with the usual schema.

Intermediate results are Parquet files under ``spark.checkpoint.dir``, so losing an executor only reruns its active tasks.
"""
