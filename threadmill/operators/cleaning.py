"""Post filtering and text cleaning."""

import re
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, pandas_udf

from threadmill.functions.markup import TAG_OR_UNCLOSED_PATTERN, strip_tags

# HTML entities that the sites use in post bodies. Decode &amp; last to avoid double unescaping.
_HTML_ENTITIES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'", "&amp;": "&"}
_REPLACEMENTS = _HTML_ENTITIES | dict.fromkeys("\t\r\n", " ")
_TAG_PATTERN = re.compile(TAG_OR_UNCLOSED_PATTERN)
_MULTI_SPACE_PATTERN = re.compile("  +")


def drop_posts_without_owner(posts: DataFrame) -> DataFrame:
    return posts.where(col("owner_id").isNotNull())


def clean_posts(posts: DataFrame, keep_condition: Column | None = None) -> DataFrame:
    """Drop ownerless posts unless they match ``keep_condition``, and replace ``body`` with HTML-stripped ``body_text``."""
    filtered_posts = (
        drop_posts_without_owner(posts)
        if keep_condition is None
        else posts.where(col("owner_id").isNotNull() | keep_condition)
    )
    return filtered_posts.withColumn("body_text", strip_tags(col("body"))).drop("body")


def apply_cleaner(
    df: DataFrame, column: str, cleaner: Callable[[str], str], output: str | None = None
) -> DataFrame:
    """Apply ``cleaner`` to a text column in Arrow batches using a pandas UDF. Nulls are skipped."""

    @pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(cleaner, na_action="ignore")

    return df.withColumn(output or column, clean(column))


def readable_text(body: str) -> str:
    """Strip HTML tags, decode common entities and collapse whitespace. For use with ``apply_cleaner``."""
    text = _TAG_PATTERN.sub(r"\1\2", body)
    for old, new in _REPLACEMENTS.items():
        text = text.replace(old, new)
    return _MULTI_SPACE_PATTERN.sub(" ", text).strip(" ")
