"""Predict whether a post will receive comments, using features available at creation time."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, col, ifnull, length, lit, log1p

from threadmill.functions.markup import strip_tags, parse_tag_list
from threadmill.functions.times import time_literal
from threadmill.models.logistic import fit_logistic_regression
from threadmill.operators.metrics import has_comments
from threadmill.schemas import ANSWER, POST_KEY, QUESTION


def _build_features() -> dict[str, Column]:
    body = col("body")
    post_type = col("post_type")
    return {
        "is_question": post_type == QUESTION,
        "is_wiki": ~post_type.isin(QUESTION, ANSWER),
        "lacks_body": ifnull(body, lit("")) == "",
        "text_length": log1p(length(strip_tags(body))),
        "has_code": body.contains("<code"),
        "has_link": body.contains("<a "),
        "asks_something": body.contains("?"),
        "title_length": log1p(length("title")),
        "n_tags": array_size(parse_tag_list(col("tag_list"))),
    }


def predict_comments(posts: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on posts before ``cutoff`` and predict the ``probability`` of ``has_comments`` for posts at or after it."""
    features = _build_features()

    def extract_features(df: DataFrame) -> DataFrame:
        """Compute features before deduplicating to avoid shuffling the text columns."""
        feature_columns = (value.alias(name) for name, value in features.items())
        return df.select(
            *POST_KEY, has_comments().alias("has_comments"), *feature_columns
        ).dropDuplicates(POST_KEY)

    labelled_posts = posts.dropna(subset=["comment_count"])
    is_before_cutoff = col("created_at") < time_literal(cutoff)
    probability = fit_logistic_regression(
        extract_features(labelled_posts.filter(is_before_cutoff)),
        list(map(col, features)),
        col("has_comments"),
    )
    return extract_features(labelled_posts.filter(~is_before_cutoff)).select(
        *POST_KEY, "has_comments", probability.alias("probability")
    )
