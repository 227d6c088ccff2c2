"""Suggest tags for new questions.

A question's features (the ``clues`` column) are its words and its site. The model is a table of weights for
strongly associated feature-tag pairs, so training and scoring are both aggregations and joins, and the
vocabulary does not have to fit in memory.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_size,
    arrays_overlap,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    create_map,
    desc,
    explode,
    ifnull,
    lit,
    log,
    lower,
    regexp_extract_all,
    row_number,
    sort_array,
    struct,
)

from threadmill.functions.markup import strip_tags, parse_tag_list
from threadmill.functions.times import time_literal
from threadmill.operators.skew import salted_join
from threadmill.schemas import POST_KEY, QUESTION
from threadmill.storage import checkpoint

# Thresholds for keeping a feature-tag pair: the share of the feature's questions that have the tag, the lift over
# chance, and the G statistic (Dunning, 1993), which unlike a z-score is robust to rare pairs.
MIN_SHARE = 0.02
MIN_LIFT = 2.0
MIN_EVIDENCE = 15.0
# Pseudocount added to each feature's question count, so that rare features are not overweighted.
SMOOTHING = 10

# Decimal sums are deterministic, whereas sums of doubles depend on row order.
_WEIGHT_TYPE = "decimal(8, 7)"


def _select_tagged_questions(posts: DataFrame) -> DataFrame:
    text = concat_ws(" ", "title", strip_tags(col("body")))
    words = regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0)
    features = array_append(array_distinct(words), concat(lit("site:"), "site"))
    return (
        posts.filter(col("post_type") == QUESTION)
        .select(
            *POST_KEY, "title", "body", parse_tag_list(col("tag_list")).alias("tags")
        )
        .filter(array_size("tags") > 0)
        .dropDuplicates(POST_KEY)
        .select(*POST_KEY, "tags", features.alias("clues"))
    )


def _compute_tag_priors(training: DataFrame) -> DataFrame:
    per_tag = training.select(explode("tags").alias("tag")).groupBy("tag")
    return per_tag.agg((count("*") / max(training.count(), 1)).alias("share"))


def _compute_feature_weights(training: DataFrame, tag_priors: DataFrame) -> DataFrame:
    """Estimate how much each predictive feature raises a tag's probability above its prior."""
    occurrences = training.select("tags", explode("clues").alias("clue"))
    feature_count = col("seen")
    pair_count = col("together")
    frequent_pairs = checkpoint(
        occurrences.select("clue", explode("tags").alias("tag"))
        .groupBy("clue", "tag")
        .agg(count("*").alias("together"))
        .filter(pair_count > 1)
        .join(occurrences.groupBy("clue").agg(count("*").alias("seen")), "clue")
        .filter(pair_count >= MIN_SHARE * feature_count)
    )
    expected = feature_count * col("share")
    g_statistic = 2 * (
        pair_count * log(pair_count / expected) - (pair_count - expected)
    )
    return (
        salted_join(frequent_pairs, tag_priors, ["tag"], spread_by=["clue"])
        .filter((pair_count > MIN_LIFT * expected) & (g_statistic > MIN_EVIDENCE))
        .select(
            "clue",
            "tag",
            ((pair_count - expected) / (feature_count + SMOOTHING))
            .cast(_WEIGHT_TYPE)
            .alias("weight"),
        )
    )


def suggest_tags(posts: DataFrame, cutoff: datetime, suggestions: int = 3) -> DataFrame:
    """Train on tagged questions before ``cutoff`` and return ``suggested_tags`` for the rest, highest score first.

    The most common tags are candidates for every question, as a fallback for those without predictive features.
    ``hit`` is true if any suggestion is among the question's actual tags.
    """
    is_before_cutoff = col("created_at") < time_literal(cutoff)
    training = checkpoint(_select_tagged_questions(posts.filter(is_before_cutoff)))
    questions = checkpoint(_select_tagged_questions(posts.filter(~is_before_cutoff)))
    tag_priors = checkpoint(_compute_tag_priors(training))

    top_tags = tag_priors.orderBy(desc("share"), "tag").take(suggestions)
    default_weights = create_map(
        *(lit(value) for row in top_tags for value in row)
    ).cast(f"map<string, {_WEIGHT_TYPE}>")
    features = questions.select(*POST_KEY, explode("clues").alias("clue"))
    weighted_features = salted_join(
        features,
        _compute_feature_weights(training, tag_priors),
        ["clue"],
        spread_by=["post_id"],
    )
    rank_window = Window.partitionBy(*POST_KEY).orderBy(desc("score"), "tag")
    predictions = (
        weighted_features.select(*POST_KEY, "tag", "weight")
        .union(questions.select(*POST_KEY, explode(default_weights)))
        .groupBy(*POST_KEY, "tag")
        .agg(F.sum("weight").alias("score"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= suggestions)
        .groupBy(*POST_KEY)
        .agg(
            sort_array(collect_list(struct("place", "tag")))["tag"].alias(
                "suggested_tags"
            )
        )
    )
    suggested_tags = ifnull("suggested_tags", array().cast("array<string>"))
    return questions.join(predictions, POST_KEY, "left").select(
        *POST_KEY,
        suggested_tags.alias("suggested_tags"),
        arrays_overlap(suggested_tags, "tags").alias("hit"),
    )
