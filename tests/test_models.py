"""Evaluate the models on held-out data and check for data leakage."""

import random
import re
from collections import Counter
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tests.helpers import (
    METRIC_RULES,
    at,
    row_multiset,
    post,
    collect_row_counts,
    table,
)
from threadmill.functions.times import time_literal
from threadmill.models.comment_chance import predict_comments
from threadmill.models.returning_users import predict_returns
from threadmill.models.segments import segment_owners_by_activity
from threadmill.models.tag_suggestions import suggest_tags
from threadmill.plans import insights
from threadmill.schemas import OWNER_KEY, POST_KEY
from threadmill.sources.tables import read_table

CUTOFF = at("2024-02-02")
PERIOD = timedelta(days=120)


@pytest.fixture(scope="module")
def all_posts(data_dir):
    return pd.read_parquet(f"{data_dir}/site_posts.parquet")


def log_loss(labels, probabilities):
    return -np.mean(np.where(labels, np.log(probabilities), np.log(1 - probabilities)))


def roc_auc(labels, scores):
    n_positives = labels.sum()
    return (scores.rank()[labels].sum() - n_positives * (n_positives + 1) / 2) / (
        n_positives * (~labels).sum()
    )


def label_owners_at_cutoff(posts_pdf, cutoff):
    owners_pdf = (
        posts_pdf[posts_pdf.created_at < cutoff]
        .groupby(OWNER_KEY)
        .created_at.max()
        .to_frame("last_post")
    )
    label_window_pdf = posts_pdf[
        (posts_pdf.created_at >= cutoff) & (posts_pdf.created_at < cutoff + PERIOD)
    ]
    return owners_pdf.assign(
        came_back=owners_pdf.index.isin(label_window_pdf.set_index(OWNER_KEY).index)
    )


def test_return_model_is_at_least_as_good_as_recency_baseline(
    spark, data_dir, all_posts
):
    predictions_pdf = (
        insights.predict_user_return(spark, data_dir).toPandas().set_index(OWNER_KEY)
    )
    joined_pdf = label_owners_at_cutoff(all_posts, CUTOFF).join(
        predictions_pdf, how="outer"
    )
    assert joined_pdf.returned.tolist() == joined_pdf.came_back.tolist()
    assert (
        roc_auc(joined_pdf.came_back, joined_pdf.probability)
        > roc_auc(joined_pdf.came_back, joined_pdf.last_post) - 0.01
    )
    prior_return_rate = label_owners_at_cutoff(
        all_posts, CUTOFF - PERIOD
    ).came_back.mean()
    assert log_loss(joined_pdf.came_back, joined_pdf.probability) < log_loss(
        joined_pdf.came_back, prior_return_rate
    )

    history_df = read_table(spark, data_dir, "site_posts").where(
        col("created_at") < time_literal(CUTOFF)
    )
    history_only_predictions_pdf = (
        predict_returns(history_df, CUTOFF, PERIOD.days).toPandas().set_index(OWNER_KEY)
    )
    assert history_only_predictions_pdf.probability.to_dict() == pytest.approx(
        predictions_pdf.probability.to_dict()
    )


def test_comment_model_outperforms_base_rate(spark, data_dir, all_posts):
    labelled_pdf = (
        all_posts.dropna(subset=["created_at", "comment_count"])
        .drop_duplicates(POST_KEY)
        .set_index(POST_KEY)
    )
    has_comments = labelled_pdf.comment_count > 0
    is_train = labelled_pdf.created_at < CUTOFF
    predictions_pdf = (
        insights.predict_post_comments(spark, data_dir).toPandas().set_index(POST_KEY)
    )
    assert predictions_pdf.has_comments.to_dict() == has_comments[~is_train].to_dict()
    baseline_loss = log_loss(
        predictions_pdf.has_comments, has_comments[is_train].mean()
    )
    assert (
        log_loss(predictions_pdf.has_comments, predictions_pdf.probability)
        < baseline_loss
    )


def test_held_out_labels_do_not_leak_into_comment_predictions(spark):
    train_rows = [
        post(n, 1, "2023-01-01", int(n % 4 < 1 + n % 2 * 3), post_type=1 + n % 2)
        for n in range(80)
    ]

    def predict_probabilities(comment_count):
        held_out_rows = [
            post(100 + n, None, CUTOFF, comment_count, post_type=post_type)
            for n, post_type in enumerate([1, 2, 9, None])
        ]
        result_df = predict_comments(
            table(spark, "site_posts", train_rows + held_out_rows), CUTOFF
        )
        return [row.probability for row in result_df.orderBy("post_id").collect()]

    probabilities = predict_probabilities(0)
    assert probabilities == pytest.approx(predict_probabilities(5))
    assert probabilities[0] < 0.65 < probabilities[1]
    assert all(0 < probability < 1 for probability in probabilities)


def test_comment_model_falls_back_to_smoothed_base_rate_when_a_class_is_missing(spark):
    posts_df = table(
        spark, "site_posts", [post(1, 1, "2023-01-01", 1), post(2, 1, CUTOFF, 0)]
    )
    assert collect_row_counts(
        predict_comments(posts_df, CUTOFF), "probability"
    ) == row_multiset((2 / 3,))
    assert collect_row_counts(
        predict_comments(posts_df, at("2020-01-01")), "probability"
    ) == row_multiset((0.5,), (0.5,))


def test_segments_have_low_within_cluster_variance(spark, data_dir, all_posts):
    owners_pdf = (
        insights.cluster_users_by_activity(spark, data_dir)
        .toPandas()
        .set_index(OWNER_KEY)
    )
    indicators_pdf = all_posts.assign(
        total_posts=1,
        commented_posts=all_posts.comment_count > 0,
        posts_last_n_days=all_posts.created_at > CUTOFF,
    )
    counts_pdf = owners_pdf.drop(columns="segment")
    assert (
        counts_pdf.to_dict()
        == indicators_pdf.groupby(OWNER_KEY)[list(counts_pdf)].sum().to_dict()
    )

    features = np.log1p(counts_pdf)
    centroids = features.groupby(owners_pdf.segment).mean()
    squared_distances = ((features.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assert centroids.index.tolist() == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == owners_pdf.segment).mean() > 0.99
    assert (
        squared_distances.min(axis=1).sum()
        < 0.3 * ((features - features.mean()) ** 2).values.sum()
    )


def test_segmentation_handles_fewer_points_than_clusters(spark):
    posts_df = table(
        spark,
        "site_posts",
        [post(1, 1), post(2, 2), post(3, 3), post(4, 3), post(5, None)],
    )
    assert collect_row_counts(
        segment_owners_by_activity(posts_df, METRIC_RULES), "owner_id", "segment"
    ) == row_multiset((1, 0), (2, 0), (3, 1))
    assert segment_owners_by_activity(posts_df.limit(0), METRIC_RULES).isEmpty()


def test_tag_suggestion_hit_rate_exceeds_popularity_baseline(
    spark, data_dir, all_posts
):
    questions_pdf = all_posts[all_posts.post_type == 1].dropna(
        subset=["created_at", "tag_list"]
    )
    questions_pdf = questions_pdf.drop_duplicates(POST_KEY).set_index(POST_KEY)
    tags = questions_pdf.tag_list.map(lambda text: set(re.findall("[^<>|]+", text)))
    is_train = questions_pdf.created_at < CUTOFF
    tag_counts = Counter(tag for post_tags in tags[is_train] for tag in post_tags)
    top_tags = {tag for tag, _ in tag_counts.most_common(3)}
    held_out_tags = tags[~is_train & tags.map(bool)]

    suggestions_pdf = (
        insights.suggest_question_tags(spark, data_dir).toPandas().set_index(POST_KEY)
    )
    assert sorted(suggestions_pdf.index) == sorted(held_out_tags.index)
    for key, row in suggestions_pdf.iterrows():
        assert len(set(row.suggested_tags) & tag_counts.keys()) == 3
        assert row.hit == bool(held_out_tags[key] & set(row.suggested_tags))
    assert (
        suggestions_pdf.hit.mean()
        > np.mean([bool(post_tags & top_tags) for post_tags in held_out_tags]) + 0.1
    )


def test_tag_suggestions_use_post_text_and_fall_back_to_popular_tags(spark):
    rng = random.Random(13)
    tag_by_word = {
        "oven": "baking",
        "sail": "boats",
        "chord": "music",
        "comet": "space",
    }
    words = ["oven"] * 60 + ["sail"] * 50 + ["chord"] * 40 + ["comet"] * 30
    train_rows = [
        post(
            n,
            1,
            "2023-01-01",
            post_type=1,
            body=f"<p>the {word} {rng.randrange(50)}</p>",
            tag_list=f"<{tag_by_word[word]}>",
        )
        for n, word in enumerate(words)
    ]
    held_out_rows = [
        post(900, 1, CUTOFF, post_type=1, title="A Comet?", tag_list="|space|"),
        post(901, 1, CUTOFF, post_type=1, tag_list="<unseen>", site="new"),
        post(902, 1, CUTOFF, post_type=1, tag_list="<>"),
    ]

    def collect_suggestions(post_rows):
        result_df = suggest_tags(table(spark, "site_posts", post_rows), CUTOFF)
        return {
            row.post_id: (row.suggested_tags, row.hit) for row in result_df.collect()
        }

    assert collect_suggestions(train_rows + held_out_rows) == {
        900: (["space", "baking", "boats"], True),
        901: (["baking", "boats", "music"], False),
    }
    assert collect_suggestions(held_out_rows) == {900: ([], False), 901: ([], False)}
