"""Tests for the post metrics and their variants, covering the boundary conditions of each rule."""

import random
from dataclasses import replace
from datetime import date, timedelta
from itertools import product

import pytest

from tests.helpers import (
    METRIC_RULES,
    at,
    row_multiset,
    comment,
    post,
    collect_row_counts,
    table,
    user,
)
from threadmill.operators import cleaning, metrics, posts, quality, users
from threadmill.operators.views import register_views
from threadmill.rules import MetricRules


def brute_force_metrics(user_row, post_rows, rules):
    key = (user_row["site"], user_row["user_id"])
    user_posts = [
        p
        for p in post_rows
        if p["owner_id"] is not None and (p["site"], p["owner_id"]) == key
    ]
    commented_posts = [p for p in user_posts if (p["comment_count"] or 0) > 0]
    if rules.last_post == "date":
        last_commented_post_at = max(
            (p["created_at"] for p in commented_posts if p["created_at"]), default=None
        )
    else:
        last_commented_post_at = (
            max(commented_posts, key=lambda p: p["post_id"])["created_at"]
            if commented_posts
            else None
        )
    cutoff = at(
        "2024-05-22 00:00" if rules.window_start == "midnight" else "2024-05-22 12:00"
    )
    recent_count = sum(
        1 for p in user_posts if p["created_at"] and p["created_at"] > cutoff
    )
    fill_value = 0 if rules.missing == "zero" else None
    return (
        *key,
        len(user_posts) or fill_value,
        last_commented_post_at,
        recent_count or fill_value,
    )


@pytest.mark.parametrize(
    "window_start, last_post, missing",
    list(product(["midnight", "instant"], ["date", "file_order"], ["zero", "null"])),
)
def test_user_enrichment_matches_brute_force(spark, window_start, last_post, missing):
    rng = random.Random(3)
    timestamps = [
        "2020-01-01",
        "2024-05-22",
        "2024-05-22 00:00:00.000001",
        "2024-05-22 12:00",
        "2024-05-30",
        "2031-01-01",
    ]
    post_rows = [
        post(
            n,
            rng.choice([None, *range(-1, 30)]),
            rng.choice([None, *map(at, timestamps)]),
            rng.choice([None, 0, 2]),
        )
        | {"site": rng.choice("ab")}
        for n in range(150)
    ]
    post_rows += post_rows[:10]
    user_rows = [
        user(user_id, site=site)
        for site in "abc"
        for user_id in [None, None, 5, *range(-1, 25)]
    ]
    rules = replace(
        METRIC_RULES, window_start=window_start, last_post=last_post, missing=missing
    )

    enriched_df = metrics.enrich_users(
        table(spark, "site_users", user_rows),
        table(spark, "site_posts", post_rows),
        rules,
    )

    expected = row_multiset(
        *(brute_force_metrics(user_row, post_rows, rules) for user_row in user_rows)
    )
    assert (
        collect_row_counts(enriched_df, "site", "user_id", *metrics.METRIC_COLUMNS)
        == expected
    )


def test_metric_rules_are_validated_and_normalized_to_utc():
    assert MetricRules(at("2024-06-01T01:00+02:00"), days=1).cutoff == at("2024-05-30")
    for invalid_kwargs in ({"days": -1}, {"missing": "blank"}, {"last_post": "id"}):
        with pytest.raises(ValueError):
            MetricRules(**invalid_kwargs)


def test_historical_metrics_use_only_prior_posts_and_a_trailing_window(spark):
    users_df = table(spark, "site_users", [user(1), user(1), user(2), user(3)])
    post_rows = [
        post(1, 1, "2024-01-25", 1),
        post(2, 1, "2024-02-01", 1),
        post(3, 1),
        post(4, 2, "2020-01-01"),
    ]
    input_dfs = users_df, table(spark, "site_posts", post_rows)
    february = date(2024, 2, 1)
    march = date(2024, 3, 1)

    assert collect_row_counts(
        metrics.compute_historical_metrics(
            *input_dfs, [date(2019, 1, 1), february, march], 10
        ).drop("site")
    ) == row_multiset(
        (february, 1, 1, at("2024-01-25"), 1),
        (march, 1, 2, at("2024-02-01"), 0),
        (february, 2, 1, None, 0),
        (march, 2, 1, None, 0),
    )
    assert collect_row_counts(
        metrics.find_changed_metrics(*input_dfs, february, march, 10)
    ) == row_multiset(("a", 1, 1, 2, at("2024-01-25"), at("2024-02-01"), 1, 0))


def test_latest_commented_post_is_selected_by_date_then_id(spark):
    post_rows = [
        post(1, 1, "2024-01-02", 1),
        post(2, 1, "2024-01-02", 1),
        post(3, 1, None, 1),
        post(4, 1, "2025-01-01"),
    ]
    post_rows += [
        post(5, 2, None, 1),
        post(6, 2, None, 1),
        post(7, None, "2024-01-01", 1),
    ]
    latest_df = posts.get_latest_commented_posts(table(spark, "site_posts", post_rows))
    assert collect_row_counts(latest_df, "owner_id", "post_id") == row_multiset(
        (1, 2), (2, 6)
    )


def test_apply_cleaner_skips_nulls(spark):
    posts_df = table(spark, "site_posts", [post(1, 1, title="abc"), post(2, None)])
    assert collect_row_counts(
        cleaning.apply_cleaner(posts_df, "title", str.upper), "title"
    ) == row_multiset(("ABC",), (None,))


def test_readable_text():
    assert (
        cleaning.readable_text(" <p>a&amp;lt;\t\r\n&lt;b&gt; &nbsp;\xa0</p>\n")
        == "a&lt; <b> &nbsp;\xa0"
    )


def test_register_views_replaces_existing_views(spark):
    users_df = table(spark, "site_users", [user(1)])
    register_views(users_df, table(spark, "site_posts", []), METRIC_RULES)
    post_rows = [post(1, 1, "2024-05-30", body="<p>x</p>"), post(2, None)]
    register_views(users_df, table(spark, "site_posts", post_rows), METRIC_RULES)
    assert collect_row_counts(
        spark.sql("SELECT Number_of_posts_in_the_last_10_days FROM enriched_users")
    ) == row_multiset((1,))
    assert collect_row_counts(
        spark.sql(
            "SELECT body_text FROM cleaned_posts JOIN users ON owner_id = user_id"
        )
    ) == row_multiset(("x",))


def test_latest_user_record_ranks_nulls_lowest_and_strings_by_code_point(spark):
    user_rows = [
        user(1, reputation=9),
        user(1, last_access_at="2024-01-01"),
        user(None),
    ]
    user_rows += [user(2, display_name=name) for name in ("\uff5e", "😀", "😀", None)]
    latest_df = users.get_latest_user_records(table(spark, "site_users", user_rows))
    assert collect_row_counts(
        latest_df, "user_id", "reputation", "display_name", "n_copies"
    ) == row_multiset((1, None, None, 2), (2, None, "😀", 4))


def test_activity_profiles_exclude_self_comments_from_comments_received(spark):
    post_rows = [
        post(1, 1, "2024-01-01", post_type=1, accepted_answer_id=3),
        post(3, 2, None, post_type=2),
    ]
    post_rows += [post(2, None, post_type=1, accepted_answer_id=3), post_rows[1]]
    comment_rows = [
        comment(1, 1, 1, "2024-01-01 09:00"),
        comment(2, 1),
        comment(2, 1),
        comment(3, 99, 1, "2024-01-03"),
    ]
    profiles_df = users.build_activity_profiles(
        table(spark, "site_users", [user(1), user(2), user(3)]),
        table(spark, "site_posts", post_rows),
        table(spark, "site_comments", comment_rows),
    )
    assert collect_row_counts(profiles_df.drop("site")) == row_multiset(
        (1, 1, 0, 0, 2, 1, at("2024-01-01"), at("2024-01-03"), 2),
        (2, 0, 1, 1, 0, 0, None, None, 0),
        (3, 0, 0, 0, 0, 0, None, None, 0),
    )


def test_control_totals_return_one_row_of_zeros_for_empty_input(spark):
    assert collect_row_counts(
        quality.compute_control_totals(table(spark, "site_posts", []), METRIC_RULES)
    ) == row_multiset(("all", "*", 0, 0, 0, 0, 0))


def test_rolling_activity_matches_brute_force_with_skewed_owners(
    spark, like_large_data
):
    rng = random.Random(4)

    def generate_timestamp():
        return at("2024-03-01") + timedelta(
            days=rng.choice([10, rng.randrange(40)]), microseconds=rng.randrange(2)
        )

    post_rows = [
        post(
            n,
            rng.choice([1, 1, 1, rng.randrange(50)]),
            generate_timestamp(),
            rng.choice([None, 0, 1]),
        )
        for n in range(1600)
    ]
    ignored_rows = [
        post(-1, None, "2024-03-01", 1),
        post(-2, 1, None, 1),
        *post_rows[:20],
    ]

    def compute_expected_row(post_row):
        owner_posts = [p for p in post_rows if p["owner_id"] == post_row["owner_id"]]
        created_at = post_row["created_at"]
        return (
            post_row["post_id"],
            sum(
                (p["created_at"], p["post_id"]) <= (created_at, post_row["post_id"])
                for p in owner_posts
            ),
            sum(
                created_at - timedelta(days=7) < p["created_at"] <= created_at
                for p in owner_posts
            ),
            max(
                (
                    p["created_at"]
                    for p in owner_posts
                    if p["comment_count"] and p["created_at"] < created_at
                ),
                default=None,
            ),
        )

    result_df = posts.compute_rolling_activity(
        table(spark, "site_posts", post_rows + ignored_rows), days=7
    )
    assert collect_row_counts(
        result_df.drop("site", "owner_id", "created_at")
    ) == row_multiset(*map(compute_expected_row, post_rows))
