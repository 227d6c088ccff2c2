"""Compare sketch estimates with exact counts on inputs large enough to force approximation."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import expr, lit

from tests.helpers import at, post, table
from threadmill.operators import sketches


@pytest.fixture(scope="module")
def written():
    rng = random.Random(12)
    dense_posts = [
        post(
            n,
            rng.randrange(2**40, 2**40 + 30_000),
            at("2023-12-01") + timedelta(rng.random() * 70),
        )
        for n in range(60_000)
    ]
    sparse_posts = [
        post(1, 1, at(day), site="b")
        for day in ("1969-12-30", "2024-01-01", "2024-01-01", "2031-01-01")
    ]
    return [
        *dense_posts,
        *sparse_posts,
        post(2, None, at("2022-01-01"), site="b"),
        post(3, 1, None, site="c"),
    ]


def assert_estimates_close(estimates_df, expected_owners):
    estimates = {
        (site, period): estimate for site, period, estimate in estimates_df.collect()
    }
    assert estimates == pytest.approx(
        {key: len(owners) for key, owners in expected_owners.items()}, rel=0.05
    )


def get_owner_post_dates(post_rows):
    valid_posts = (p for p in post_rows if p["owner_id"] and p["created_at"])
    return [
        (p.get("site", "a"), p["owner_id"], p["created_at"].date()) for p in valid_posts
    ]


def test_posters_per_period_estimates_are_within_tolerance(spark, written):
    expected_owners = defaultdict(set)
    for site, owner_id, day in get_owner_post_dates(written):
        for period in (f"{day:%Y-%m}", f"{day:%Y}", "all"):
            expected_owners[site, period].add(owner_id)
    monthly_sketches_df = sketches.build_monthly_poster_sketches(
        table(spark, "site_posts", written)
    )
    assert_estimates_close(
        sketches.estimate_posters_per_period(monthly_sketches_df), expected_owners
    )


@pytest.mark.parametrize("days", [1, 14])
def test_rolling_poster_estimates_are_within_tolerance(spark, written, days):
    expected_owners = defaultdict(set)
    last_day = date(2024, 2, 12)
    for site, owner_id, day in get_owner_post_dates(written):
        for window_end in (day + timedelta(offset) for offset in range(days)):
            if window_end <= last_day:
                expected_owners[site, window_end].add(owner_id)
    assert_estimates_close(
        sketches.estimate_rolling_posters(
            table(spark, "site_posts", written), last_day, days
        ),
        expected_owners,
    )


def test_quantile_estimates_are_observed_values_within_rank_error(spark, written):
    post_counts = list(
        Counter(p["owner_id"] for p in written if "site" not in p).values()
    )
    result = (
        sketches.estimate_post_count_quantiles(table(spark, "site_posts", written))
        .filter("site = 'a'")
        .first()
    )
    assert result.n_owners == len(post_counts)
    for quantile, estimate in (
        (0.5, result.p50),
        (0.9, result.p90),
        (0.99, result.p99),
    ):
        lower_rank = sum(count < estimate for count in post_counts)
        upper_rank = sum(count <= estimate for count in post_counts)
        assert lower_rank < upper_rank
        assert (
            lower_rank / len(post_counts) - 0.001
            <= quantile
            <= upper_rank / len(post_counts) + 0.001
        )


def test_finds_frequent_posters_when_cardinality_exceeds_sketch_capacity(spark):
    owner_id_col = expr(
        """CASE WHEN id % 4 = 0 THEN -1 WHEN id % 500 = 1 THEN -2 WHEN id % 1100 = 2 THEN -3 ELSE id END"""
    )
    posts_df = spark.range(0, 1_000_000, 1, 5).select(
        lit("a:b").alias("site"), owner_id_col.alias("owner_id")
    )
    null_owner_df = spark.range(50_000).select(lit("a:b"), lit(None))
    estimated_counts = {
        (site, owner_id): n
        for site, owner_id, n in sketches.find_frequent_posters(
            posts_df.union(null_owner_df)
        ).collect()
    }
    assert estimated_counts == pytest.approx(
        {("a:b", -1): 250_000, ("a:b", -2): 2_000}, abs=100
    )
    assert sketches.find_frequent_posters(posts_df.limit(0)).isEmpty()
