"""The three per-user post metrics and their variants.

    total_posts          number of posts the user owns
    last_commented_at    creation time of the user's last post that has comments
    posts_last_n_days    number of posts in the lookback window

Posts are always aggregated by owner before the join to users. This shuffles only one row per task and owner,
avoids skew from high-volume owners, and prevents duplicate user rows from inflating counts.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    get,
    inline,
    lit,
    max_by,
    nullifzero,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from threadmill.functions.times import date_literal, time_literal
from threadmill.operators.cleaning import drop_posts_without_owner
from threadmill.operators.keys import get_distinct_user_keys
from threadmill.operators.skew import salted_join
from threadmill.rules import MetricRules
from threadmill.schemas import FILE_POSITION, OWNER_KEY, USER_KEY

METRIC_COLUMNS = ["total_posts", "last_commented_at", "posts_last_n_days"]
COUNT_COLUMNS = ["total_posts", "posts_last_n_days"]


def has_comments() -> Column:
    return col("comment_count") > 0


def is_recent(rules: MetricRules) -> Column:
    return col("created_at") > time_literal(rules.cutoff)


def last_commented_by_date() -> Column:
    return F.max(when(has_comments(), col("created_at")))


def last_commented_by_file_order(posts: DataFrame) -> Column:
    order_column = FILE_POSITION if FILE_POSITION in posts.columns else "post_id"
    return max_by("created_at", when(has_comments(), col(order_column)))


def compute_post_metrics(
    posts: DataFrame, keys: Sequence[str | Column], rules: MetricRules
) -> DataFrame:
    """Compute the three metrics grouped by ``keys``, excluding posts without an owner."""
    last_commented = (
        last_commented_by_date()
        if rules.last_post == "date"
        else last_commented_by_file_order(posts)
    )
    return (
        drop_posts_without_owner(posts)
        .groupBy(*keys)
        .agg(
            count("*").alias("total_posts"),
            last_commented.alias("last_commented_at"),
            count_if(is_recent(rules)).alias("posts_last_n_days"),
        )
    )


def build_rollup_aggregates() -> list[Column]:
    """Return aggregate expressions that roll the metrics up to a coarser grain."""
    return [
        (F.sum if name in COUNT_COLUMNS else F.max)(name).alias(name)
        for name in METRIC_COLUMNS
    ]


def alias_owner_as_user() -> list[Column]:
    """Return the post owner key columns, aliased to match the users table's key."""
    return [col("site"), col("owner_id").alias("user_id")]


def owner_metrics(posts: DataFrame, rules: MetricRules) -> DataFrame:
    """Compute the three metrics per site and user_id, including owners missing from the users table."""
    return compute_post_metrics(posts, alias_owner_as_user(), rules)


def compute_owner_totals(posts: DataFrame) -> DataFrame:
    """Compute the two metrics independent of the run date, per site and owner_id. Supports streaming input."""
    return (
        drop_posts_without_owner(posts)
        .groupBy(*OWNER_KEY)
        .agg(
            count("*").alias("total_posts"),
            last_commented_by_date().alias("last_commented_at"),
        )
    )


def apply_missing_count_rule(enriched: DataFrame, rules: MetricRules) -> DataFrame:
    """Normalize zero and null counts to either 0 or null, according to ``rules.missing``."""
    normalize = zeroifnull if rules.missing == "zero" else nullifzero
    return enriched.withColumns({name: normalize(name) for name in COUNT_COLUMNS})


def enrich_users(users: DataFrame, posts: DataFrame, rules: MetricRules) -> DataFrame:
    """Add the three metrics to ``users``, preserving all columns and rows, including duplicates and null ids."""
    return apply_missing_count_rule(
        salted_join(users, owner_metrics(posts, rules), USER_KEY, "left"), rules
    )


def compute_user_metrics(
    users: DataFrame, posts: DataFrame, rules: MetricRules
) -> DataFrame:
    """Compute the three metrics with one row per site and non-null user id."""
    return apply_missing_count_rule(
        get_distinct_user_keys(users).join(
            owner_metrics(posts, rules), USER_KEY, "left"
        ),
        rules,
    )


def get_metric_aliases(days: int) -> dict[str, str]:
    """Map metric names to the column names exposed in the SQL tables."""
    return {
        "total_posts": "Total_number_of_posts_created",
        "last_commented_at": "Creation_date_of_the_last_post",
        "posts_last_n_days": f"Number_of_posts_in_the_last_{days}_days",
    }


def count_posts_per_window(
    users: DataFrame, posts: DataFrame, rules: MetricRules, window_days: Sequence[int]
) -> DataFrame:
    """Count each user's recent posts for several window lengths in a single pass over the posts."""
    window_lengths = sorted(set(window_days))
    counts = array(
        *(count_if(is_recent(replace(rules, days=days))) for days in window_lengths)
    )
    owner_counts = (
        drop_posts_without_owner(posts)
        .filter(is_recent(replace(rules, days=window_lengths[-1])))
        .groupBy(*alias_owner_as_user())
        .agg(counts.alias("counts"))
    )
    return (
        get_distinct_user_keys(users)
        .join(owner_counts, USER_KEY, "left")
        .select("*", posexplode(lit(window_lengths)).alias("place", "window_days"))
        .select(
            *USER_KEY,
            "window_days",
            zeroifnull(get("counts", "place")).alias("n_posts"),
        )
    )


def _compute_user_snapshots(
    users: DataFrame, posts: DataFrame, run_dates: Sequence[date], days: int
) -> DataFrame:
    """Build a ``runs`` array per user with posts: one metrics snapshot per run date, using only earlier posts."""

    def build_snapshot(run_date: date) -> Column:
        rules = MetricRules(days=days).on(run_date)
        is_before_run = col("created_at") < time_literal(rules.as_of)
        return struct(
            date_literal(run_date).alias("run_date"),
            count_if(is_before_run).alias("total_posts"),
            F.max(when(is_before_run & has_comments(), col("created_at"))).alias(
                "last_commented_at"
            ),
            count_if(is_before_run & is_recent(rules)).alias("posts_last_n_days"),
        )

    snapshots = array(*map(build_snapshot, run_dates)).alias("runs")
    return (
        drop_posts_without_owner(posts)
        .groupBy(*alias_owner_as_user())
        .agg(snapshots)
        .join(get_distinct_user_keys(users), USER_KEY)
    )


def compute_historical_metrics(
    users: DataFrame, posts: DataFrame, run_dates: Sequence[date], days: int
) -> DataFrame:
    """Compute the metrics as of the start of each run date, for users who had posted by then."""
    snapshots = _compute_user_snapshots(
        users, posts, sorted(set(run_dates)), days
    ).select(*USER_KEY, inline("runs"))
    return snapshots.filter(col("total_posts") > 0).select(
        "run_date", *USER_KEY, *METRIC_COLUMNS
    )


def find_changed_metrics(
    users: DataFrame, posts: DataFrame, old_run: date, new_run: date, days: int
) -> DataFrame:
    """Return users whose metrics differ between two run dates, with the old and new values."""
    old_snapshot = col("runs")[0]
    new_snapshot = col("runs")[1]
    suffixes = dict(zip(METRIC_COLUMNS, ["total", "last_commented_at", "recent"]))
    comparison_columns = [
        snapshot[metric].alias(f"{prefix}_{suffix}")
        for metric, suffix in suffixes.items()
        for prefix, snapshot in (("old", old_snapshot), ("new", new_snapshot))
    ]
    return (
        _compute_user_snapshots(users, posts, [old_run, new_run], days)
        .filter(
            old_snapshot.dropFields("run_date") != new_snapshot.dropFields("run_date")
        )
        .select(*USER_KEY, *comparison_columns)
    )


def find_rule_differences(posts: DataFrame, rules: MetricRules) -> DataFrame:
    """Return owners whose metrics depend on the ``window_start`` or ``last_post`` setting."""
    metric_variants = (
        drop_posts_without_owner(posts)
        .groupBy(*OWNER_KEY)
        .agg(
            last_commented_by_date().alias("last_by_date"),
            last_commented_by_file_order(posts).alias("last_by_order"),
            count_if(is_recent(replace(rules, window_start="midnight"))).alias(
                "recent_by_day"
            ),
            count_if(is_recent(replace(rules, window_start="instant"))).alias(
                "recent_by_instant"
            ),
        )
    )
    return metric_variants.filter(
        "last_by_date IS DISTINCT FROM last_by_order OR recent_by_day <> recent_by_instant"
    )
