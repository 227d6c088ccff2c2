"""Post-level transformations."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    inline,
    lit,
    make_dt_interval,
    struct,
    when,
)

from threadmill.operators.cleaning import drop_posts_without_owner
from threadmill.operators.keys import latest
from threadmill.operators.metrics import has_comments, is_recent
from threadmill.operators.ordered import (
    running_max,
    running_sum,
    with_running_aggregates,
)
from threadmill.operators.skew import HotKeys, many_to_many_join
from threadmill.rules import MetricRules
from threadmill.schemas import OWNER_KEY, POST_KEY, USER_KEY

# Event types, in processing order for events with the same owner and timestamp.
_COUNT_CHANGES, _POST_IS_REPORTED, _POST_BECOMES_PREVIOUS = range(3)


def _null_as_false(condition: Column) -> Column:
    return coalesce(condition, lit(False))


def get_user_posts(posts: DataFrame, site: str, user_id: int) -> DataFrame:
    """Return one user's posts with a ``has_comments`` flag. Both predicates are pushed down to the scan."""
    user_posts = posts.filter((col("site") == site) & (col("owner_id") == user_id))
    return user_posts.withColumn("has_comments", _null_as_false(has_comments()))


def with_authors(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Join posts to their owners, renaming ``owner_id`` to ``user_id``. Non-key column names must not collide."""
    owned_posts = drop_posts_without_owner(posts).withColumnRenamed(
        "owner_id", "user_id"
    )
    return many_to_many_join(owned_posts, users, USER_KEY, spread_by=["post_id"])


def with_recency_flags(posts: DataFrame, rules: MetricRules) -> DataFrame:
    """Flag whether each post is recent under the ``midnight`` and ``instant`` settings of ``window_start``."""
    return posts.withColumns(
        {
            "recent_by_day": _null_as_false(
                is_recent(replace(rules, window_start="midnight"))
            ),
            "recent_by_instant": _null_as_false(
                is_recent(replace(rules, window_start="instant"))
            ),
        }
    )


def get_latest_commented_posts(posts: DataFrame) -> DataFrame:
    """Return the full row of each owner's latest post with comments, breaking ties by highest post id."""
    return latest(
        drop_posts_without_owner(posts).filter(has_comments()),
        OWNER_KEY,
        ["created_at", "post_id"],
    )


def count_comments_per_post(comments: DataFrame) -> DataFrame:
    """Count distinct comments as ``n_comments`` for each post that has any."""
    linked_comments = comments.dropna(subset=["post_id"])
    return linked_comments.groupBy(*POST_KEY).agg(
        count_distinct("comment_id").alias("n_comments")
    )


def compute_rolling_activity(posts: DataFrame, days: int) -> DataFrame:
    """Compute the owner's activity as of each post's creation time, skipping posts without a timestamp.

    Returns the post's sequence number per owner, the owner's post count over the trailing ``days`` days, and the
    creation time of the previous commented post. Each post increments a running count at creation and decrements
    it ``days`` later, so one ordered pass replaces re-evaluating a sliding window frame for every row.
    """
    valid_posts = posts.select(
        *POST_KEY,
        "owner_id",
        "created_at",
        _null_as_false(has_comments()).alias("commented")
    ).dropna()
    created_at = col("created_at")
    step = col("step")

    def build_event(event_time: Column, event_type: int, delta: int = 0) -> Column:
        return struct(
            event_time.alias("moment"),
            lit(event_type).alias("step"),
            lit(delta).alias("change"),
        )

    events = array(
        build_event(created_at, _COUNT_CHANGES, +1),
        build_event(created_at, _POST_IS_REPORTED),
        build_event(created_at, _POST_BECOMES_PREVIOUS),
        build_event(created_at + make_dt_interval(lit(days)), _COUNT_CHANGES, -1),
    )
    timeline = (
        valid_posts.distinct()
        .select(*POST_KEY, "owner_id", "commented", inline(events))
        .filter(col("commented") | (step != _POST_BECOMES_PREVIOUS))
        .drop("commented")
    )
    aggregates = {
        "post_no": running_sum((step == _POST_IS_REPORTED).cast("int")),
        "posts_last_n_days": running_sum(col("change")),
        "previous_commented_at": running_max(
            when(step == _POST_BECOMES_PREVIOUS, col("moment"))
        ),
    }
    return (
        with_running_aggregates(
            timeline,
            HotKeys.of(valid_posts, OWNER_KEY),
            ["moment", "step", "post_id"],
            aggregates,
        )
        .filter(step == _POST_IS_REPORTED)
        .select(*POST_KEY, "owner_id", col("moment").alias("created_at"), *aggregates)
    )
