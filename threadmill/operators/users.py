"""User enrichment from the other dump tables, and user roll-ups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    min_by,
    row_number,
    struct,
    when,
    zeroifnull,
)

from threadmill.operators.cleaning import drop_posts_without_owner
from threadmill.operators.keys import latest, get_distinct_user_keys
from threadmill.operators.metrics import (
    build_rollup_aggregates,
    enrich_users,
    is_recent,
    alias_owner_as_user,
    owner_metrics,
)
from threadmill.operators.posts import count_comments_per_post
from threadmill.operators.skew import salted_join
from threadmill.rules import MetricRules
from threadmill.schemas import ANSWER, DOWN_VOTE, POST_KEY, QUESTION, UP_VOTE, USER_KEY

# When deduplicating users, the row that sorts highest by these columns is treated as the latest.
FRESHNESS_ORDER = [
    "last_access_at",
    "reputation",
    "display_name",
    "account_id",
    "created_at",
    "user_location",
    "about_me",
]


def get_latest_user_records(users: DataFrame) -> DataFrame:
    """Return the latest record for each user, with ``n_copies``, the user's row count before deduplication."""
    return latest(
        users.dropna(subset=["user_id"]),
        USER_KEY,
        FRESHNESS_ORDER,
        count("*").alias("n_copies"),
    )


def with_comment_metrics(
    users: DataFrame, comments: DataFrame, rules: MetricRules
) -> DataFrame:
    """Add total and recent counts of comments written, and the latest comment time, to every row of ``users``."""
    comment_metrics = (
        comments.dropna(subset=["user_id"])
        .groupBy(*USER_KEY)
        .agg(
            count("*").alias("total_comments"),
            F.max("created_at").alias("last_comment_at"),
            count_if(is_recent(rules)).alias("comments_last_n_days"),
        )
    )
    return salted_join(users, comment_metrics, USER_KEY, "left").fillna(
        0, ["total_comments", "comments_last_n_days"]
    )


def count_votes_received(
    users: DataFrame, posts: DataFrame, votes: DataFrame, rules: MetricRules
) -> DataFrame:
    """Count the up and down votes on each user's posts. Votes are aggregated per post before the join."""
    vote_type = col("vote_type")
    votes_per_post = (
        votes.filter(vote_type.isin(UP_VOTE, DOWN_VOTE))
        .select(*POST_KEY, "vote_id", "vote_type", "created_at")
        .distinct()
        .groupBy(*POST_KEY)
        .agg(
            count_if(vote_type == UP_VOTE).alias("up"),
            count_if(vote_type == DOWN_VOTE).alias("down"),
            F.max("created_at").alias("last"),
            count_if(is_recent(rules)).alias("recent"),
        )
    )
    votes_per_owner = (
        drop_posts_without_owner(posts)
        .select(*POST_KEY, "owner_id")
        .dropDuplicates(POST_KEY)
        .join(votes_per_post, POST_KEY)
        .groupBy(*alias_owner_as_user())
        .agg(
            F.sum("up").alias("up_votes"),
            F.sum("down").alias("down_votes"),
            F.max("last").alias("last_vote_at"),
            F.sum("recent").alias("votes_last_n_days"),
        )
    )
    count_columns = ["up_votes", "down_votes", "votes_last_n_days"]
    return (
        get_distinct_user_keys(users)
        .join(votes_per_owner, USER_KEY, "left")
        .fillna(0, count_columns)
    )


def build_activity_profiles(
    users: DataFrame, posts: DataFrame, comments: DataFrame
) -> DataFrame:
    """Build one wide row per user with question, answer and comment counts and activity dates.

    Comments received are a post's total comments minus the owner's own. Both counts are aggregated before
    joining, so every join is one-to-one, even for a post with millions of comments.
    """
    post_type = col("post_type")
    comments = comments.select(
        *POST_KEY, "comment_id", "user_id", "created_at"
    ).distinct()
    author_comment_counts = comments.groupBy(*POST_KEY, "user_id").agg(
        count("*").alias("own")
    )
    post_comment_counts = author_comment_counts.groupBy(*POST_KEY).agg(
        F.sum("own").alias("all")
    )
    accepted_answers = (
        posts.filter(post_type == QUESTION)
        .select(
            "site",
            col("accepted_answer_id").alias("post_id"),
            lit(True).alias("accepted"),
        )
        .dropDuplicates(POST_KEY)
    )
    post_activity = (
        drop_posts_without_owner(posts)
        .select(*alias_owner_as_user(), "post_id", "post_type", "created_at")
        .dropDuplicates(POST_KEY)
        .join(accepted_answers, POST_KEY, "left")
        .join(post_comment_counts, POST_KEY, "left")
        .join(author_comment_counts, [*POST_KEY, "user_id"], "left")
        .select(
            *USER_KEY,
            "created_at",
            (post_type == QUESTION).cast("int").alias("n_questions"),
            (post_type == ANSWER).cast("int").alias("n_answers"),
            ((post_type == ANSWER) & col("accepted")).cast("int").alias("n_accepted"),
            (col("all") - zeroifnull("own")).alias("comments_received"),
        )
    )
    comment_activity = comments.select(
        *USER_KEY, "created_at", lit(1).alias("comments_written")
    )
    count_columns = [
        "n_questions",
        "n_answers",
        "n_accepted",
        "comments_written",
        "comments_received",
    ]
    profiles = (
        post_activity.unionByName(comment_activity, allowMissingColumns=True)
        .groupBy(*USER_KEY)
        .agg(
            *(F.sum(name).alias(name) for name in count_columns),
            F.min("created_at").alias("first_active_at"),
            F.max("created_at").alias("last_active_at"),
            count_distinct(col("created_at").cast("date")).alias("active_days"),
        )
    )
    return (
        get_distinct_user_keys(users)
        .join(profiles, USER_KEY, "left")
        .fillna(0, [*count_columns, "active_days"])
    )


def get_latest_posts_with_linked_comments(
    users: DataFrame, posts: DataFrame, comments: DataFrame
) -> DataFrame:
    """Return each user's latest post with a matching row in the comments table, ignoring ``comment_count``."""
    commented_posts = (
        drop_posts_without_owner(posts)
        .select(*alias_owner_as_user(), "post_id", "created_at")
        .dropDuplicates(POST_KEY)
        .join(count_comments_per_post(comments), POST_KEY)
    )
    return get_distinct_user_keys(users).join(
        latest(commented_posts, USER_KEY, ["created_at", "post_id"]), USER_KEY, "left"
    )


def compute_account_metrics(
    users: DataFrame, posts: DataFrame, rules: MetricRules
) -> DataFrame:
    """Roll up each account's metrics across all sites, with ``main_site``, the site where it has the most posts."""
    account_users = users.select("account_id", *USER_KEY).dropna().distinct()
    total_posts = col("total_posts")
    main_site = min_by("site", when(total_posts > 0, struct(-total_posts, "site")))
    return (
        enrich_users(account_users, posts, rules)
        .groupBy("account_id", "site")
        .agg(*build_rollup_aggregates())
        .groupBy("account_id")
        .agg(
            count("*").alias("n_sites"),
            *build_rollup_aggregates(),
            main_site.alias("main_site"),
        )
    )


def get_top_recent_posters(
    users: DataFrame, posts: DataFrame, rules: MetricRules, places: int = 10
) -> DataFrame:
    """Return each site's top users by recent post count, breaking ties by most total posts, then lowest id.

    Spark pushes the limit on ``place`` below the shuffle, so each map task sends only its top rows per site.
    """
    rank_window = Window.partitionBy("site").orderBy(
        desc("posts_last_n_days"), desc("total_posts"), "user_id"
    )
    return (
        owner_metrics(posts, rules)
        .filter(col("posts_last_n_days") > 0)
        .join(get_distinct_user_keys(users), USER_KEY)
        .select(
            "site",
            row_number().over(rank_window).alias("place"),
            "user_id",
            "posts_last_n_days",
            "total_posts",
        )
        .filter(col("place") <= places)
    )
