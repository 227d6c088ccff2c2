"""Reports aggregated by site, month and topic tag."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    months_between,
    when,
)

from threadmill.functions.markup import parse_tag_list
from threadmill.functions.times import MICROS_PER_SECOND, micros_between, month_start
from threadmill.operators.metrics import (
    build_rollup_aggregates,
    alias_owner_as_user,
    compute_post_metrics,
)
from threadmill.operators.ordered import compute_exact_median
from threadmill.operators.skew import salted_join
from threadmill.rules import MetricRules
from threadmill.schemas import ANSWER, POST_KEY, QUESTION, USER_KEY
from threadmill.storage import checkpoint

_SITE_MONTH_KEY = ["site", "month_start"]


def _get_signup_times(users: DataFrame) -> DataFrame:
    """Return each user's earliest known sign-up time."""
    signups = users.select(*USER_KEY, "created_at").dropna()
    return signups.groupBy(*USER_KEY).agg(F.min("created_at").alias("created_at"))


def compute_tag_metrics(posts: DataFrame, rules: MetricRules) -> DataFrame:
    """Compute the three post metrics and the distinct owner count per site and topic tag."""
    post_tags = posts.withColumn("tag_name", explode(parse_tag_list(col("tag_list"))))
    return (
        compute_post_metrics(post_tags, ["site", "tag_name", "owner_id"], rules)
        .groupBy("site", "tag_name")
        .agg(*build_rollup_aggregates(), count("*").alias("n_owners"))
    )


def compute_monthly_activity(
    users: DataFrame, posts: DataFrame, comments: DataFrame
) -> DataFrame:
    """Count posts, comments, active users and sign-ups per site and calendar month."""
    month = month_start(col("created_at")).alias("month_start")
    event_type = col("kind")
    events = (
        posts.select(
            *alias_owner_as_user(),
            month,
            lit("post").alias("kind"),
            col("post_id").alias("id")
        )
        .union(comments.select(*USER_KEY, month, lit("comment"), "comment_id"))
        .dropna(subset=["month_start"])
        .distinct()
        .drop("id")
        .union(_get_signup_times(users).select(*USER_KEY, month, lit("sign-up")))
    )
    return events.groupBy(*_SITE_MONTH_KEY).agg(
        count_if(event_type == "post").alias("n_posts"),
        count_if(event_type == "comment").alias("n_comments"),
        count_distinct(when(event_type != "sign-up", col("user_id"))).alias(
            "n_active_users"
        ),
        count_if(event_type == "sign-up").alias("n_new_users"),
    )


def compute_cohort_retention(users: DataFrame, posts: DataFrame) -> DataFrame:
    """Per site and sign-up cohort, count the users who posted in the sign-up month and in each later month."""
    month = month_start(col("created_at"))
    cohort_key = ["site", "cohort_month"]
    user_cohorts = _get_signup_times(users).select(
        *USER_KEY, month.alias("cohort_month")
    )
    cohort_sizes = user_cohorts.groupBy(*cohort_key).agg(
        count("*").alias("cohort_size")
    )
    return (
        posts.select(*alias_owner_as_user(), month.alias("active_month"))
        .distinct()
        .join(user_cohorts, USER_KEY)
        .filter(col("active_month") >= col("cohort_month"))
        .groupBy(
            *cohort_key,
            months_between("active_month", "cohort_month")
            .cast("int")
            .alias("months_since")
        )
        .agg(count("*").alias("n_active"))
        .join(cohort_sizes, cohort_key)
        .withColumn("active_share", col("n_active") / col("cohort_size"))
    )


def compute_time_to_first_response(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Compute ``wait_micros``, the time from each question to its first comment or answer, or null if none.

    Questions without a timestamp and responses that predate their question are excluded.
    """
    post_type = col("post_type")
    questions = (
        posts.filter(post_type == QUESTION)
        .select(*POST_KEY, col("created_at").alias("asked_at"))
        .dropna()
        .dropDuplicates(POST_KEY)
    )
    answers = posts.filter(post_type == ANSWER).select(
        "site", "parent_id", "created_at"
    )
    responses = comments.select(*POST_KEY, "created_at").union(answers).dropna()
    matched_responses = salted_join(
        responses, questions, POST_KEY, spread_by=["created_at"]
    )
    return (
        matched_responses.filter(col("created_at") >= col("asked_at"))
        .unionByName(questions, allowMissingColumns=True)
        .groupBy(*POST_KEY, "asked_at")
        .agg(micros_between(col("asked_at"), F.min("created_at")).alias("wait_micros"))
    )


def summarize_response_times(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Per site and month, count questions asked and responded to, and compute the exact median response time."""
    response_times = checkpoint(
        compute_time_to_first_response(posts, comments).select(
            "site", month_start(col("asked_at")).alias("month_start"), "wait_micros"
        )
    )
    return (
        response_times.groupBy(*_SITE_MONTH_KEY)
        .agg(count("*").alias("n_questions"), count("wait_micros").alias("n_responded"))
        .join(
            compute_exact_median(response_times, _SITE_MONTH_KEY, "wait_micros"),
            _SITE_MONTH_KEY,
            "left",
        )
        .withColumn("median_wait_seconds", col("median") / MICROS_PER_SECOND)
        .drop("median")
    )
