"""Plans for reports aggregated by site, month and topic tag."""

from pyspark.sql import DataFrame, SparkSession

from threadmill.operators import reports
from threadmill.plans.shared import DEFAULT_RULES
from threadmill.rules import MetricRules
from threadmill.sources.tables import read_table, read_tables


def tag_post_stats(
    spark: SparkSession, data_dir: str, *, rules: MetricRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the three post metrics per topic tag."""
    return reports.compute_tag_metrics(read_table(spark, data_dir, "site_posts"), rules)


TAG_POST_STATS_SQL = """
SELECT site, tag_name, count(*) AS total_posts, max(created_at) FILTER (comment_count > 0) AS last_commented_at,
       count(*) FILTER (created_at > TIMESTAMP '2024-02-02') AS posts_last_n_days,
       count(DISTINCT owner_id) AS n_owners
FROM (SELECT *, unnest(list_distinct(regexp_split_to_array(tag_list, '[<>|]'))) AS tag_name FROM site_posts)
WHERE owner_id IS NOT NULL AND tag_name <> ''
GROUP BY ALL
"""


def monthly_site_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts, comments, active users and sign-ups per site and month."""
    return reports.compute_monthly_activity(
        *read_tables(spark, data_dir, "site_users", "site_posts", "site_comments")
    )


MONTHLY_SITE_ACTIVITY_SQL = """
SELECT site, date_trunc('month', created_at)::DATE AS month_start, count(DISTINCT post_id) AS n_posts,
       count(DISTINCT comment_id) AS n_comments, count(DISTINCT author) AS n_active_users,
       count(new_user) AS n_new_users
FROM (
    SELECT site, created_at, post_id, owner_id AS author FROM site_posts
    UNION ALL BY NAME SELECT site, created_at, comment_id, user_id AS author FROM site_comments
    UNION ALL BY NAME SELECT site, min(created_at) AS created_at, user_id AS new_user
                      FROM site_users WHERE user_id IS NOT NULL GROUP BY ALL
) WHERE created_at IS NOT NULL
GROUP BY ALL
"""


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention per site and monthly sign-up cohort: the share of users posting in each month since sign-up."""
    return reports.compute_cohort_retention(
        *read_tables(spark, data_dir, "site_users", "site_posts")
    )


SIGNUP_COHORT_RETENTION_SQL = """
WITH members AS (
    SELECT site, user_id AS owner_id, date_trunc('month', min(created_at))::DATE AS cohort_month
    FROM site_users WHERE user_id IS NOT NULL AND created_at IS NOT NULL GROUP BY site, user_id
), cohorts AS (SELECT *, count(*) OVER (PARTITION BY site, cohort_month) AS cohort_size FROM members)
SELECT site, cohort_month, date_diff('month', cohort_month, created_at::DATE)::INT AS months_since,
       count(DISTINCT owner_id) AS n_active, cohort_size, n_active / cohort_size AS active_share
FROM cohorts JOIN site_posts USING (site, owner_id) WHERE created_at >= cohort_month
GROUP BY site, cohort_month, months_since, cohort_size
"""


def question_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of questions with a comment or answer and median time to first response, per site and month."""
    return reports.summarize_response_times(
        *read_tables(spark, data_dir, "site_posts", "site_comments")
    )


QUESTION_RESPONSE_TIMES_SQL = """
WITH responses AS (
    SELECT site, post_id, created_at FROM site_comments
    UNION ALL SELECT site, parent_id, created_at FROM site_posts WHERE post_type = 2
), waits AS (
    SELECT q.site, q.post_id, q.created_at, min(epoch_us(r.created_at) - epoch_us(q.created_at)) AS wait
    FROM site_posts q
    LEFT JOIN responses r ON r.site = q.site AND r.post_id = q.post_id AND r.created_at >= q.created_at
    WHERE q.post_type = 1 AND q.created_at IS NOT NULL GROUP BY ALL
)
SELECT site, date_trunc('month', created_at)::DATE AS month_start, count(*) AS n_questions,
       count(wait) AS n_responded, median(wait) / 1e6 AS median_wait_seconds
FROM waits GROUP BY ALL
"""
