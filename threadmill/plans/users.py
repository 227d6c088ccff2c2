"""Plans that compute metrics per user or account."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from threadmill.operators import metrics, users
from threadmill.operators.views import register_views
from threadmill.plans.shared import (
    KNOWN_USERS_SQL,
    MISSING_AS_NULL_RULES,
    OWNER_METRICS_SQL,
    DEFAULT_RULES,
    ZERO_FILLED_METRICS_SQL,
    create_scratch_table,
)
from threadmill.rules import MetricRules
from threadmill.schemas import USER_KEY
from threadmill.sources.tables import read_table, read_tables


def _move_site_column_first(df: DataFrame) -> DataFrame:
    return df.select("site", *(name for name in df.columns if name != "site"))


def user_post_stats(
    spark: SparkSession, data_dir: str, *, rules: MetricRules = DEFAULT_RULES
) -> DataFrame:
    """Enrich each user with total posts, the date of the latest commented post, and posts in the last 120 days."""
    return _move_site_column_first(
        metrics.enrich_users(
            *read_tables(spark, data_dir, "site_users", "site_posts"), rules
        )
    )


USER_POST_STATS_SQL = f"""
WITH {OWNER_METRICS_SQL}
SELECT site, user_id, account_id, display_name, reputation, created_at, last_access_at, user_location, about_me,
       {ZERO_FILLED_METRICS_SQL}
FROM site_users LEFT JOIN owner_metrics USING (site, user_id)
"""


def user_post_stats_sql(
    spark: SparkSession, data_dir: str, *, rules: MetricRules = MISSING_AS_NULL_RULES
) -> DataFrame:
    """Register the analyst views and query ``enriched_users``, reporting zero counts as null by default."""
    register_views(*read_tables(spark, data_dir, "site_users", "site_posts"), rules)
    metric_names = ", ".join(metrics.get_metric_aliases(rules.days).values())
    return spark.sql(
        f"SELECT site, user_id, display_name, {metric_names} FROM enriched_users"
    )


ENRICHED_USERS_VIEW_SQL = f"""
WITH {OWNER_METRICS_SQL}
SELECT site, user_id, display_name, total AS Total_number_of_posts_created,
       last_commented_at AS Creation_date_of_the_last_post,
       nullif(recent, 0) AS Number_of_posts_in_the_last_120_days
FROM site_users LEFT JOIN owner_metrics USING (site, user_id)
"""


def user_post_windows(
    spark: SparkSession, data_dir: str, *, rules: MetricRules = DEFAULT_RULES
) -> DataFrame:
    """Count each user's posts in the last 30, 120 and 365 days."""
    tables = read_tables(spark, data_dir, "site_users", "site_posts")
    return metrics.count_posts_per_window(*tables, rules, [30, rules.days, 365])


USER_POST_WINDOWS_SQL = f"""
WITH {KNOWN_USERS_SQL}
SELECT u.site, u.user_id, window_days,
       count(*) FILTER (p.created_at > DATE '2024-06-01' - window_days) AS n_posts
FROM (SELECT *, unnest([30, 120, 365]) AS window_days FROM known_users) u
LEFT JOIN site_posts p ON p.site = u.site AND p.owner_id = u.user_id
GROUP BY ALL
"""


def user_stats_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users whose metrics changed between the May and June runs and need to be republished."""
    tables = read_tables(spark, data_dir, "site_users", "site_posts")
    return metrics.find_changed_metrics(
        *tables, date(2024, 5, 1), date(2024, 6, 1), DEFAULT_RULES.days
    )


USER_STATS_CHANGES_SQL = f"""
WITH {KNOWN_USERS_SQL}, seen AS (
    SELECT *, owner_id AS user_id, created_at < DATE '2024-05-01' AS in_old_run
    FROM site_posts WHERE created_at < DATE '2024-06-01'
)
SELECT site, user_id, count(*) FILTER (in_old_run) AS old_total, count(*) AS new_total,
       max(created_at) FILTER (in_old_run AND comment_count > 0) AS old_last_commented_at,
       max(created_at) FILTER (comment_count > 0) AS new_last_commented_at,
       count(*) FILTER (in_old_run AND created_at > DATE '2024-05-01' - 120) AS old_recent,
       count(*) FILTER (created_at > DATE '2024-06-01' - 120) AS new_recent
FROM seen JOIN known_users USING (site, user_id)
GROUP BY site, user_id
HAVING old_total <> new_total OR old_recent <> new_recent
    OR old_last_commented_at IS DISTINCT FROM new_last_commented_at
"""


def compare_metric_rules(
    spark: SparkSession, data_dir: str, *, rules: MetricRules = DEFAULT_RULES
) -> DataFrame:
    """Find owners whose metrics would change under a different ``window_start`` or ``last_post`` rule."""
    return metrics.find_rule_differences(
        read_table(spark, data_dir, "site_posts"), rules
    )


COMPARE_METRIC_RULES_SQL = """
SELECT site, owner_id, max(created_at) FILTER (comment_count > 0) AS last_by_date,
       last(created_at ORDER BY post_id) FILTER (comment_count > 0) AS last_by_order,
       count(*) FILTER (created_at > TIMESTAMP '2024-02-02') AS recent_by_day,
       count(*) FILTER (created_at > TIMESTAMP '2024-02-02 12:34:56') AS recent_by_instant
FROM site_posts WHERE owner_id IS NOT NULL
GROUP BY site, owner_id
HAVING last_by_date IS DISTINCT FROM last_by_order OR recent_by_day <> recent_by_instant
"""


def deduplicate_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate user records left by repeated appends, write the result to a table and return it."""
    deduplicated_table = create_scratch_table(spark)
    deduplicated_table.replace(
        _move_site_column_first(
            users.get_latest_user_records(read_table(spark, data_dir, "site_users"))
        )
    )
    return deduplicated_table.read()


DEDUPLICATE_USERS_SQL = """
SELECT site, * EXCLUDE (site), count(*) OVER (PARTITION BY site, user_id) AS n_copies
FROM site_users WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY site, user_id
    ORDER BY last_access_at DESC NULLS LAST, reputation DESC NULLS LAST, display_name DESC NULLS LAST,
             account_id DESC NULLS LAST, created_at DESC NULLS LAST, user_location DESC NULLS LAST,
             about_me DESC NULLS LAST) = 1
"""


def user_comment_stats(
    spark: SparkSession, data_dir: str, *, rules: MetricRules = DEFAULT_RULES
) -> DataFrame:
    """Enrich each user with total comments, the latest comment time, and comments in the last 120 days."""
    users_df = read_table(spark, data_dir, "site_users").select(
        *USER_KEY, "display_name"
    )
    return users.with_comment_metrics(
        users_df, read_table(spark, data_dir, "site_comments"), rules
    )


USER_COMMENT_STATS_SQL = """
WITH written AS (
    SELECT site, user_id, count(*) AS total, max(created_at) AS last_comment_at,
           count(*) FILTER (created_at > TIMESTAMP '2024-02-02') AS recent
    FROM site_comments GROUP BY ALL
)
SELECT site, user_id, display_name, coalesce(total, 0) AS total_comments, last_comment_at,
       coalesce(recent, 0) AS comments_last_n_days
FROM site_users LEFT JOIN written USING (site, user_id)
"""


def user_vote_stats(
    spark: SparkSession, data_dir: str, *, rules: MetricRules = DEFAULT_RULES
) -> DataFrame:
    """Count the upvotes and downvotes on each user's posts."""
    return users.count_votes_received(
        *read_tables(spark, data_dir, "site_users", "site_posts", "site_votes"), rules
    )


USER_VOTE_STATS_SQL = f"""
WITH {KNOWN_USERS_SQL}, received AS (
    SELECT DISTINCT site, p.owner_id AS user_id, vote_id, vote_type, v.created_at
    FROM site_votes v JOIN site_posts p USING (site, post_id) WHERE vote_type IN (2, 3)
)
SELECT site, user_id, count(*) FILTER (vote_type = 2) AS up_votes, count(*) FILTER (vote_type = 3) AS down_votes,
       max(created_at) AS last_vote_at, count(*) FILTER (created_at > TIMESTAMP '2024-02-02') AS votes_last_n_days
FROM known_users LEFT JOIN received USING (site, user_id)
GROUP BY ALL
"""


def user_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one wide row of activity metrics per user from users, posts and comments."""
    return users.build_activity_profiles(
        *read_tables(spark, data_dir, "site_users", "site_posts", "site_comments")
    )


USER_ACTIVITY_PROFILE_SQL = f"""
WITH {KNOWN_USERS_SQL},
posts AS (SELECT DISTINCT * FROM site_posts), comments AS (SELECT DISTINCT * FROM site_comments),
activity AS (
    SELECT site, owner_id AS user_id, created_at, post_type, false AS is_comment,
           EXISTS (FROM posts q WHERE q.site = p.site AND q.post_type = 1 AND q.accepted_answer_id = p.post_id)
               AS accepted,
           (SELECT count(*) FROM comments c
            WHERE c.site = p.site AND c.post_id = p.post_id AND c.user_id IS DISTINCT FROM p.owner_id) AS received
    FROM posts p
    UNION ALL SELECT site, user_id, created_at, NULL, true, false, 0 FROM comments
)
SELECT site, user_id, count(*) FILTER (post_type = 1) AS n_questions, count(*) FILTER (post_type = 2) AS n_answers,
       count(*) FILTER (post_type = 2 AND accepted) AS n_accepted, count(*) FILTER (is_comment) AS comments_written,
       coalesce(sum(received), 0)::BIGINT AS comments_received, min(created_at) AS first_active_at,
       max(created_at) AS last_active_at, count(DISTINCT created_at::DATE) AS active_days
FROM known_users LEFT JOIN activity USING (site, user_id)
GROUP BY ALL
"""


def last_post_with_linked_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest commented post, based on the comments table rather than ``comment_count``."""
    return users.get_latest_posts_with_linked_comments(
        *read_tables(spark, data_dir, "site_users", "site_posts", "site_comments")
    )


LAST_POST_WITH_LINKED_COMMENTS_SQL = f"""
WITH {KNOWN_USERS_SQL}, commented AS (
    SELECT site, owner_id, post_id, p.created_at, count(DISTINCT comment_id) AS n_comments
    FROM site_posts p JOIN site_comments USING (site, post_id) GROUP BY ALL
)
SELECT u.site, user_id, post_id, created_at, n_comments
FROM known_users u LEFT JOIN commented c ON c.site = u.site AND c.owner_id = u.user_id
QUALIFY row_number() OVER (PARTITION BY u.site, user_id ORDER BY created_at DESC NULLS LAST, post_id DESC) = 1
"""


def network_account_stats(
    spark: SparkSession, data_dir: str, *, rules: MetricRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate post metrics per network account across all sites."""
    return users.compute_account_metrics(
        *read_tables(spark, data_dir, "site_users", "site_posts"), rules
    )


NETWORK_ACCOUNT_STATS_SQL = f"""
WITH {OWNER_METRICS_SQL}, per_site AS (
    SELECT account_id, site, sum(total) AS total, max(last_commented_at) AS last, sum(recent) AS recent
    FROM (SELECT DISTINCT account_id, site, user_id FROM site_users) LEFT JOIN owner_metrics USING (site, user_id)
    WHERE account_id IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL
)
SELECT account_id, count(*) AS n_sites, coalesce(sum(total), 0)::BIGINT AS total_posts,
       max(last) AS last_commented_at, coalesce(sum(recent), 0)::BIGINT AS posts_last_n_days,
       first(site ORDER BY total DESC, site) FILTER (total > 0) AS main_site
FROM per_site GROUP BY ALL
"""


def top_recent_posters(
    spark: SparkSession, data_dir: str, *, rules: MetricRules = DEFAULT_RULES
) -> DataFrame:
    """Return each site's top ten users by post count in the last 120 days."""
    return users.get_top_recent_posters(
        *read_tables(spark, data_dir, "site_users", "site_posts"), rules, places=10
    )


TOP_RECENT_POSTERS_SQL = f"""
WITH {KNOWN_USERS_SQL}, {OWNER_METRICS_SQL}
SELECT site, (row_number() OVER (PARTITION BY site ORDER BY recent DESC, total DESC, user_id))::INT AS place,
       user_id, recent AS posts_last_n_days, total AS total_posts
FROM owner_metrics JOIN known_users USING (site, user_id) WHERE recent > 0
QUALIFY place <= 10
"""
