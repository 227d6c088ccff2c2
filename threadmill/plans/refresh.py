"""Plans that seed a table and then refresh it incrementally from the change feeds."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from threadmill.functions.times import time_literal
from threadmill.jobs.refresh import CdcTable, ProfileHistory, UserStats
from threadmill.plans.shared import KNOWN_USERS_SQL, MERGED_POSTS_SQL, DEFAULT_RULES
from threadmill.schemas import POST_KEY
from threadmill.sources.tables import read_table, read_tables
from threadmill.storage import new_scratch_path


def merge_post_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the posts table, merge in the feed's inserts, updates and deletes, and return the main columns."""
    posts_table = CdcTable(spark, new_scratch_path(spark), POST_KEY)
    posts_table.seed(read_table(spark, data_dir, "site_posts"))
    posts_table.merge(read_table(spark, data_dir, "post_feed"))
    columns = [
        "owner_id",
        "created_at",
        "score",
        "comment_count",
        "title",
        "body",
        "last_change_id",
    ]
    return posts_table.read().select(*POST_KEY, *columns)


MERGE_POST_CHANGES_SQL = f"""
WITH {MERGED_POSTS_SQL}
SELECT site, post_id, owner_id, created_at, score, comment_count, title, body, change_id AS last_change_id
FROM merged_posts
"""


def refresh_user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed user metrics from the dump, then refresh them as of 1 September using only the user and post feeds."""
    stats = UserStats(spark, new_scratch_path(spark))
    stats.seed(*read_tables(spark, data_dir, "site_users", "site_posts"), DEFAULT_RULES)
    stats.refresh(
        *read_tables(spark, data_dir, "user_feed", "post_feed"),
        DEFAULT_RULES.on(date(2024, 9, 1)),
    )
    return stats.metrics.read()


REFRESH_USER_STATS_SQL = f"""
WITH {KNOWN_USERS_SQL}, {MERGED_POSTS_SQL}, user_winners AS (
    SELECT site, user_id, last(op ORDER BY changed_at, change_id) AS op FROM user_feed GROUP BY ALL
), remaining AS (
    SELECT site, user_id FROM known_users FULL JOIN user_winners USING (site, user_id)
    WHERE op IS DISTINCT FROM 'delete'
)
SELECT u.site, u.user_id, count(post_id) AS total_posts,
       max(created_at) FILTER (comment_count > 0) AS last_commented_at,
       count(*) FILTER (created_at > TIMESTAMP '2024-05-04') AS posts_last_n_days
FROM remaining u LEFT JOIN merged_posts p ON p.site = u.site AND p.owner_id = u.user_id
GROUP BY ALL
"""


def user_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 profile history from changes received before August, then apply the later arrivals."""
    feed_df = read_table(spark, data_dir, "user_feed")
    history = ProfileHistory(spark, new_scratch_path(spark))
    received_before_august = col("received_at") < time_literal(datetime(2024, 8, 1))
    history.refresh(feed_df.filter(received_before_august))
    history.refresh(feed_df.filter(~received_before_august))
    return history.periods.read()


USER_PROFILE_HISTORY_SQL = """
WITH counted AS (
    SELECT *, CASE WHEN op = 'delete' THEN 'deleted'
                   ELSE json_array(display_name, reputation, user_location)::VARCHAR END AS state
    FROM user_feed QUALIFY row_number() OVER (PARTITION BY site, user_id, changed_at ORDER BY change_id DESC) = 1
), starts AS (
    FROM counted QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY site, user_id ORDER BY changed_at)
), periods AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY site, user_id ORDER BY changed_at) AS valid_to FROM starts
)
SELECT site, user_id, changed_at AS valid_from, valid_to, valid_to IS NULL AS is_current,
       display_name, reputation, user_location
FROM periods WHERE op <> 'delete'
"""
