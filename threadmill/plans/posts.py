"""Plans that return post-level results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from threadmill.operators import cleaning, posts
from threadmill.plans.shared import DEFAULT_RULES, create_scratch_table
from threadmill.rules import MetricRules
from threadmill.schemas import OWNER_KEY, POST_KEY, USER_KEY
from threadmill.sources.tables import read_table, read_tables


def clean_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned posts to a table and return its main columns."""
    cleaned_table = create_scratch_table(spark)
    cleaned_table.replace(
        cleaning.clean_posts(read_table(spark, data_dir, "site_posts"))
    )
    return cleaned_table.read().select(
        *POST_KEY, "owner_id", "created_at", "comment_count", "body_text"
    )


CLEAN_POSTS_SQL = """
SELECT site, post_id, owner_id, created_at, comment_count, regexp_replace(body, '<.*?>', '', 'g') AS body_text
FROM site_posts WHERE owner_id IS NOT NULL
"""


def clean_bodies_with_own_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each post body to readable plain text using a custom Python cleaner."""
    bodies_df = read_table(spark, data_dir, "site_posts").select(*POST_KEY, "body")
    return cleaning.apply_cleaner(
        bodies_df, "body", cleaning.readable_text, output="body_text"
    ).drop("body")


CLEAN_BODIES_WITH_OWN_RULE_SQL = r"""
SELECT site, post_id,
       trim(regexp_replace(body, '<.*?>', '', 'g')
            .replace('&lt;', '<').replace('&gt;', '>').replace('&quot;', '"').replace('&#39;', '''')
            .replace('&amp;', '&').regexp_replace('[ \t\r\n]+', ' ', 'g'), ' ') AS body_text
FROM site_posts
"""


def posts_of_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all posts by the user with the highest reputation."""
    users_df, posts_df = read_tables(spark, data_dir, "site_users", "site_posts")
    top_user = (
        users_df.select(*USER_KEY, "reputation")
        .dropna()
        .orderBy(desc("reputation"), *USER_KEY)
        .first()
    )
    site, user_id = (top_user.site, top_user.user_id) if top_user else (None, None)
    user_posts_df = posts.get_user_posts(posts_df, site, user_id)
    return user_posts_df.select(
        *OWNER_KEY, "post_id", "created_at", "title", "has_comments"
    )


POSTS_OF_USER_SQL = """
SELECT site, owner_id, post_id, created_at, title, coalesce(comment_count > 0, false) AS has_comments
FROM site_posts JOIN (
    SELECT site, user_id AS owner_id FROM site_users WHERE user_id IS NOT NULL AND reputation IS NOT NULL
    ORDER BY reputation DESC, site, user_id LIMIT 1
) USING (site, owner_id)
"""


def posts_with_authors(
    spark: SparkSession, data_dir: str, *, rules: MetricRules = DEFAULT_RULES
) -> DataFrame:
    """Join posts to their authors and add recency flags by calendar day and by exact timestamp."""
    users_df, posts_df = read_tables(spark, data_dir, "site_users", "site_posts")
    joined_df = posts.with_authors(
        posts_df, users_df.select(*USER_KEY, "display_name", "reputation")
    )
    return posts.with_recency_flags(
        joined_df.select(
            *POST_KEY, "user_id", "display_name", "reputation", "created_at"
        ),
        rules,
    )


POSTS_WITH_AUTHORS_SQL = """
SELECT p.site, post_id, user_id, display_name, reputation, p.created_at,
       coalesce(p.created_at > TIMESTAMP '2024-02-02', false) AS recent_by_day,
       coalesce(p.created_at > TIMESTAMP '2024-02-02 12:34:56', false) AS recent_by_instant
FROM site_posts p JOIN site_users u ON u.site = p.site AND u.user_id = p.owner_id
"""


def last_commented_post(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each owner's latest post that has comments."""
    columns = [*OWNER_KEY, "post_id", "created_at", "comment_count", "title", "body"]
    return posts.get_latest_commented_posts(
        read_table(spark, data_dir, "site_posts").select(*columns)
    )


LAST_COMMENTED_POST_SQL = """
SELECT site, owner_id, post_id, created_at, comment_count, title, body
FROM site_posts WHERE owner_id IS NOT NULL AND comment_count > 0
QUALIFY row_number() OVER (PARTITION BY site, owner_id ORDER BY created_at DESC NULLS LAST, post_id DESC) = 1
"""


def rolling_post_count(
    spark: SparkSession, data_dir: str, *, rules: MetricRules = DEFAULT_RULES
) -> DataFrame:
    """For each post, compute its owner's running total, trailing 120-day count and previous commented post time."""
    return posts.compute_rolling_activity(
        read_table(spark, data_dir, "site_posts"), rules.days
    )


ROLLING_POST_COUNT_SQL = """
SELECT site, post_id, owner_id, created_at,
       row_number() OVER (PARTITION BY site, owner_id ORDER BY created_at, post_id) AS post_no,
       count(*) OVER (PARTITION BY site, owner_id ORDER BY epoch_us(created_at)
                      RANGE 120 * 86400000000 - 1 PRECEDING) AS posts_last_n_days,
       max(created_at) FILTER (comment_count > 0) OVER (
           PARTITION BY site, owner_id ORDER BY epoch_us(created_at)
           RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_commented_at
FROM (SELECT DISTINCT * FROM site_posts WHERE owner_id IS NOT NULL AND created_at IS NOT NULL)
"""
