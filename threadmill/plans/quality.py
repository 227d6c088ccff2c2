"""Plans that run data quality checks on the typed tables and the change feed."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from threadmill.operators import changes, quality
from threadmill.plans.shared import DEFAULT_RULES
from threadmill.rules import MetricRules
from threadmill.sources.tables import read_table, read_tables

NEXT_MONTH_RULES = replace(DEFAULT_RULES, as_of=datetime(2024, 7, 1, 12, 34, 56))


def post_totals(
    spark: SparkSession, data_dir: str, *, rules: MetricRules = DEFAULT_RULES
) -> DataFrame:
    """Compute control totals: the number of posts passing each filter, per site and overall."""
    return quality.compute_control_totals(
        read_table(spark, data_dir, "site_posts"), rules
    )


POST_TOTALS_SQL = """
SELECT CASE WHEN grouping(p.site) = 1 THEN 'all' ELSE 'site' END AS scope, coalesce(p.site, '*') AS site,
       count(*) AS n_rows, count(DISTINCT (p.site, post_id)) AS n_posts, count(owner_id) AS n_owned,
       count(owner_id) FILTER (comment_count > 0) AS n_commented,
       count(owner_id) FILTER (created_at > TIMESTAMP '2024-02-02') AS n_recent
FROM site_posts p GROUP BY ROLLUP (p.site)
"""


def comment_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find posts whose ``comment_count`` does not match the comments table."""
    return quality.find_comment_count_mismatches(
        *read_tables(spark, data_dir, "site_posts", "site_comments")
    )


COMMENT_COUNT_CHECK_SQL = """
SELECT site, post_id, comment_count AS stated_count, count(DISTINCT comment_id) AS actual_count,
       (coalesce(comment_count, 0) > 0) <> (actual_count > 0) AS flips_commented
FROM site_posts LEFT JOIN site_comments USING (site, post_id)
GROUP BY site, post_id, comment_count
HAVING coalesce(comment_count, 0) <> actual_count
"""


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows that reference a missing user or post, per site and foreign key."""
    tables = read_tables(
        spark, data_dir, "site_users", "site_posts", "site_comments", "site_votes"
    )
    return quality.count_orphan_references(*tables)


ORPHAN_REFERENCES_SQL = """
WITH to_users AS (
    SELECT site, 'post_owner' AS link_name, post_id AS row_id, owner_id AS id FROM site_posts
    UNION SELECT site, 'comment_user', comment_id, user_id FROM site_comments
), to_posts AS (
    SELECT site, 'answer_parent' AS link_name, post_id AS row_id, parent_id AS id
    FROM site_posts WHERE post_type = 2
    UNION SELECT site, 'comment_post', comment_id, post_id FROM site_comments
    UNION SELECT site, 'vote_post', vote_id, post_id FROM site_votes
), checked AS (
    SELECT *, EXISTS (FROM site_users t WHERE t.site = l.site AND t.user_id = l.id) AS found FROM to_users l
    UNION ALL SELECT *, EXISTS (FROM site_posts t WHERE t.site = l.site AND t.post_id = l.id) FROM to_posts l
)
SELECT site, link_name, count(*) AS n_rows, count(*) - count(id) AS n_null,
       count(id) FILTER (NOT found) AS n_orphans, count(DISTINCT id) FILTER (NOT found) AS n_missing_ids
FROM checked GROUP BY ALL
"""


def site_freshness(
    spark: SparkSession, data_dir: str, *, rules: MetricRules = NEXT_MONTH_RULES
) -> DataFrame:
    """Report each site's data freshness and 30- and 120-day active poster counts, as of a month after the dump."""
    return quality.compute_site_freshness(
        read_table(spark, data_dir, "site_posts"), rules, sorted({30, rules.days})
    )


SITE_FRESHNESS_SQL = """
WITH counted AS (FROM site_posts WHERE owner_id IS NOT NULL AND created_at <= TIMESTAMP '2024-07-01 12:34:56')
SELECT site, max(created_at) AS last_post_at,
       (DATE '2024-07-01' - max(created_at)::DATE)::INT AS days_since_last_post,
       count(DISTINCT owner_id) FILTER (created_at > DATE '2024-07-01' - 30) AS posters_30_days,
       count(DISTINCT owner_id) FILTER (created_at > DATE '2024-07-01' - 120) AS posters_120_days
FROM (SELECT DISTINCT site FROM site_posts) LEFT JOIN counted USING (site)
GROUP BY site
"""


def markup_residue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure, per site, how much tag stripping removes from post bodies and what markup remains."""
    return quality.measure_residual_markup(read_table(spark, data_dir, "site_posts"))


MARKUP_RESIDUE_SQL = r"""
SELECT site, count(*) AS n_bodies, sum(length(body))::BIGINT AS chars_before,
       sum(length(stripped))::BIGINT AS chars_after,
       count(*) FILTER (regexp_full_match(stripped, '[ \t\r\n]*')) AS n_blank,
       count(*) FILTER (regexp_matches(stripped, '[<>]')) AS n_with_brackets,
       count(*) FILTER (regexp_matches(stripped, '&#?[A-Za-z0-9]+;')) AS n_with_entities
FROM (SELECT *, regexp_replace(body, '<.*?>', '', 'g') AS stripped FROM site_posts WHERE body IS NOT NULL)
GROUP BY ALL
"""


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize late, duplicate and out-of-order post changes per site and day."""
    return changes.compute_feed_lateness(read_table(spark, data_dir, "post_feed"))


FEED_LATENESS_SQL = """
SELECT site, received_at::DATE AS received_day, count(*) AS n_deliveries, count(DISTINCT change_id) AS n_changes,
       count(DISTINCT change_id) FILTER (received_at > changed_at + INTERVAL 24 HOUR) AS n_late,
       max(epoch_us(received_at) - epoch_us(changed_at)) / 1e6 AS max_delay_seconds,
       count(DISTINCT change_id) FILTER (overtaken) AS n_overtaken
FROM (
    SELECT *, EXISTS (FROM post_feed o WHERE o.site = c.site AND o.post_id = c.post_id
                      AND o.changed_at > c.changed_at AND o.received_at < c.received_at) AS overtaken
    FROM post_feed c
) GROUP BY ALL
"""
