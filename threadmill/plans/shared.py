"""Parameters, scratch storage helpers and SQL fragments shared across plans."""

import os
import uuid
from dataclasses import replace
from datetime import datetime

from pyspark.sql import SparkSession

from threadmill.functions.urls import build_exact_match_pattern
from threadmill.jobs.staging import stage_lines
from threadmill.rules import MetricRules
from threadmill.schemas import DumpLayout
from threadmill.session import is_local_mode
from threadmill.sinks.catalog import CatalogTable
from threadmill.sinks.database import PASSWORD_VARIABLE, Database
from threadmill.sinks.tables import VersionedTable
from threadmill.sources.site_folders import SiteFolders
from threadmill.sources.tables import read_table
from threadmill.storage import new_scratch_path

DEFAULT_RULES = MetricRules(as_of=datetime(2024, 6, 1, 12, 34, 56), days=120)
MISSING_AS_NULL_RULES = replace(DEFAULT_RULES, missing="null")


def create_scratch_table(spark: SparkSession) -> VersionedTable:
    return VersionedTable(spark, new_scratch_path(spark))


def create_scratch_catalog_table(spark: SparkSession, table_name: str) -> CatalogTable:
    return CatalogTable(
        spark,
        f"threadmill_{uuid.uuid4().hex}",
        table_name,
        database_location=new_scratch_path(spark),
    )


def allocate_scratch_sql_table(
    spark: SparkSession, prefix: str
) -> tuple[Database, str]:
    """Return a scratch database and an unused table name.

    On a cluster, ``spark.threadmill.scratch.url`` must point to a database the executors can reach. If it is unset,
    local mode falls back to Spark's bundled Derby engine, whose in-memory database is visible only to this process.
    """
    table_name = f"{prefix}_{uuid.uuid4().hex[:12]}"
    if url := spark.conf.get("spark.threadmill.scratch.url", None):
        user = spark.conf.get("spark.threadmill.scratch.user", None)
        return Database(spark, url, user, os.environ.get(PASSWORD_VARIABLE)), table_name
    if not is_local_mode(spark):
        raise ValueError(
            "set spark.threadmill.scratch.url to a database that every executor can reach"
        )
    # Prevent Derby from writing a log file to the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return (
        Database(spark, "jdbc:derby:memory:threadmill;create=true", max_connections=4),
        table_name,
    )


def create_staged_folders(
    spark: SparkSession, data_dir: str, *layouts: DumpLayout, source: str = "dump_lines"
) -> SiteFolders:
    """Create a staging area and stage each site's files for the given layouts."""
    folders = SiteFolders.under(spark, new_scratch_path(spark))
    stage_lines(
        read_table(spark, data_dir, source),
        folders,
        build_exact_match_pattern(layout.file_name for layout in layouts),
    )
    return folders


KNOWN_USERS_SQL = "known_users AS (SELECT DISTINCT site, user_id FROM site_users WHERE user_id IS NOT NULL)"

OWNER_METRICS_SQL = """owner_metrics AS (
    SELECT site, owner_id AS user_id, count(*) AS total,
           max(created_at) FILTER (comment_count > 0) AS last_commented_at,
           count(*) FILTER (created_at > TIMESTAMP '2024-02-02') AS recent
    FROM site_posts WHERE owner_id IS NOT NULL GROUP BY ALL
)"""

ZERO_FILLED_METRICS_SQL = "coalesce(total, 0) AS total_posts, last_commented_at, coalesce(recent, 0) AS posts_last_n_days"
NULL_FILLED_METRICS_SQL = (
    "total AS total_posts, last_commented_at, nullif(recent, 0) AS posts_last_n_days"
)

# Handles the record format used in site dumps: double quotes, the five named XML entities and escaped whitespace.
RECORDS_SQL = r"""attribute_lists AS (
    SELECT site, file_name, line_no,
           regexp_extract_all(line_text, '\s([\w.-]+)="([^"]*)"', 1) AS names,
           [v.replace('&lt;', '<').replace('&gt;', '>').replace('&quot;', '"').replace('&apos;', '''')
             .replace('&#x9;', chr(9)).replace('&#xA;', chr(10)).replace('&#xD;', chr(13)).replace('&amp;', '&')
            FOR v IN regexp_extract_all(line_text, '\s([\w.-]+)="([^"]*)"', 2)] AS texts
    FROM dump_lines
    WHERE regexp_full_match(
        line_text, '\s*<row(\s+[\w.-]+="([^"<&]|&(lt|gt|amp|quot|apos|#x[9AD]);)*")*\s*/>\s*')
), records AS (
    SELECT *, map(names, texts) AS text_of,
           map(names, [CASE WHEN regexp_full_match(v, '-?[0-9]+(\.0)?')
                            THEN try_cast(split_part(v, '.', 1) AS BIGINT) END FOR v IN texts]) AS integer_of,
           map(names, [CASE WHEN regexp_full_match(v, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
                            THEN try_cast(v AS TIMESTAMP) END FOR v IN texts]) AS time_of
    FROM attribute_lists
)"""

MERGED_POSTS_SQL = """post_winners AS (
    SELECT * FROM post_feed
    QUALIFY row_number() OVER (PARTITION BY site, post_id ORDER BY changed_at DESC, change_id DESC) = 1
), merged_posts AS (
    SELECT * FROM post_winners WHERE op <> 'delete'
    UNION ALL BY NAME
    SELECT DISTINCT * FROM site_posts ANTI JOIN post_winners USING (site, post_id)
)"""

VALIDATED_MESSAGES_SQL = r"""message_fields AS (
    SELECT *, CASE WHEN json_valid(msg_value) THEN msg_value END AS doc,
           [CASE WHEN json_type(doc, f) IN ('BIGINT', 'UBIGINT') THEN try_cast(doc ->> f AS BIGINT) END
            FOR f IN ['$.user_id', '$.total_posts', '$.posts_last_n_days']] AS numbers,
           [CASE WHEN regexp_full_match(doc ->> f, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
                 THEN try_cast(doc ->> f AS TIMESTAMP) END FOR f IN ['$.as_of', '$.last_commented_at']] AS times
    FROM topic_messages
), judged_messages AS (
    SELECT msg_partition, msg_offset, msg_key,
           CASE WHEN json_type(doc, '$.site') = 'VARCHAR' THEN doc ->> '$.site' END AS site,
           numbers[1] AS user_id, numbers[2] AS total_posts, numbers[3] AS posts_last_n_days,
           times[1] AS as_of, times[2] AS last_commented_at,
           CASE WHEN msg_key IS NULL THEN 'no_key'
                WHEN site IS NULL OR user_id IS NULL OR as_of IS NULL
                  OR (total_posts IS NULL AND (doc ->> '$.total_posts') IS NOT NULL)
                  OR (posts_last_n_days IS NULL AND (doc ->> '$.posts_last_n_days') IS NOT NULL)
                  OR (last_commented_at IS NULL AND (doc ->> '$.last_commented_at') IS NOT NULL) THEN 'bad_value'
                WHEN msg_key <> site || ':' || user_id THEN 'key_mismatch'
                WHEN total_posts < 0 OR posts_last_n_days < 0 THEN 'negative_count'
                WHEN last_commented_at > as_of THEN 'future_date' END AS reason
    FROM message_fields
)"""
