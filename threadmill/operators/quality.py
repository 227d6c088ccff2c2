"""Data quality checks on the typed tables, quantifying what the jobs would drop, miss or miscalculate."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    date_diff,
    inline,
    least,
    length,
    lit,
    ltrim,
    stack,
    struct,
    when,
    zeroifnull,
)

from threadmill.functions.markup import strip_tags
from threadmill.functions.times import time_literal
from threadmill.operators.metrics import has_comments, is_recent
from threadmill.operators.posts import count_comments_per_post
from threadmill.rules import MetricRules
from threadmill.schemas import ANSWER, OWNER_KEY, POST_KEY


def compute_control_totals(posts: DataFrame, rules: MetricRules) -> DataFrame:
    """Count the posts that pass each enrichment filter, per site and in a grand total row."""
    has_owner = col("owner_id").isNotNull()
    counts = {
        "n_rows": F.count("*"),
        "n_posts": count_distinct("post_id"),
        "n_owned": count_if(has_owner),
        "n_commented": count_if(has_owner & has_comments()),
        "n_recent": count_if(has_owner & is_recent(rules)),
    }
    site_counts = posts.groupBy("site").agg(
        *(count.alias(name) for name, count in counts.items())
    )
    scopes = stack(lit(2), lit("site"), "site", lit("all"), lit("*")).alias(
        "scope", "site"
    )
    default_totals = posts.sparkSession.range(0, 1, 1, 1).select(
        lit("all"), lit("*"), *(lit(0) for _ in counts)
    )
    scoped_counts = site_counts.select(scopes, *counts).union(default_totals)
    return scoped_counts.groupBy("scope", "site").agg(
        *(F.sum(name).alias(name) for name in counts)
    )


def find_comment_count_mismatches(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Find ``comment_count`` mismatches with the comments table; ``flips_commented`` flags possible metric errors."""
    stated_count = zeroifnull("comment_count")
    actual_count = zeroifnull("n_comments")
    return (
        posts.select(*POST_KEY, "comment_count")
        .dropDuplicates(POST_KEY)
        .join(count_comments_per_post(comments), POST_KEY, "left")
        .filter(stated_count != actual_count)
        .select(
            *POST_KEY,
            col("comment_count").alias("stated_count"),
            actual_count.alias("actual_count"),
            ((stated_count > 0) != (actual_count > 0)).alias("flips_commented"),
        )
    )


def count_orphan_references(
    users: DataFrame, posts: DataFrame, comments: DataFrame, votes: DataFrame
) -> DataFrame:
    """Count null and orphaned foreign keys, which an inner join would drop, per site and relationship.

    All five relationships share one join. References are pre-aggregated by id, so a hot key is a single row.
    """

    def build_ref(name: str, target: str, column: str) -> Column:
        return struct(
            lit(name).alias("link_name"),
            lit(target).alias("target"),
            col(column).alias("id"),
        )

    def explode_refs(df: DataFrame, id_column: str, *refs: Column) -> DataFrame:
        deduplicated = df.dropDuplicates(["site", id_column])
        return deduplicated.select("site", inline(array(*refs))).dropna(
            subset=["link_name"]
        )

    parent_ref = when(
        col("post_type") == ANSWER, build_ref("answer_parent", "post", "parent_id")
    )
    post_refs = explode_refs(
        posts, "post_id", build_ref("post_owner", "user", "owner_id"), parent_ref
    )
    comment_refs = explode_refs(
        comments,
        "comment_id",
        build_ref("comment_user", "user", "user_id"),
        build_ref("comment_post", "post", "post_id"),
    )
    vote_refs = explode_refs(
        votes, "vote_id", build_ref("vote_post", "post", "post_id")
    )
    target_keys = (
        users.select("site", lit("user").alias("target"), col("user_id").alias("id"))
        .union(posts.select("site", lit("post"), "post_id"))
        .distinct()
        .withColumn("found", lit(True))
    )
    is_null = col("id").isNull()
    count = col("count")
    is_orphan = ~is_null & col("found").isNull()
    return (
        post_refs.union(comment_refs)
        .union(vote_refs)
        .groupBy("site", "link_name", "target", "id")
        .count()
        .join(target_keys, ["site", "target", "id"], "left")
        .groupBy("site", "link_name")
        .agg(
            F.sum(count).alias("n_rows"),
            F.sum(when(is_null, count).otherwise(0)).alias("n_null"),
            F.sum(when(is_orphan, count).otherwise(0)).alias("n_orphans"),
            count_if(is_orphan).alias("n_missing_ids"),
        )
    )


def reconcile(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Count the missing and surplus rows in ``actual`` relative to ``expected``, per site.

    Rows are compared as multisets on all columns of ``expected``: an extra duplicate counts as surplus, and a
    row with a mismatched value counts as both missing and surplus.
    """
    expected_count = col("due")
    actual_count = col("found")
    return (
        expected.withColumn("is_expected", lit(True))
        .union(actual.select(*expected.columns, lit(False)))
        .groupBy(*expected.columns)
        .agg(
            count_if("is_expected").alias("due"),
            count_if(~col("is_expected")).alias("found"),
        )
        .groupBy("site")
        .agg(
            F.sum(expected_count).alias("n_expected"),
            F.sum(actual_count).alias("n_delivered"),
            F.sum(expected_count - least(expected_count, actual_count)).alias(
                "n_missing"
            ),
            F.sum(actual_count - least(expected_count, actual_count)).alias(
                "n_surplus"
            ),
        )
    )


def compute_site_freshness(
    posts: DataFrame, rules: MetricRules, window_days: Sequence[int] = (30, 120)
) -> DataFrame:
    """Compute the age of each site's latest post and the number of active owners per window length."""
    as_of = time_literal(rules.as_of)
    is_eligible = col("owner_id").isNotNull() & (col("created_at") <= as_of)
    last_post_at = F.max("created_at")
    poster_counts = [
        count_if(is_recent(replace(rules, days=n))).alias(f"posters_{n}_days")
        for n in window_days
    ]
    return (
        posts.groupBy(*OWNER_KEY)
        .agg(F.max(when(is_eligible, col("created_at"))).alias("created_at"))
        .groupBy("site")
        .agg(
            last_post_at.alias("last_post_at"),
            date_diff(as_of.cast("date"), last_post_at.cast("date")).alias(
                "days_since_last_post"
            ),
            *poster_counts,
        )
    )


def measure_residual_markup(posts: DataFrame) -> DataFrame:
    """Measure post body length before and after stripping tags, and any remaining markup, per site."""
    text = col("text")
    return (
        posts.dropna(subset=["body"])
        .select(
            "site",
            length("body").alias("length"),
            strip_tags(col("body")).alias("text"),
        )
        .groupBy("site")
        .agg(
            F.count("*").alias("n_bodies"),
            F.sum("length").alias("chars_before"),
            F.sum(length(text)).alias("chars_after"),
            count_if(ltrim(text, lit(" \t\r\n")) == "").alias("n_blank"),
            count_if(text.contains("<") | text.contains(">")).alias("n_with_brackets"),
            count_if(text.contains("&") & text.rlike("&#?[A-Za-z0-9]+;")).alias(
                "n_with_entities"
            ),
        )
    )
