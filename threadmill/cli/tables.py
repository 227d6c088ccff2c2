"""Commands that operate on a folder of typed tables."""

import inspect
from argparse import ArgumentParser, Namespace
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from threadmill.cli import options
from threadmill.functions.times import time_literal
from threadmill.jobs import delivery
from threadmill.jobs.refresh import CdcTable, ProfileHistory, UserStats
from threadmill.operators.posts import get_user_posts
from threadmill.operators.views import register_views
from threadmill.plans import get_all_plans
from threadmill.rules import MetricRules
from threadmill.schemas import POST_KEY
from threadmill.sinks.tables import KeyedTable, VersionedTable
from threadmill.sources.tables import read_table, read_tables


def plan(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined plan. Reporting plans also accept overrides for the as-of time and window length."""
    plan_func = get_all_plans()[args.name]
    plan_kwargs = {}
    if overrides := options.get_rule_overrides(args):
        rules_param = inspect.signature(plan_func).parameters.get("rules")
        if rules_param is None:
            raise SystemExit(f"{args.name} takes neither --as-of nor --days")
        plan_kwargs["rules"] = replace(rules_param.default, **overrides)
    options.write_or_show_report(plan_func(spark, args.tables, **plan_kwargs), args)


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a Spark SQL query against the users, cleaned_posts and enriched_users views."""
    register_views(
        *read_tables(spark, args.tables, "site_users", "site_posts"),
        options.rules_from_args(args),
    )
    options.write_or_show_report(spark.sql(args.query), args)


def posts_of(spark: SparkSession, args: Namespace) -> None:
    """Look up all posts by the given user."""
    options.write_or_show_report(
        get_user_posts(
            read_table(spark, args.tables, "site_posts"), args.site, args.user_id
        ),
        args,
    )


def snapshot(spark: SparkSession, args: Namespace) -> None:
    """Write a snapshot of all user metrics for the as-of date, overwriting any existing snapshot for that date."""
    users_df, posts_df = read_tables(spark, args.tables, "site_users", "site_posts")
    delivery.write_snapshot(
        users_df, posts_df, args.output, options.rules_from_args(args)
    )


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill point-in-time snapshots for the given past run dates."""
    users_df, posts_df = read_tables(spark, args.tables, "site_users", "site_posts")
    delivery.backfill_snapshots(
        users_df, posts_df, args.output, args.run_dates, args.days
    )


def upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert metrics for all users, or only recently seen users, into a keyed SQL table."""
    users_df, posts_df = read_tables(spark, args.tables, "site_users", "site_posts")
    if args.seen_since:
        users_df = users_df.filter(
            col("last_access_at") >= time_literal(args.seen_since)
        )
    delivery.upsert_run(
        users_df,
        posts_df,
        options.database_from_args(spark, args),
        args.table,
        options.rules_from_args(args),
    )


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Refresh stored user metrics from the user and post change feeds. Only the first run reads the dump."""
    stats = UserStats(spark, args.output)
    rules = options.rules_from_args(args)
    if not stats.metrics.exists():
        stats.seed(*read_tables(spark, args.tables, "site_users", "site_posts"), rules)
    stats.refresh(*read_tables(spark, args.tables, "user_feed", "post_feed"), rules)


def merge_posts(spark: SparkSession, args: Namespace) -> None:
    """Merge the post change feed into a stored posts table. Only the first run reads the dump."""
    posts_table = CdcTable(spark, args.output, POST_KEY)
    if not posts_table.stored.exists():
        posts_table.seed(read_table(spark, args.tables, "site_posts"))
    posts_table.merge(read_table(spark, args.tables, "post_feed"))


def profile_history(spark: SparkSession, args: Namespace) -> None:
    """Apply the user change feed to the stored profile history."""
    ProfileHistory(spark, args.output).refresh(
        read_table(spark, args.tables, "user_feed")
    )


def expose(spark: SparkSession, args: Namespace) -> None:
    """Register a catalog view over the current rows of a Parquet table written by another command."""
    table = (
        KeyedTable(spark, args.path, args.keys)
        if args.keys
        else VersionedTable(spark, args.path)
    )
    options.catalog_table_from_args(spark, args).point_at(table)


def _add_stored_table_args(command: ArgumentParser) -> None:
    command.add_argument(
        "path", help="the table's folder, which holds commits/ and data/"
    )
    command.add_argument(
        "--keys",
        nargs="+",
        metavar="COLUMN",
        help="the key of a table that takes upserts",
    )


def _add_plan_name_args(command: ArgumentParser) -> None:
    command.add_argument(
        "name",
        choices=sorted(get_all_plans()),
        metavar="NAME",
        help="one of: %(choices)s",
    )


def _add_query_args(command: ArgumentParser) -> None:
    command.add_argument("query")


def _add_user_args(command: ArgumentParser) -> None:
    command.add_argument("site")
    command.add_argument("user_id", type=int)


def _add_run_date_args(command: ArgumentParser) -> None:
    command.add_argument("run_dates", nargs="+", type=date.fromisoformat, metavar="DAY")
    command.add_argument(
        "--days", type=int, default=MetricRules.days, help="length of the recent window"
    )


def _add_seen_since_args(command: ArgumentParser) -> None:
    command.add_argument(
        "--seen-since",
        type=datetime.fromisoformat,
        help="only users with an access from then on",
    )


COMMANDS = {
    "plan": (plan, _add_plan_name_args, options.tables, options.window, options.report),
    "sql": (sql, _add_query_args, options.tables, options.rules, options.report),
    "posts-of": (posts_of, _add_user_args, options.tables, options.report),
    "snapshot": (snapshot, options.tables, options.output, options.rules),
    "backfill": (backfill, _add_run_date_args, options.tables, options.output),
    "upsert": (
        upsert,
        options.tables,
        options.database,
        options.rules,
        _add_seen_since_args,
    ),
    "refresh": (refresh, options.tables, options.output, options.window),
    "merge-posts": (merge_posts, options.tables, options.output),
    "profile-history": (profile_history, options.tables, options.output),
    "expose": (expose, _add_stored_table_args, options.catalog_table),
}
