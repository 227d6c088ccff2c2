"""Commands for the streaming jobs. Each processes new data since its last run and exits, or runs on an interval."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

from threadmill.cli import options
from threadmill.jobs.refresh import OwnerTotals
from threadmill.sinks.tables import VersionedTable
from threadmill.sources.site_folders import SiteFolders
from threadmill.sources.tables import read_table, stream_table
from threadmill.streaming import metrics, posts, topics
from threadmill.streaming.comments import EarlyCommentJoiner


def enriched_users(spark: SparkSession, args: Namespace) -> None:
    """Update the enriched users table as new Users and Posts files land in the site folders."""
    job = metrics.EnrichedUsers(
        spark, args.output, lambda: options.rules_from_args(args)
    )
    _run_stream(
        job.writer_from_xml(SiteFolders(spark, args.data_folder), args.files_per_batch),
        args,
    )


def xml_posts(spark: SparkSession, args: Namespace) -> None:
    """Append cleaned posts from new Posts files to a Parquet table."""
    folders = SiteFolders(spark, args.data_folder)
    output_path = f"{args.output}/posts"
    _run_stream(
        posts.ingest_xml_posts(
            folders, _checkpoint(args), output_path, args.files_per_batch
        ),
        args,
    )


def subscribe(spark: SparkSession, args: Namespace) -> None:
    """Append the topic's new valid messages to a SQL table and route invalid ones to a rejects table."""
    messages_df = options.topic_from_args(spark, args).read_stream()
    database = options.database_from_args(spark, args)
    _run_stream(
        topics.subscribe_database(
            messages_df,
            _checkpoint(args),
            database,
            args.table,
            _get_rejects_table(spark, args),
        ),
        args,
    )


def subscribe_catalog(spark: SparkSession, args: Namespace) -> None:
    """Upsert each user's latest valid message into a catalog table and route invalid ones to a rejects table."""
    messages_df = options.topic_from_args(spark, args).read_stream()
    table = options.catalog_table_from_args(spark, args)
    _run_stream(
        topics.subscribe_catalog(
            messages_df, _checkpoint(args), table, _get_rejects_table(spark, args)
        ),
        args,
    )


def totals(spark: SparkSession, args: Namespace) -> None:
    """Upsert each owner's post total and last commented date into a keyed SQL table."""
    posts_df = stream_table(spark, args.tables, "site_posts")
    database = options.database_from_args(spark, args)
    _run_stream(
        metrics.owner_totals_to_database(
            posts_df, _checkpoint(args), database, args.table
        ),
        args,
    )


def publish_totals(spark: SparkSession, args: Namespace) -> None:
    """Publish each user's updated totals to a topic as their posts arrive."""
    posts_df = stream_table(spark, args.tables, "site_posts")
    users_df = read_table(spark, args.tables, "site_users")
    _run_stream(
        topics.publish_running_totals(
            posts_df, users_df, _checkpoint(args), options.topic_from_args(spark, args)
        ),
        args,
    )


def sessions(spark: SparkSession, args: Namespace) -> None:
    """Sessionize incoming posts by owner."""
    _run_stream(
        posts.PostSessionizer(spark, args.output).writer(
            stream_table(spark, args.tables, "site_posts")
        ),
        args,
    )


def early_comments(spark: SparkSession, args: Namespace) -> None:
    """Join the post and comment streams, matching comments written within a day of their post."""
    input_streams = (
        stream_table(spark, args.tables, name)
        for name in ("site_posts", "site_comments")
    )
    _run_stream(EarlyCommentJoiner(spark, args.output).writer(*input_streams), args)


def changes(spark: SparkSession, args: Namespace) -> None:
    """Seed owner totals from the dump, then apply edits, ownership changes and deletes from the change feed."""
    owner_totals = OwnerTotals(spark, args.output)
    if not owner_totals.totals.exists():
        owner_totals.seed(read_table(spark, args.tables, "site_posts"))
    _run_stream(
        metrics.follow_post_changes(
            stream_table(spark, args.tables, "post_feed"),
            _checkpoint(args),
            owner_totals,
        ),
        args,
    )


def new_posts(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate and clean new posts from the change feed, add author names, and append them to a table."""
    feed_df = stream_table(spark, args.tables, "post_feed")
    users_df = read_table(spark, args.tables, "site_users")
    table = VersionedTable(spark, f"{args.output}/posts")
    _run_stream(
        posts.ingest_new_posts_with_authors(
            feed_df, users_df, _checkpoint(args), table
        ),
        args,
    )


def daily_counts(spark: SparkSession, args: Namespace) -> None:
    """Count new posts in the change feed by owner and day, storing late-arriving posts separately."""
    _run_stream(
        metrics.DailyPostCounts(spark, args.output).writer(
            stream_table(spark, args.tables, "post_feed")
        ),
        args,
    )


def recent_counts(spark: SparkSession, args: Namespace) -> None:
    """Maintain a rolling-window count of new posts per owner from the change feed."""
    job = metrics.RecentPostCounts(spark, args.output, args.days)
    _run_stream(job.writer(stream_table(spark, args.tables, "post_feed")), args)


def _checkpoint(args: Namespace) -> str:
    return f"{args.output}/checkpoint"


def _get_rejects_table(spark: SparkSession, args: Namespace) -> VersionedTable:
    return VersionedTable(spark, f"{args.output}/rejects")


def _run_stream(writer: DataStreamWriter, args: Namespace) -> None:
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    writer.trigger(**trigger).start().awaitTermination()


def _add_trigger_args(command: ArgumentParser) -> None:
    command.add_argument(
        "--output", required=True, help="folder for the job's checkpoint and tables"
    )
    command.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a batch every '30 seconds', say",
    )


def _add_batch_size_args(command: ArgumentParser) -> None:
    command.add_argument("--files-per-batch", type=int, default=1_000)


def _days(command: ArgumentParser) -> None:
    command.add_argument(
        "--days", type=int, default=30, help="length of the recent window"
    )


COMMANDS = {
    "stream": (
        enriched_users,
        options.data_folder,
        _add_trigger_args,
        options.window,
        _add_batch_size_args,
    ),
    "stream-xml-posts": (
        xml_posts,
        options.data_folder,
        _add_trigger_args,
        _add_batch_size_args,
    ),
    "subscribe": (subscribe, options.topic, options.database, _add_trigger_args),
    "subscribe-catalog": (
        subscribe_catalog,
        options.topic,
        options.catalog_table,
        _add_trigger_args,
    ),
    "stream-totals": (totals, options.tables, options.database, _add_trigger_args),
    "stream-publish": (
        publish_totals,
        options.tables,
        options.topic,
        _add_trigger_args,
    ),
    "stream-sessions": (sessions, options.tables, _add_trigger_args),
    "stream-early-comments": (early_comments, options.tables, _add_trigger_args),
    "stream-changes": (changes, options.tables, _add_trigger_args),
    "stream-new-posts": (new_posts, options.tables, _add_trigger_args),
    "stream-daily-counts": (daily_counts, options.tables, _add_trigger_args),
    "stream-recent-counts": (recent_counts, options.tables, _add_trigger_args, _days),
}
