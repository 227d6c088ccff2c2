"""Streaming jobs for post cleaning, author enrichment and sessionization."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnull, lit, when
from pyspark.sql.streaming import DataStreamWriter

from threadmill.functions.times import interval_literal
from threadmill.operators.changes import is_new_owned_post
from threadmill.operators.cleaning import clean_posts
from threadmill.operators.keys import KeySet, latest
from threadmill.operators.metrics import has_comments
from threadmill.operators.ordered import running_max, with_running_aggregates
from threadmill.operators.skew import HotKeys, salted_join
from threadmill.schemas import OWNER_KEY, POST_FACT_COLUMNS, POST_KEY, POSTS_XML
from threadmill.sinks.tables import KeyedTable, VersionedTable
from threadmill.sources.dumps import read_dump
from threadmill.sources.site_folders import Landed, SiteFolders
from threadmill.storage import cached, new_scratch_path
from threadmill.streaming.batches import (
    drop_repeats,
    for_each_batch,
    for_each_landing,
    time_span,
)

_SESSION_KEY = [*OWNER_KEY, "started_at"]


def ingest_xml_posts(
    folders: SiteFolders, checkpoint: str, path: str, files_per_batch: int = 1_000
) -> DataStreamWriter:
    """Clean the posts in incoming Posts XML files and append them to the ``VersionedTable`` at ``path``.

    A file that replaces a site's earlier file overwrites that site's partition in the same commit.
    """
    table = VersionedTable(folders.spark, path, partition_by="site")

    def write_batch(batch: Landed, delivery_id: str) -> None:
        posts = clean_posts(read_dump(folders, POSTS_XML, batch.files))
        table.append(
            posts, delivery_id, replacing=batch.replaced_sites(POSTS_XML.file_name)
        )

    return for_each_landing(
        folders, [POSTS_XML.file_name], files_per_batch, checkpoint, write_batch
    )


def ingest_new_posts_with_authors(
    post_feed: DataFrame, users: DataFrame, checkpoint: str, table: VersionedTable
) -> DataStreamWriter:
    """Deduplicate, clean and append inserted posts, enriched with each author's latest display name.

    The author lookup table is built once from the static ``users`` DataFrame and reused for every micro-batch.
    """
    user_names = users.select(
        "site", col("user_id").alias("owner_id"), "last_access_at", "display_name"
    )
    latest_names = latest(
        user_names.dropna(subset=["owner_id"]),
        OWNER_KEY,
        ["last_access_at", "display_name"],
    )
    authors = KeyedTable(
        users.sparkSession, new_scratch_path(users.sparkSession), OWNER_KEY
    )
    authors.replace(
        latest_names.select(*OWNER_KEY, lit(True).alias("author_known"), "display_name")
    )

    def write_batch(posts: DataFrame, delivery_id: str) -> None:
        batch_authors = authors.read(KeySet(posts.select(*OWNER_KEY).distinct()))
        enriched_posts = salted_join(
            posts, batch_authors, OWNER_KEY, "left", spread_by=["change_id"]
        )
        table.append(enriched_posts.fillna(False, ["author_known"]), delivery_id)

    inserts = post_feed.filter(is_new_owned_post()).select(
        "change_id", *POST_KEY, "owner_id", "created_at", "body"
    )
    return for_each_batch(
        clean_posts(drop_repeats(inserts, ["change_id"])), checkpoint, write_batch
    )


def _merge_sessions_by_start(partial_sessions: DataFrame) -> DataFrame:
    """Merge partial sessions that share an owner and start time."""
    return partial_sessions.groupBy(*_SESSION_KEY).agg(
        F.max("ended_at").alias("ended_at"),
        *(F.sum(name).alias(name) for name in ("n_posts", "n_commented")),
        bool_or("is_stored").alias("is_stored"),
    )


class PostSessionizer:
    """Groups each owner's posts into sessions in which consecutive posts are at most ``gap`` apart.

    The ``sessions`` table includes open sessions. Out-of-order and arbitrarily late posts are supported: a post
    that bridges two stored sessions merges them.
    """

    def __init__(
        self, spark: SparkSession, path: str, gap: timedelta = timedelta(minutes=30)
    ):
        self.gap = gap
        self.sessions = KeyedTable(
            spark, f"{path}/sessions", _SESSION_KEY, cluster_by=OWNER_KEY
        )
        self._checkpoint = f"{path}/checkpoint"

    def writer(self, posts: DataFrame) -> DataStreamWriter:
        valid_posts = posts.select(*POST_FACT_COLUMNS).dropna(
            subset=["owner_id", "created_at"]
        )
        single_post_sessions = drop_repeats(valid_posts, POST_KEY).select(
            *OWNER_KEY,
            *(col("created_at").alias(name) for name in ("started_at", "ended_at")),
            lit(1).alias("n_posts"),
            when(has_comments(), 1).otherwise(0).alias("n_commented"),
            lit(False).alias("is_stored"),
        )
        return for_each_batch(single_post_sessions, self._checkpoint, self._add)

    def read(self) -> DataFrame:
        return self.sessions.read()

    def _add(self, partial_sessions: DataFrame, delivery_id: str) -> None:
        if self.sessions.has_delivered(delivery_id):
            return
        if self.sessions.exists():
            range_start, range_end = time_span(partial_sessions, "started_at", self.gap)
            stored_sessions = self.sessions.read(
                KeySet(partial_sessions.select(*OWNER_KEY).distinct())
            )
            merge_candidates = stored_sessions.filter(
                (col("ended_at") >= range_start) & (col("started_at") <= range_end)
            )
            partial_sessions = partial_sessions.unionByName(
                merge_candidates.withColumn("is_stored", lit(True))
            )
        with cached(
            _merge_sessions_by_start(partial_sessions)
        ) as partial_sessions, cached(
            self._with_session_start(partial_sessions)
        ) as sessionized_df:
            merged_sessions = _merge_sessions_by_start(
                sessionized_df.withColumn("started_at", col("session_start"))
            ).drop("is_stored")
            superseded_sessions = sessionized_df.filter(
                col("is_stored") & (col("started_at") != col("session_start"))
            )
            changes_df = merged_sessions.unionByName(
                superseded_sessions.select(*_SESSION_KEY), allowMissingColumns=True
            )
            self.sessions.upsert(
                changes_df,
                remove_if=isnull("n_posts"),
                notes={"delivery_id": delivery_id},
            )

    def _with_session_start(self, partial_sessions: DataFrame) -> DataFrame:
        """Add a ``session_start`` column. Hot owner keys are split across tasks by time range to mitigate skew."""
        hot_keys = HotKeys.of(partial_sessions, OWNER_KEY)
        started_at = col("started_at")
        expiry_agg = {
            "reach": running_max(col("ended_at") + interval_literal(self.gap))
        }
        with_expiry_df = with_running_aggregates(
            partial_sessions, hot_keys, [started_at], expiry_agg, include_current=False
        )
        new_session_start = when(
            isnull("reach") | (started_at > col("reach")), started_at
        )
        return with_running_aggregates(
            with_expiry_df,
            hot_keys,
            [started_at],
            {"session_start": running_max(new_session_start)},
        )
