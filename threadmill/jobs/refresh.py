"""Tables seeded from a snapshot and refreshed incrementally from change data capture (CDC) feeds.

Every update is idempotent and gives the same result regardless of how the feed is batched or ordered.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    equal_null,
    explode,
    isnull,
    lit,
)

from threadmill.functions.times import time_literal
from threadmill.operators import changes
from threadmill.operators.cleaning import drop_posts_without_owner
from threadmill.operators.keys import KeySet, latest, get_distinct_user_keys
from threadmill.operators.metrics import (
    compute_user_metrics,
    alias_owner_as_user,
    compute_owner_totals,
)
from threadmill.rules import MetricRules
from threadmill.schemas import OWNER_KEY, POST_FACT_COLUMNS, POST_KEY, USER_KEY
from threadmill.sinks.tables import KeyedTable
from threadmill.storage import checkpoint


class CdcTable:
    """A keyed table maintained by merging a change feed.

    Each row records the change that produced it, and deleted rows are retained as tombstones, so that stale
    late-arriving changes can be detected.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self.keys = list(keys)
        self.stored = KeyedTable(spark, path, keys)

    def seed(self, snapshot: DataFrame) -> None:
        self.stored.replace(changes.snapshot_to_changes(snapshot, self.keys))

    def read(
        self, pending_changes: DataFrame | None = None, key_filter: KeySet | None = None
    ) -> DataFrame:
        """Return the active rows, excluding tombstones.

        pending_changes: uncommitted changes to overlay on the stored rows.
        key_filter: read only the stored rows that match these keys.
        """
        df = self.stored.read(key_filter)
        if pending_changes is not None:
            df = df.join(pending_changes, self.keys, "left_anti").unionByName(
                pending_changes.select(*df.columns)
            )
        active_rows = df.filter(~changes.is_delete())
        return active_rows.drop("op", "changed_at").withColumnRenamed(
            "change_id", "last_change_id"
        )

    def winners(self, feed: DataFrame, recall: Sequence[str] = ()) -> DataFrame:
        """Return the latest change per key, unless stale, with the previous values of the ``recall`` columns."""
        latest_changes = checkpoint(
            latest(
                feed.select(*self.stored.columns()), self.keys, changes.VERSION_COLUMNS
            )
        )
        return changes.filter_newer_changes(
            latest_changes,
            self.stored.read(KeySet(latest_changes.select(*self.keys))),
            self.keys,
            recall,
        )

    def apply(self, pending_changes: DataFrame) -> None:
        self.stored.upsert(pending_changes)

    def merge(self, feed: DataFrame) -> None:
        self.apply(self.winners(feed))


class PostFacts(CdcTable):
    """The post columns needed for metrics, stored twice to support lookups by post and ``by_owner``."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, f"{path}/by_post", POST_KEY)
        self.by_owner = KeyedTable(
            spark, f"{path}/by_owner", [*OWNER_KEY, "post_id"], cluster_by=OWNER_KEY
        )

    def seed(self, snapshot: DataFrame) -> None:
        super().seed(snapshot.select(*POST_FACT_COLUMNS))
        self.by_owner.replace(
            drop_posts_without_owner(self.read()).select(*POST_FACT_COLUMNS)
        )

    def update_owners(self, post_feed: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Update ``by_owner``. Return the pending changes to ``apply`` and their previous and new owners."""
        pending_changes = checkpoint(self.winners(post_feed, recall=["owner_id"]))
        owner_ids = array_distinct(
            array_compact(array("owner_id", "previous_owner_id"))
        )
        owner_updates = pending_changes.withColumn(
            "holder", explode(owner_ids)
        ).withColumns(
            {
                "is_lost": changes.is_delete() | ~equal_null("holder", "owner_id"),
                "owner_id": col("holder"),
            }
        )
        self.by_owner.upsert(owner_updates, remove_if=col("is_lost"))
        return pending_changes, owner_updates.select(*OWNER_KEY)


class OwnerTotals:
    """Post count and last commented date per owner, maintained across updates, ownership changes and deletes."""

    def __init__(self, spark: SparkSession, path: str):
        self.posts = PostFacts(spark, f"{path}/posts")
        self.totals = KeyedTable(spark, f"{path}/totals", OWNER_KEY)

    def seed(self, posts: DataFrame) -> None:
        self.posts.seed(posts)
        self.totals.replace(compute_owner_totals(self.posts.read()))

    def refresh(self, post_feed: DataFrame) -> None:
        """Recompute totals for affected owners. Posts are committed last so that a retry sees the same changes."""
        post_changes, affected_owners = self.posts.update_owners(post_feed)
        owners = checkpoint(affected_owners.distinct())
        totals = owners.join(
            compute_owner_totals(self.posts.by_owner.read(KeySet(owners))),
            OWNER_KEY,
            "left",
        )
        self.totals.upsert(totals, remove_if=isnull("total_posts"))
        self.posts.apply(post_changes)


class UserStats:
    """The three per-user metrics, plus the minimal user and post state needed to refresh them incrementally."""

    def __init__(self, spark: SparkSession, path: str):
        self.users = CdcTable(spark, f"{path}/users", USER_KEY)
        self.posts = PostFacts(spark, f"{path}/posts")
        self.metrics = KeyedTable(spark, f"{path}/metrics", USER_KEY)

    def seed(self, users: DataFrame, posts: DataFrame, rules: MetricRules) -> None:
        self.users.seed(get_distinct_user_keys(users))
        self.posts.seed(posts)
        metrics = compute_user_metrics(self.users.read(), self.posts.read(), rules)
        self.metrics.replace(metrics, notes={"cutoff": rules.cutoff.isoformat()})

    def refresh(
        self, user_feed: DataFrame, post_feed: DataFrame, rules: MetricRules
    ) -> None:
        """Apply both feeds and recompute metrics as of ``rules.as_of``, for affected users only.

        These are the changed users, the owners of changed posts, and the owners of posts created between the
        previous and new cutoffs of the recency window. Metrics are committed before the changes, so a retry
        after a partial failure reprocesses the uncommitted changes.
        """
        user_changes = checkpoint(self.users.winners(user_feed))
        post_changes, changed_owners = self.posts.update_owners(post_feed)
        cutoffs = sorted(
            [datetime.fromisoformat(self.metrics.head().notes["cutoff"]), rules.cutoff]
        )
        if cutoffs[0] != cutoffs[1]:
            posts_between_cutoffs = self.posts.by_owner.read().filter(
                col("created_at").between(*map(time_literal, cutoffs))
            )
            changed_owners = changed_owners.union(
                posts_between_cutoffs.select(*OWNER_KEY)
            )
        owners = checkpoint(
            changed_owners.union(user_changes.select(*USER_KEY)).distinct()
        )
        affected_users = owners.select(*alias_owner_as_user())
        updated_metrics = compute_user_metrics(
            self.users.read(user_changes, KeySet(affected_users)),
            self.posts.by_owner.read(KeySet(owners)),
            rules,
        )
        updates = affected_users.join(
            updated_metrics.withColumn("remains", lit(True)), USER_KEY, "left"
        )
        self.metrics.upsert(
            updates,
            remove_if=isnull("remains"),
            notes={"cutoff": rules.cutoff.isoformat()},
        )
        self.posts.apply(post_changes)
        self.users.apply(user_changes)


class ProfileHistory:
    """SCD Type 2 history of user profiles, with a validity period for each version."""

    TRACKED = ("display_name", "reputation", "user_location")

    def __init__(self, spark: SparkSession, path: str):
        self.changes = KeyedTable(
            spark, f"{path}/changes", [*USER_KEY, "change_id"], cluster_by=USER_KEY
        )
        self.periods = KeyedTable(
            spark, f"{path}/periods", [*USER_KEY, "valid_from"], cluster_by=USER_KEY
        )

    def refresh(self, user_feed: DataFrame) -> None:
        """Upsert the changes and rebuild the affected users' history, so late arrivals are ordered correctly."""
        incoming_changes = user_feed.select(
            *USER_KEY, "op", *changes.VERSION_COLUMNS, *self.TRACKED
        )
        self.changes.upsert(incoming_changes.dropDuplicates(self.changes.keys))
        user_keys = KeySet(checkpoint(get_distinct_user_keys(user_feed)))
        periods = changes.build_scd2_history(
            checkpoint(self.changes.read(user_keys)), USER_KEY, self.TRACKED
        )
        if self.periods.exists():
            periods = periods.join(
                self.periods.read(user_keys).select(*self.periods.keys),
                self.periods.keys,
                "full",
            )
        self.periods.upsert(periods, remove_if=isnull("is_current"))
