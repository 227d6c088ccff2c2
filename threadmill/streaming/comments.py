"""Streaming join of comments to their posts."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, explode, isnull, lit, sequence, year
from pyspark.sql.streaming import DataStreamWriter

from threadmill.functions.times import interval_literal
from threadmill.operators.keys import KeySet
from threadmill.operators.metrics import alias_owner_as_user
from threadmill.operators.skew import salted_join
from threadmill.schemas import POST_KEY
from threadmill.sinks.tables import VersionedTable
from threadmill.storage import cached
from threadmill.streaming.batches import for_each_batch, time_span


def _is_post() -> Column:
    return isnull("comment_id")


def _month_index(timestamp: Column) -> Column:
    return year(timestamp) * 12 + F.month(timestamp)


class EarlyCommentJoiner:
    """Joins posts to comments created up to ``within`` later, appending each match to ``pairs`` exactly once.

    Handles out-of-order and arbitrarily late data. Input rows are deduplicated and appended to ``arrivals``, which is
    partitioned by month, and each micro-batch is joined to the stored rows in its time range. A stream-stream join
    would drop rows behind the watermark and send all comments on a hot post to a single task.
    """

    def __init__(
        self, spark: SparkSession, path: str, within: timedelta = timedelta(hours=24)
    ):
        self.within = within
        self.pairs = VersionedTable(spark, f"{path}/pairs")
        self.arrivals = VersionedTable(spark, f"{path}/arrivals", partition_by="month")
        self._checkpoint = f"{path}/checkpoint"

    def writer(self, posts: DataFrame, comments: DataFrame) -> DataStreamWriter:
        valid_posts = posts.select(
            *alias_owner_as_user(), "post_id", "created_at"
        ).dropna()
        valid_comments = comments.select(*valid_posts.columns, "comment_id").dropna(
            subset=["comment_id", "post_id", "created_at"]
        )
        return for_each_batch(
            valid_comments.unionByName(valid_posts, allowMissingColumns=True),
            self._checkpoint,
            self._add,
        )

    def _add(self, batch_df: DataFrame, delivery_id: str) -> None:
        """Process a micro-batch. Pairs are committed before arrivals so that a retry finds the same new rows."""
        events = batch_df.withColumn("is_new", lit(True))
        if self.arrivals.exists():
            events = events.unionByName(
                self._stored_near(batch_df).withColumn("is_new", lit(False))
            )
        with cached(
            events.groupBy(*batch_df.columns).agg(bool_and("is_new").alias("is_new"))
        ) as deduplicated_events:
            self.pairs.append(self._new_pairs(deduplicated_events), delivery_id)
            new_events = deduplicated_events.filter("is_new").select(
                *batch_df.columns, _month_index(col("created_at")).alias("month")
            )
            self.arrivals.append(
                new_events.repartitionByRange("created_at", "comment_id", *POST_KEY),
                delivery_id,
            )

    def _stored_near(self, batch_df: DataFrame) -> DataFrame:
        """Read the stored rows that could join to or duplicate a row in ``batch_df``."""
        event_time = col("created_at")
        margin = interval_literal(self.within)
        months = batch_df.select(
            explode(
                sequence(
                    _month_index(event_time - margin), _month_index(event_time + margin)
                )
            )
        ).distinct()
        stored_events = self.arrivals.read().filter(
            col("month").isin([month for (month,) in months.collect()])
        )
        stored_events = stored_events.filter(
            event_time.between(*time_span(batch_df, "created_at", self.within))
        )
        return (
            KeySet(batch_df.select(*POST_KEY).distinct())
            .keep(stored_events)
            .drop("month")
        )

    def _new_pairs(self, events: DataFrame) -> DataFrame:
        post_renames = {
            "user_id": "owner_id",
            "created_at": "posted_at",
            "is_new": "post_is_new",
        }
        comment_renames = {"user_id": "commenter_id", "created_at": "commented_at"}
        posts = (
            events.filter(_is_post())
            .drop("comment_id")
            .withColumnsRenamed(post_renames)
        )
        comments = events.filter(~_is_post()).withColumnsRenamed(comment_renames)
        posted_at = col("posted_at")
        return (
            salted_join(comments, posts, POST_KEY, spread_by=["comment_id"])
            .filter(col("is_new") | col("post_is_new"))
            .filter(
                col("commented_at").between(
                    posted_at, posted_at + interval_literal(self.within)
                )
            )
            .select(
                "site",
                "comment_id",
                "post_id",
                "owner_id",
                "commenter_id",
                "posted_at",
                "commented_at",
            )
        )
