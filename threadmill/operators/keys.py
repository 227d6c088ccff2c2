"""Helpers for hashing, deduplicating and filtering by key."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, max_by, struct

from threadmill.operators.skew import salted_join
from threadmill.schemas import USER_KEY

# Maximum number of keys to broadcast (a site and an id each, about 100 MB in memory in total).
MAX_BROADCAST_KEYS = 1_000_000
# Maximum number of keys to inline in a pushdown filter.
MAX_PRUNING_KEYS = 1_000


def hash_keys(keys: Sequence[str]) -> Column:
    """Hash the key columns. Rows are sorted by this hash within files to enable data skipping on key lookups."""
    return F.hash(*(col(name).cast("string") for name in keys))


def get_distinct_user_keys(users: DataFrame) -> DataFrame:
    """Return the distinct non-null (site, user id) pairs."""
    return users.select(*USER_KEY).dropna().distinct()


def latest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the row that sorts highest by ``order_by`` for each key, plus ``extra_aggs``. Nulls sort lowest.

    Uses an aggregate rather than a window, so each task shuffles one candidate per key regardless of row count.
    """
    value_columns = [name for name in df.columns if name not in keys]
    aggregated = df.groupBy(*keys).agg(
        max_by(struct(*value_columns), struct(*order_by)).alias("_best"), *extra_aggs
    )
    unpacked_columns = [
        name if name in keys else col("_best")[name].alias(name) for name in df.columns
    ]
    return aggregated.select(*unpacked_columns, *aggregated.columns[len(keys) + 1 :])


class KeySet:
    """A materialised DataFrame of key columns, used to filter larger tables.

    The keys are counted once and broadcast if there are at most ``max_keys``, so that rows are filtered during
    the scan without a shuffle.
    """

    def __init__(self, keys: DataFrame, max_keys: int = MAX_BROADCAST_KEYS):
        self.keys = keys
        self.count = keys.count()
        self.is_small = self.count <= max_keys

    def keep(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is in the set (left semi join)."""
        return self._filter(df, "left_semi")

    def drop(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the set (left anti join)."""
        return self._filter(df, "left_anti")

    def may_be_in(self, hash_column: str) -> Column:
        """Build a predicate on a stored ``hash_keys`` column that Parquet can use to skip pages.

        The predicate is always true for large key sets, which would touch every page anyway.
        """
        if not 0 < self.count <= MAX_PRUNING_KEYS:
            return lit(self.count > 0)
        # Use OR because Parquet would prune only on the min and max of an IN list.
        return expr(
            " OR ".join(f"{hash_column} = {key_hash}" for key_hash in self._slots)
        )

    @cached_property
    def _slots(self) -> set[int]:
        return {
            key_hash
            for (key_hash,) in self.keys.select(hash_keys(self.keys.columns)).collect()
        }

    def _filter(self, df: DataFrame, how: str) -> DataFrame:
        if self.is_small:
            return df.join(broadcast(self.keys), self.keys.columns, how)
        return salted_join(df, self.keys.distinct(), self.keys.columns, how)
