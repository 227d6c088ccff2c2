"""Salted joins for skewed data, where one key accounts for a large share of the rows.

Adaptive query execution splits a skewed partition only when both sides of the join come directly from a shuffle.
That does not apply when one side is aggregated on the join key, the usual case here, so hot keys are salted.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from threadmill.session import get_shuffle_partitions

# A key is hot if its share of the rows would fill HOT_PARTITIONS shuffle partitions. This threshold is clamped
# to [MIN_HOT_SHARE, MAX_HOT_SHARE], so 1 / MIN_HOT_SHARE bounds the number of hot keys.
HOT_PARTITIONS = 4
MIN_HOT_SHARE, MAX_HOT_SHARE = 0.00002, 0.001
MIN_HOT_KEY_ROWS = 1_000

_MIN_SALTS = 64
_SKETCH_MERGE_GROUPS = 256


def find_frequent_values(
    df: DataFrame, value: Column, share: float, error: float
) -> DataFrame:
    """Use a frequent-items sketch to find values in at least ``share`` of the rows, with counts in ``n_rows``.

    Counts are overestimated by at most ``error`` times the total row count. Only sketches are shuffled, and they
    are merged in two stages so that no task receives one from every input split.
    """
    max_items_tracked = lit(int(3 / error))
    sketches = df.groupBy(spark_partition_id() % _SKETCH_MERGE_GROUPS).agg(
        call_function("approx_top_k_accumulate", value, max_items_tracked).alias(
            "sketch"
        ),
        count("*").alias("total"),
    )
    merged = sketches.groupBy(lit(True)).agg(
        call_function("approx_top_k_combine", col("sketch"), max_items_tracked).alias(
            "sketch"
        ),
        F.sum("total").alias("total"),
    )
    most_frequent = call_function(
        "approx_top_k_estimate", col("sketch"), lit(int(2 / share))
    )
    return (
        merged.select("total", inline(most_frequent).alias("value", "n_rows"))
        .filter(col("n_rows") >= col("total") * share)
        .drop("total")
    )


@dataclass(frozen=True)
class HotKeys:
    """The hashes of a table's hot keys. They affect only partitioning, never query results."""

    keys: tuple[str, ...]
    hashes: tuple[int, ...]
    salts: int
    salt_column: str = "_salt"

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Find the hot keys in one scan of the key columns."""
        num_partitions = get_shuffle_partitions(df.sparkSession)
        share = min(max(HOT_PARTITIONS / num_partitions, MIN_HOT_SHARE), MAX_HOT_SHARE)
        frequent_keys = find_frequent_values(
            df.select(*keys), xxhash64(*keys), share, error=share / 2
        )
        hot_key_counts = frequent_keys.filter(
            col("n_rows") >= MIN_HOT_KEY_ROWS
        ).collect()
        return cls(
            tuple(keys),
            tuple(sorted(row.value for row in hot_key_counts)),
            max(_MIN_SALTS, num_partitions),
        )

    def __bool__(self) -> bool:
        return bool(self.hashes)

    @property
    def is_hot(self) -> Column:
        return xxhash64(*self.keys).isin(*self.hashes)

    @property
    def added_keys(self) -> list[str]:
        """The salt columns added by ``scatter`` and ``replicate``, which must be included in the join keys."""
        return [self.salt_column] if self else []

    def scatter(self, facts: DataFrame, spread_by: Sequence[str] = ()) -> DataFrame:
        """Distribute the rows of each hot key across salt buckets.

        The salt hashes ``spread_by`` and the source partition id, which also spreads exact duplicates.
        Unlike a random salt, both are deterministic across task retries.
        """
        if not self:
            return facts
        salt = pmod(xxhash64(spark_partition_id(), *spread_by), lit(self.salts)).cast(
            "int"
        )
        return facts.withColumn(self.salt_column, when(self.is_hot, salt).otherwise(0))

    def replicate(self, lookup: DataFrame) -> DataFrame:
        """Replicate the rows of each hot key once per salt bucket."""
        if not self:
            return lookup
        max_salt = when(self.is_hot, self.salts - 1).otherwise(0)
        return lookup.withColumn(self.salt_column, explode(sequence(lit(0), max_salt)))

    def join(
        self, salted_facts: DataFrame, lookup: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join the result of ``scatter`` to ``lookup``."""
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"a {how} join would repeat the copied lookup rows")
        return salted_facts.join(
            self.replicate(lookup), [*self.keys, *self.added_keys], how
        ).drop(self.salt_column)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Return the same rows as ``facts.join(lookup, keys, how)``, salting the hot keys of ``facts`` to avoid skew."""
    hot_keys = HotKeys.of(facts, keys)
    return hot_keys.join(hot_keys.scatter(facts, spread_by), lookup, how)


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Inner join two DataFrames, salting hot keys on both sides. ``spread_by`` names columns of ``left``."""
    left_hot = HotKeys.of(left, keys)
    right_hot = replace(HotKeys.of(right, keys), salt_column="_right_salt")
    salt_columns = [*left_hot.added_keys, *right_hot.added_keys]
    left = right_hot.replicate(left_hot.scatter(left, spread_by))
    right = left_hot.replicate(right_hot.scatter(right))
    return left.join(right, [*keys, *salt_columns]).drop(*salt_columns)
