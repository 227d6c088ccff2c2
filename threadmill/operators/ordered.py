"""Order-dependent calculations over groups that may be too large for one task.

A window function processes each group in a single task. Here, hot groups are range-partitioned into
consecutive chunks. Each chunk is aggregated independently, then combined with the aggregate of preceding chunks.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    from_json,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from threadmill.operators.skew import HotKeys
from threadmill.storage import checkpoint

_CHUNK = "_chunk"
# monotonically_increasing_id() stores the row index within a partition in its lowest 33 bits.
_PARTITION_ROW_MASK = (1 << 33) - 1


class RunningAggregate(NamedTuple):
    """A running aggregate and the function that merges two of its partial results."""

    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    value: Column


def running_sum(value: Column) -> RunningAggregate:
    return RunningAggregate(F.sum, lambda a, b: coalesce(a + b, a, b), value)


def running_max(value: Column) -> RunningAggregate:
    return RunningAggregate(F.max, greatest, value)


def running_min(value: Column) -> RunningAggregate:
    return RunningAggregate(F.min, least, value)


def with_running_aggregates(
    df: DataFrame,
    hot_keys: HotKeys,
    order_by: Sequence[str | Column],
    aggregates: Mapping[str, RunningAggregate],
    *,
    include_current: bool = True,
) -> DataFrame:
    """Add running aggregates partitioned by ``hot_keys.keys`` and ordered by ``order_by``."""
    keys = hot_keys.keys
    frame = (Window.unboundedPreceding, Window.currentRow if include_current else -1)

    def apply_window(subset: DataFrame, *partition_by: str) -> DataFrame:
        window = (
            Window.partitionBy(*partition_by).orderBy(*order_by).rowsBetween(*frame)
        )
        return subset.withColumns(
            {
                name: agg.aggregate(agg.value).over(window)
                for name, agg in aggregates.items()
            }
        )

    if not hot_keys:
        return apply_window(df, *keys)

    chunks = checkpoint(
        df.filter(hot_keys.is_hot)
        .repartitionByRange(*keys, *order_by)
        .withColumn(_CHUNK, spark_partition_id())
    )
    prefix_window = (
        Window.partitionBy(*keys)
        .orderBy(_CHUNK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # One row per (chunk, hot key) pair, bounded by the number of shuffle partitions plus the number of hot keys.
    prefix_aggregates = chunks.groupBy(*keys, _CHUNK).agg(
        struct(
            *(
                agg.aggregate(agg.aggregate(agg.value)).over(prefix_window).alias(name)
                for name, agg in aggregates.items()
            )
        ).alias("_carried")
    )
    chunk_key = struct(*keys, _CHUNK).alias("_place")
    hot_results = (
        apply_window(chunks, *keys, _CHUNK)
        .select("*", chunk_key)
        .join(broadcast(prefix_aggregates.select(chunk_key, "_carried")), "_place")
        .withColumns(
            {
                name: agg.combine(col(name), col("_carried")[name])
                for name, agg in aggregates.items()
            }
        )
        .drop(_CHUNK, "_place", "_carried")
    )
    return apply_window(df.filter(~hot_keys.is_hot), *keys).unionByName(hot_results)


def compute_exact_median(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute the ``median`` of each group's non-null values by rank, so no task buffers a whole group.

    ``df`` is scanned several times and should be materialized first.
    """
    values = df.select(*keys, column).dropna(subset=[column])
    hot_keys = HotKeys.of(values, keys)
    ranked = with_running_aggregates(
        values, hot_keys, [column], {"_rank": running_sum(lit(1))}
    )
    midpoint = (col("count") + 1) / 2
    median_ranks = (
        values.groupBy(*keys)
        .count()
        .select(*keys, explode(array(floor(midpoint), ceil(midpoint))).alias("_rank"))
    )
    return (
        ranked.join(median_ranks, [*keys, "_rank"])
        .groupBy(*keys)
        .agg(avg(column).alias("median"))
    )


def add_row_numbers(df: DataFrame, index_col: str = "row_idx") -> tuple[DataFrame, int]:
    """Add consecutive 1-based row numbers in the current order. Return the DataFrame and its row count.

    Rows are numbered within each partition, then offset by the row count of the preceding partitions.
    """
    indexed = checkpoint(
        df.select(
            monotonically_increasing_id()
            .bitwiseAND(_PARTITION_ROW_MASK)
            .alias(index_col),
            spark_partition_id().alias(_CHUNK),
            "*",
        )
    )
    sizes = dict(indexed.groupBy(_CHUNK).count().collect())
    offsets = list(
        accumulate(
            (sizes.get(chunk, 0) for chunk in range(max(sizes, default=0) + 1)),
            initial=0,
        )
    )
    offset = from_json(lit(str(offsets)), "array<bigint>")[col(_CHUNK)]
    return (
        indexed.withColumn(index_col, offset + col(index_col) + 1).drop(_CHUNK),
        offsets[-1],
    )


def join_by_position(
    df: DataFrame, *others: DataFrame, index_col: str = "row_idx"
) -> DataFrame:
    """Join ``df`` to each of ``others`` by row position.

    Every DataFrame must already be in the intended order. Raises ``ValueError`` if the row counts differ.
    """
    result, expected_count = add_row_numbers(df, index_col)
    for other in others:
        indexed, actual_count = add_row_numbers(other, index_col)
        if actual_count != expected_count:
            raise ValueError(
                f"the table has {expected_count} rows but {', '.join(other.columns)} has {actual_count}"
            )
        result = result.join(indexed, index_col)
    return result
