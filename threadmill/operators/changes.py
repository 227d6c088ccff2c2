"""Change data capture (CDC) feeds: change_id, op, changed_at and received_at, followed by the full changed row.

Delivery is at least once and may be out of order. Only changed_at and change_id determine the latest version.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from threadmill.functions.times import (
    MICROS_PER_SECOND,
    interval_literal,
    micros_between,
    time_literal,
)
from threadmill.operators.keys import KeySet, latest
from threadmill.operators.ordered import (
    add_row_numbers,
    running_max,
    running_min,
    with_running_aggregates,
)
from threadmill.operators.skew import HotKeys
from threadmill.schemas import POST_KEY
from threadmill.storage import checkpoint

VERSION_COLUMNS = ["changed_at", "change_id"]


def is_delete() -> Column:
    return col("op").eqNullSafe("delete")


def is_new_owned_post() -> Column:
    return (col("op") == "insert") & col("owner_id").isNotNull()


def snapshot_to_changes(snapshot: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a snapshot and convert it to change rows with a null version, which any change supersedes."""
    metadata_types = {
        "op": "string",
        "changed_at": "timestamp_ntz",
        "change_id": "bigint",
    }
    return snapshot.dropDuplicates(list(keys)).withColumns(
        {name: lit(None).cast(dtype) for name, dtype in metadata_types.items()}
    )


def filter_newer_changes(
    changes: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    previous_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the ``changes`` that are newer than the matching ``target`` row or have no match.

    Expects one change per key. The target row's ``previous_columns`` are added as ``previous_<name>``.
    """
    version = struct(*VERSION_COLUMNS)
    previous_values = (col(name).alias(f"previous_{name}") for name in previous_columns)
    return (
        changes.join(
            target.select(*keys, version.alias("_stored"), *previous_values),
            list(keys),
            "left",
        )
        .filter(col("_stored").isNull() | (version > col("_stored")))
        .drop("_stored")
    )


def derive_change_feed(
    old_snapshot: DataFrame,
    new_snapshot: DataFrame,
    keys: Sequence[str],
    changed_at: datetime,
    first_change_id: int = 1,
) -> DataFrame:
    """Derive a change feed by diffing two snapshots of a table, for sources that publish only full dumps.

    Rows with the same key within a snapshot are treated as duplicates. Snapshots are compared by a 64-bit row
    hash, so only changed rows are shuffled in full. Change ids are assigned in key order.
    """
    # xxhash64 skips nulls, so hash each column's null flag as well.
    value_columns = [name for name in new_snapshot.columns if name not in keys]
    row_hash = xxhash64(*value_columns, *map(isnull, value_columns))
    old_hash = F.max("before")
    new_hash = F.max("after")
    op = (
        when(old_hash.isNull(), "insert")
        .when(new_hash.isNull(), "delete")
        .when(old_hash != new_hash, "update")
    )
    changed_keys = checkpoint(
        old_snapshot.select(*keys, row_hash.alias("before"))
        .unionByName(
            new_snapshot.select(*keys, row_hash.alias("after")),
            allowMissingColumns=True,
        )
        .groupBy(*keys)
        .agg(op.alias("op"))
        .dropna()
    )
    numbered_keys, _ = add_row_numbers(changed_keys.orderBy(*keys), "position")
    changed_rows = (
        KeySet(changed_keys.select(*keys)).keep(new_snapshot).dropDuplicates(list(keys))
    )
    return numbered_keys.join(changed_rows, list(keys), "left").select(
        (col("position") + (first_change_id - 1)).alias("change_id"),
        "op",
        time_literal(changed_at).alias("changed_at"),
        time_literal(changed_at).alias("received_at"),
        *new_snapshot.columns,
    )


def build_scd2_history(
    feed: DataFrame, keys: Sequence[str], tracked_columns: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history of ``tracked_columns`` per key, with valid_from, valid_to and is_current.

    Changes that alter no tracked column are ignored. A delete closes the current version without opening another.
    """
    hot_keys = HotKeys.of(feed, keys)
    changed_at = col("changed_at")
    state = when(~is_delete(), struct(*tracked_columns)).alias("state")
    states = latest(
        feed.select(*keys, *VERSION_COLUMNS, state),
        [*keys, "changed_at"],
        ["change_id"],
    ).drop("change_id")
    previous_state_agg = {"previous": running_max(struct(changed_at, "state"))}
    transitions = (
        with_running_aggregates(
            states, hot_keys, [changed_at], previous_state_agg, include_current=False
        )
        .filter(~col("state").eqNullSafe(col("previous.state")))
        .drop("previous")
    )
    return (
        with_running_aggregates(
            transitions,
            hot_keys,
            [changed_at.desc()],
            {"valid_to": running_min(changed_at)},
            include_current=False,
        )
        .dropna(subset=["state"])
        .select(
            *keys,
            changed_at.alias("valid_from"),
            "valid_to",
            isnull("valid_to").alias("is_current"),
            "state.*",
        )
    )


def compute_feed_lateness(
    feed: DataFrame,
    keys: Sequence[str] = tuple(POST_KEY),
    late_threshold: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Compute metrics on duplicate, late and out-of-order changes per site and arrival day."""
    changed_at = col("changed_at")
    received_at = col("received_at")
    changes = feed.groupBy(*keys, *VERSION_COLUMNS, received_at).count()
    # Break received_at ties by ascending version, so simultaneous arrivals do not mark each other as out of order.
    in_arrival_order = with_running_aggregates(
        changes,
        HotKeys.of(feed, keys),
        [received_at, *VERSION_COLUMNS],
        {"newest_so_far": running_max(changed_at)},
    )
    return in_arrival_order.groupBy(
        "site", received_at.cast("date").alias("received_day")
    ).agg(
        F.sum("count").alias("n_deliveries"),
        count("*").alias("n_changes"),
        count_if(received_at - changed_at > interval_literal(late_threshold)).alias(
            "n_late"
        ),
        (F.max(micros_between(changed_at, received_at)) / MICROS_PER_SECOND).alias(
            "max_delay_seconds"
        ),
        count_if(col("newest_so_far") > changed_at).alias("n_overtaken"),
    )
