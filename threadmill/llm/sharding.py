"""Size-balanced sharding using a fixed number of virtual slots.

Each record is hashed to a slot. A small versioned map assigns slots to shards, so a change in the data or the shard
count moves a few whole slots and leaves all other records in place.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    from_json,
    lit,
    octet_length,
    pmod,
    row_number,
    shiftrightunsigned,
    when,
    xxhash64,
    zeroifnull,
)

from threadmill.llm.corpus import store, text_or_empty
from threadmill.storage import Location, temporary_scratch_dir

# Bytes counted per record in addition to its text.
RECORD_OVERHEAD_BYTES = 8

# Number of hash buckets (``_lane``) across all shards. Rows are numbered independently within each bucket.
_LANES = 1 << 15


@dataclass(frozen=True)
class SlotMap:
    """A versioned mapping from virtual slots to shards. Version 0 has no shards yet."""

    version: int
    shards: int
    shard_of_slot: list[int]

    @classmethod
    def latest(cls, map_dir: Location, num_slots: int) -> "SlotMap":
        """Load the latest version from ``map_dir``, or return version 0 with ``num_slots`` slots if none exists."""
        latest_file = map_dir.last("version-*.json")
        return (
            cls(**json.loads(latest_file.read_text()))
            if latest_file
            else cls(0, 0, [-1] * num_slots)
        )

    def save(self, map_dir: Location) -> None:
        """Write this version atomically alongside earlier versions. Fails if another writer saved it first."""
        with map_dir.new_subfolder("_saving-") as staging_dir:
            (staging_dir / "map").write_text(json.dumps(asdict(self)))
            (staging_dir / "map").move_to(map_dir / f"version-{self.version:08d}.json")

    def rebalanced(
        self, slot_bytes: Sequence[int], num_shards: int, tolerance: float
    ) -> "SlotMap":
        """Return the rebalanced next version, or ``self`` if nothing changes.

        Slots are moved until shard sizes differ by at most ``tolerance`` times their mean, or no move reduces the skew.
        """
        sizes = np.asarray(slot_bytes, np.int64)
        assignments = np.array(self.shard_of_slot)
        is_unassigned = (assignments < 0) | (assignments >= num_shards)
        loads = np.zeros(num_shards, np.int64)
        np.add.at(loads, assignments[~is_unassigned], sizes[~is_unassigned])
        for slot in sorted(
            np.flatnonzero(is_unassigned), key=lambda slot: -sizes[slot]
        ):
            assignments[slot] = loads.argmin() if sizes[slot] else slot % num_shards
            loads[assignments[slot]] += sizes[slot]

        while np.ptp(loads) > tolerance * loads.mean():
            smallest_shard = loads.argmin()
            # Half the reduction in the sum of squared loads from moving each slot to the smallest shard.
            gains = sizes * (loads[assignments] - loads[smallest_shard] - sizes).astype(
                float
            )
            slot = gains.argmax()
            if gains[slot] <= 0:
                break
            loads[assignments[slot]] -= sizes[slot]
            loads[smallest_shard] += sizes[slot]
            assignments[slot] = smallest_shard
        if num_shards == self.shards and assignments.tolist() == self.shard_of_slot:
            return self
        return SlotMap(self.version + 1, num_shards, assignments.tolist())

    def shard(self, slot: Column) -> Column:
        return from_json(lit(json.dumps(self.shard_of_slot)), "array<int>")[slot]


def _find_oversized_groups(records: DataFrame, num_shards: int) -> list[int]:
    """Return the text hashes of duplicate groups larger than an average shard (always fewer than ``num_shards``)."""
    total_bytes = records.agg(F.sum("size")).first()[0] or 0
    groups = records.groupBy("_text_hash").agg(
        F.sum("size").alias("bytes"), count("*").alias("copies")
    )
    return [
        row[0]
        for row in groups.filter(
            (col("bytes") * num_shards > total_bytes) & (col("copies") > 1)
        ).collect()
    ]


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    map_path: str,
    num_slots: int = 4096,
    tolerance: float = 0.01,
) -> DataFrame:
    """Assign records to shards, adding ``size``, ``virtual_slot``, ``shard``, ``position`` and ``map_version``.

    Positions are contiguous and 0-based within each shard. The first run creates the slot map under ``map_path`` and
    permanently fixes its size at ``num_slots``. Later runs save a new version only if ``num_shards`` has changed or
    shard sizes differ by more than ``tolerance`` times their mean.

    Identical texts share a slot and therefore a shard. Only duplicate groups larger than an average shard are salted by
    ``doc_id``; a single text is never split. Null text is treated as empty, ``doc_id`` may be null, and duplicate rows
    each get their own position. Result columns replace input columns of the same name. Empty input produces empty
    output but still creates a map.
    """
    map_dir = Location(docs.sparkSession, map_path)
    current_map = SlotMap.latest(map_dir, num_slots)
    num_slots = len(current_map.shard_of_slot)
    if not 1 <= num_shards <= num_slots:
        raise ValueError(f"{num_slots} slots allow 1 to {num_slots} shards")
    size = octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD_BYTES
    sized_docs = docs.withColumns(
        {"size": size, "_text_hash": xxhash64(text_or_empty())}
    )
    record_hash = xxhash64("doc_id", "_text_hash")

    with temporary_scratch_dir(docs.sparkSession) as scratch_dir:
        records = store(sized_docs.select("doc_id", "_text_hash", "size"), scratch_dir)
        needs_salting = col("_text_hash").isin(
            _find_oversized_groups(records, num_shards)
        )
        slot = pmod(
            when(needs_salting, record_hash).otherwise(col("_text_hash")),
            lit(num_slots),
        ).cast("int")
        slot_bytes = dict(records.groupBy(slot).sum("size").collect())
        slot_map = current_map.rebalanced(
            [slot_bytes.get(index, 0) for index in range(num_slots)],
            num_shards,
            tolerance,
        )
        if slot_map is not current_map:
            slot_map.save(map_dir)

        bucket = shiftrightunsigned(record_hash, 32) % max(_LANES // num_shards, 1)
        assignment_columns = {
            "virtual_slot": slot,
            "shard": slot_map.shard(slot),
            "_lane": bucket,
        }
        preceding_buckets = (
            Window.partitionBy("shard")
            .orderBy("_lane")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        bucket_offsets = records.withColumns(assignment_columns).groupBy(
            "shard", "_lane"
        )
        bucket_offsets = store(
            bucket_offsets.agg(
                zeroifnull(F.sum(count("*")).over(preceding_buckets)).alias("_first")
            )
        )

    position_in_bucket = (
        row_number().over(Window.partitionBy("shard", "_lane").orderBy(record_hash)) - 1
    )
    return (
        sized_docs.withColumns(assignment_columns)
        .withColumn("position", position_in_bucket)
        .drop("_first")
        .join(broadcast(bucket_offsets), ["shard", "_lane"], "left")
        .withColumns(
            {
                "position": col("_first") + col("position"),
                "map_version": lit(slot_map.version),
            }
        )
        .drop("_text_hash", "_lane", "_first")
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` partitioned by shard. Each shard's file names sort in position order."""
    sorted_df = sharded_df.repartitionByRange("shard", "position").sortWithinPartitions(
        "shard", "position"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
