"""Test that table, database and topic sinks write atomically and exactly once, even after an interruption."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnull

from tests.helpers import (
    at,
    row_multiset,
    create_df,
    get_physical_plan,
    collect_row_counts,
    simulate_crash,
    table,
    user,
)
from threadmill.operators.keys import KeySet
from threadmill.plans.shared import create_scratch_catalog_table
from threadmill.session import using_settings
from threadmill.sinks.tables import (
    KeyedTable,
    IncrementalAggregateTable,
    VersionedTable,
)


@pytest.fixture
def rows(spark):
    return lambda *records: create_df(
        spark, "site string, id long, value long", records
    )


def test_failed_write_leaves_table_unchanged(spark, path, rows):
    versioned_table = VersionedTable(spark, path)
    with pytest.raises(FileNotFoundError):
        versioned_table.read()
    versioned_table.replace(rows(("a", 1, 1)))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        versioned_table.replace(
            versioned_table.read().withColumn("value", expr("1 div (id - 1)"))
        )
    assert collect_row_counts(versioned_table.read()) == row_multiset(("a", 1, 1))


def test_replace_preserves_existing_files_and_reports_unused_folders(
    spark, tmp_path, rows
):
    (tmp_path / "notes.txt").write_text("not part of the table")
    versioned_table = VersionedTable(spark, str(tmp_path))
    versioned_table.replace(rows(("a", 1, 1)))
    previous_df = versioned_table.read()
    versioned_table.replace(rows(("a", 2, 2)))
    assert (
        collect_row_counts(previous_df),
        collect_row_counts(versioned_table.read()),
    ) == (row_multiset(("a", 1, 1)), row_multiset(("a", 2, 2)))
    assert collect_row_counts(
        spark.read.parquet(*versioned_table.unused_folders())
    ) == row_multiset(("a", 1, 1))
    assert (tmp_path / "notes.txt").exists()


def test_concurrent_writer_cannot_overwrite_commit(spark, path, rows, monkeypatch):
    versioned_table = VersionedTable(spark, path)
    stale_head = versioned_table.head()
    versioned_table.append(rows(("a", 1, 1)))
    monkeypatch.setattr(versioned_table, "head", lambda: stale_head)
    with pytest.raises(FileExistsError):
        versioned_table.append(rows(("a", 2, 2)))


def test_replace_partitions_overwrites_or_clears_individual_partitions(
    spark, path, rows
):
    versioned_table = VersionedTable(spark, path, partition_by="site")
    versioned_table.replace_partitions(rows(), [])
    assert versioned_table.read().isEmpty()
    versioned_table.replace_partitions(
        rows(("a=/ ü%", 1, 1), ("007", 1, 1), ("c", 1, 1)), []
    )
    versioned_table.replace_partitions(rows(("c", 2, 2)), ["a=/ ü%", "c"])
    assert collect_row_counts(versioned_table.read()) == row_multiset(
        ("007", 1, 1), ("c", 2, 2)
    )


@pytest.mark.parametrize("compact_after", [2, 100])
def test_compaction_preserves_upsert_results(spark, path, rows, compact_after):
    keyed_table = KeyedTable(spark, path, ["site", "id"], compact_after)
    keyed_table.upsert(rows(("a", 1, 1), ("a", 2, 1), ("b", 1, 1)))
    keyed_table.upsert(
        rows(("a", 1, 2), ("a", 2, None), ("a", 9, None)), remove_if=isnull("value")
    )
    keyed_table.upsert(rows(("a", 1, None), ("a", 3, 3)), remove_if=isnull("value"))
    keyed_table.upsert(rows(("a", 2, None)))
    assert collect_row_counts(keyed_table.read()) == row_multiset(
        ("a", 2, None), ("a", 3, 3), ("b", 1, 1)
    )
    assert len(keyed_table.head().change_folders) < compact_after


def count_scanned_rows(df):
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName().startswith("Scan parquet")
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def test_small_upserts_to_large_keyed_table_avoid_full_scan_rewrite_and_shuffle(
    spark, path, rows, like_large_data
):
    keyed_table = KeyedTable(spark, path, ["site", "id"], compact_after=2)
    keyed_table.replace(
        spark.range(100_000).selectExpr("'a' AS site", "id", "id AS value")
    )
    base_folders = keyed_table.head().folders
    updated_rows = [("a", 4_999 * n, -1) for n in range(20)]
    for _ in range(3):
        keyed_table.upsert(rows(*updated_rows))
    assert keyed_table.head().folders == base_folders
    assert spark.read.parquet(f"{path}/data").count() <= 100_000 + 5 * 20

    with using_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        matched_df = keyed_table.read(
            KeySet(rows(*updated_rows, ("a", 1, 1)).drop("value"))
        )
        assert 21 <= count_scanned_rows(matched_df) < 25_000
        assert collect_row_counts(matched_df) == row_multiset(
            *updated_rows, ("a", 1, 1)
        )
        assert (
            "Exchange hashpartitioning"
            not in get_physical_plan(keyed_table.read()).partition("LeftAnti")[2]
        )
    with pytest.raises(ValueError, match="site, id"):
        keyed_table.read(KeySet(rows().select("value")))


@pytest.mark.parametrize("partition_by", [None, "site"])
def test_repeated_appends_trigger_compaction(spark, path, rows, partition_by):
    versioned_table = VersionedTable(spark, path, partition_by, compact_after=2)
    for value in range(5):
        versioned_table.append(rows(("a", 1, value)))
    assert len(versioned_table.head().folders) <= 2
    assert collect_row_counts(versioned_table.read()) == row_multiset(
        *(("a", 1, value) for value in range(5))
    )


def test_table_reads_and_compacts_commits_from_another_instance(spark, path, rows):
    writer = VersionedTable(spark, path)
    reader = VersionedTable(spark, path)
    for count in (1, 2):
        writer.append(rows(("a", 1, 1)), str(count))
        assert reader.read().count() == count
    reader.compact()
    writer.append(rows(("a", 1, 1)), "2")
    assert (writer.read().count(), len(writer.head().folders)) == (2, 1)


def test_incremental_aggregate_skips_duplicate_deliveries_even_after_compaction(
    spark, path, rows
):
    def sum_by_key(df):
        return df.groupBy("site", "id").agg(F.sum("value").alias("value"))

    aggregate_table = IncrementalAggregateTable(
        spark, path, sum_by_key, compact_after=1
    )
    for delivery_id in ("1", "1", "2", "2"):
        aggregate_table.append(rows(("a", 1, 5), ("a", 1, 5)), delivery_id)
    assert (
        collect_row_counts(aggregate_table.read())
        == collect_row_counts(aggregate_table.partial_totals())
        == row_multiset(("a", 1, 20))
    )


def test_database_round_trip_preserves_values(spark, database, table_name):
    records = [
        (-(2**63), " it's 😀 " * 9000, at("2024-03-10 02:30:00.123456")),
        (None, None, None),
        (2**63 - 1, "", None),
    ]
    database.append(
        create_df(spark, "id long, Text string, moment timestamp_ntz", records),
        table_name,
    )
    assert collect_row_counts(database.read(table_name, "id")) == row_multiset(*records)


def test_database_append_is_idempotent_per_delivery_id(database, table_name, rows):
    for delivery_id in ("1", "2", "1"):
        database.append(rows(("a", 1, 1)), table_name, delivery_id)
    assert database.read(table_name, "id").count() == 2


def test_database_upsert_is_idempotent_and_rolls_back_on_failure(
    database, table_name, rows
):
    database.upsert(rows(("a", 1, 1), ("b", 1, 1)), table_name, ["site", "id"])
    for _ in range(2):
        database.upsert(rows(("a", 1, None), ("a", 2, 2)), table_name, ["site", "id"])
    with pytest.raises(Exception, match="unknown"):
        database.upsert(
            rows(("a", 1, 9)).withColumnRenamed("value", "unknown"),
            table_name,
            ["site", "id"],
        )
    assert collect_row_counts(database.read(table_name, "id")) == row_multiset(
        ("a", 1, None), ("a", 2, 2), ("b", 1, 1)
    )


def test_append_supports_schema_evolution_with_new_and_missing_columns(
    spark, database, table_name, rows
):
    catalog_table = create_scratch_catalog_table(spark, "users")
    for batch_df in (
        rows(("a", 1, 1)),
        create_df(spark, "note string, id long, site string", [("new", 2, "b")]),
    ):
        database.append(batch_df, table_name)
        catalog_table.append(batch_df, partition_by=["site"])
    for result_df in (database.read(table_name, "id"), catalog_table.read()):
        assert collect_row_counts(
            result_df, "site", "id", "value", "note"
        ) == row_multiset(("a", 1, 1, None), ("b", 2, None, "new"))


def test_configured_jdbc_driver_is_used_for_every_connection(
    database, table_name, rows
):
    replace(
        database, options={"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    ).append(rows(("a", 1, 1)), table_name)
    assert collect_row_counts(database.read(table_name, "id")) == row_multiset(
        ("a", 1, 1)
    )
    with pytest.raises(Exception, match="not callable"):
        replace(database, options={"driver": "com.example.Absent"}).append(
            rows(), table_name
        )


def test_catalog_upsert_ignores_stale_versions(spark, rows):
    catalog_table = create_scratch_catalog_table(spark, "stats")
    catalog_table.upsert(rows(), ["site", "id"], ["value"])
    catalog_table.upsert(
        spark.range(20_000).selectExpr("'a' AS site", "id", "5L AS value"),
        ["site", "id"],
        ["value"],
    )
    (superseded_folder,), initial_files = catalog_table.unused_folders(), set(
        catalog_table.read().inputFiles()
    )
    for _ in range(2):
        catalog_table.upsert(
            rows(("a", 0, 4), ("a", 1, 6), ("a", 1, 7), ("b", 0, 1)),
            ["site", "id"],
            ["value"],
        )
    assert collect_row_counts(catalog_table.read().filter("id < 3")) == row_multiset(
        ("a", 0, 5), ("a", 1, 7), ("a", 2, 5), ("b", 0, 1)
    )
    assert (
        spark.read.parquet(
            *set(catalog_table.read().inputFiles()) - initial_files
        ).count()
        == 6
    )
    assert (
        catalog_table.read().count() == 20_001
        and spark.read.parquet(superseded_folder).count() == 20_000
    )


def test_view_exposes_snapshot_of_partitioned_table(spark, path, rows):
    versioned_table = VersionedTable(spark, path, partition_by="site")
    view = create_scratch_catalog_table(spark, "current")
    versioned_table.replace(rows())
    view.point_at(versioned_table)
    unchanged_rows = [("007", 1, 1), ("a=/ ü%'", 1, 1), (None, 1, 1)]
    versioned_table.replace(rows(*unchanged_rows, ("c", 1, 1)))
    assert view.read().isEmpty()
    view.point_at(versioned_table)
    versioned_table.replace_partitions(rows(("c", 2, 2)), ["c"])
    view.point_at(VersionedTable(spark, path))
    assert collect_row_counts(spark.sql(f"SELECT * FROM {view.name}")) == row_multiset(
        *unchanged_rows, ("c", 2, 2)
    )


def test_view_of_keyed_table_reflects_upserts(spark, path, rows):
    keyed_table = KeyedTable(spark, path, ["site", "id"])
    view = create_scratch_catalog_table(spark, "current")
    keyed_table.upsert(rows(("a", 1, 1), ("a", 2, 1), ("b", 1, 1)))
    keyed_table.upsert(rows(("a", 1, 2), ("a", 2, None)), remove_if=isnull("value"))
    keyed_table.upsert(rows(("a", 1, 3)))
    view.point_at(keyed_table)
    assert collect_row_counts(view.read()) == row_multiset(("a", 1, 3), ("b", 1, 1))
    with pytest.raises(ValueError, match="keys"):
        view.point_at(VersionedTable(spark, path))


def test_has_table_raises_on_closed_connection(database):
    with database._connect() as connection:
        assert not connection.has_table("absent")
    with pytest.raises(Exception, match="No current connection"):
        connection.has_table("absent")
