"""Tests that intermediate results use the shared directory and clusters never fall back to local storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from threadmill.plans.shared import allocate_scratch_sql_table
from threadmill.storage import Location, checkpoint, get_shared_dir, spool


def make_fake_cluster_session(**settings):
    context = SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=settings, sparkContext=context)


@pytest.mark.parametrize("store", [checkpoint, spool])
def test_intermediate_results_are_written_to_shared_dir(spark, store):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_files = set(shared_dir.rglob("part-*"))
    materialized_df = store(spark.range(5))
    assert set(shared_dir.rglob("part-*")) - existing_files
    assert sorted(row.id for row in materialized_df.collect()) == [0, 1, 2, 3, 4]


def test_cluster_requires_shared_dir_and_scratch_database_config():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(make_fake_cluster_session())
    with pytest.raises(ValueError, match="spark.threadmill.scratch.url"):
        allocate_scratch_sql_table(make_fake_cluster_session(), "users")
    configured_session = make_fake_cluster_session(
        **{"spark.threadmill.scratch.url": "jdbc:postgresql://host/scratch"}
    )
    assert (
        allocate_scratch_sql_table(configured_session, "users")[0].url
        == "jdbc:postgresql://host/scratch"
    )


def test_new_subfolder_removes_only_its_own_dir_on_exit(spark, tmp_path):
    root = Location(spark, str(tmp_path))
    (root / "kept.txt").write_text("kept")
    with root.new_subfolder("_work-") as work_dir:
        (work_dir / "draft.txt").write_text("draft")
        with pytest.raises(FileExistsError):
            (work_dir / "draft.txt").move_to(root / "kept.txt")
    assert [entry.name for entry in root.glob("*")] == ["kept.txt"]
    assert (root / "kept.txt").read_text() == "kept"
