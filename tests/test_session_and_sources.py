"""Working folders under the checkpoint folder, and scans that move rows only on request."""

from __future__ import annotations

from warbler.session import checkpoint_root, work_dir
from warbler.sources.tables import read_capture


def test_work_dirs_are_new_folders_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    first, second = work_dir(spark, "job"), work_dir(spark, "job")
    assert first != second
    assert first.startswith(root) and second.startswith(root)


def test_scans_move_rows_only_when_asked(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    plan = read_capture(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert read_capture(spark, data_dir, tasks=5).rdd.getNumPartitions() == 5


def test_build_session_applies_the_runtime_defaults(spark):
    from warbler.session import build_session

    session = build_session("defaults", conf={"spark.sql.adaptive.skewJoin.enabled": "false"})
    assert session.conf.get("spark.sql.adaptive.enabled") == "true"
    assert session.conf.get("spark.sql.session.timeZone") == "UTC"
    assert session.conf.get("spark.sql.adaptive.skewJoin.enabled") == "false"
    assert "RocksDB" in session.conf.get("spark.sql.streaming.stateStore.providerClass")
    session.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
