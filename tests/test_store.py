"""Tests for output storage: atomic overwrites, stage caching, incremental loads and checkpoints."""

import os
import time
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tarn.operators.frames import create_small_df
from tarn.session import CHECKPOINT_DIR_KEY, checkpoint, get_checkpoint_dir
from tarn.sources.store import (
    CSV,
    PARQUET,
    SEMICOLON_CSV,
    OutputFolder,
    VersionedFolder,
)
from tarn.sources.tables import compute_tables_signature
from tarn.sources.yearly_tables import AppendTable, KeyedTable, get_month_ranges
from tests.support import assert_rows, make_input_table, write_tables


def make_key_value_df(spark, *rows):
    return create_small_df(spark, rows, "k int, v string")


def make_failing_df(spark):
    return spark.range(3).selectExpr(
        "int(id) AS k", "if(id < 2, 'new', raise_error('lost')) AS v"
    )


@pytest.mark.parametrize("fmt", [PARQUET, CSV, SEMICOLON_CSV])
def test_round_trip_preserves_schema_and_values(spark, tmp_path, fmt):
    rows = [
        ("a", 2**62, date(2000, 2, 29), 0.1 + 0.2, ' "old mill"; Skø, west '),
        ("b", None, None, None, None),
    ]
    df = create_small_df(
        spark, rows, "part string, n bigint, day date, x double, name string"
    )
    saved_df = OutputFolder(spark, str(tmp_path)).save(
        "t", df, fmt, partition_by=["part"]
    )
    assert saved_df.dtypes == df.dtypes
    assert sorted(map(tuple, saved_df.collect())) == rows


def test_write_replaces_output_only_on_success(spark, tmp_path):
    out = OutputFolder(spark, str(tmp_path))
    out.write("t", make_key_value_df(spark, (1, "old")))
    with pytest.raises(Exception, match="lost"):
        out.write("t", make_failing_df(spark))
    assert_rows(out.read("t"), [(1, "old")])
    out.write("t", make_key_value_df(spark, (2, "newer")))
    assert_rows(out.read("t"), [(2, "newer")])
    current_path = tmp_path / "t" / (tmp_path / "t" / "CURRENT").read_text().strip()
    assert pq.read_table(current_path).to_pylist() == [{"k": 2, "v": "newer"}]


def test_stage_is_reused_until_inputs_change(spark, tmp_path):
    def run_stage(value):
        signature = compute_tables_signature(spark, data_dir, "flow_cells")
        out = OutputFolder(spark, str(tmp_path / "out"), signature)
        return out.stage("t", lambda: make_key_value_df(spark, (1, value)))

    data_dir = write_tables(tmp_path / "data")
    run_stage("first")
    assert_rows(run_stage("second"), [(1, "first")])
    write_tables(tmp_path / "data", flow_cells=[{"ix": 1, "iy": 1}])
    assert_rows(run_stage("third"), [(1, "third")])


def test_same_size_rewrite_of_partition_file_changes_table_signature(spark, tmp_path):
    def write_and_get_signature(direction, mtime):
        pq.write_table(
            make_input_table("flow_cells", [dict(ix=1, iy=1, direction=direction)]),
            file,
        )
        os.utime(file, (mtime, mtime))
        return (
            compute_tables_signature(spark, str(tmp_path), "flow_cells"),
            file.stat().st_size,
        )

    file = tmp_path / "flow_cells.parquet" / "strip=1" / "cells.parquet"
    file.parent.mkdir(parents=True)
    (before, size), (after, new_size) = write_and_get_signature(
        1, 1e9
    ), write_and_get_signature(2, 1e9 + 1)
    assert size == new_size and before != after
    assert compute_tables_signature(spark, str(tmp_path), "flow_cells") == after


def add_date_column(df):
    """Add a `day` column that places keys 1 and 2 in 2001, and keys 3 and 4 in 2002."""
    return df.selectExpr("*", "make_date(2000 + (k + 1) div 2, k + 1, 1) AS day")


def test_upsert_inserts_updates_and_deletes_once_per_load_id(spark, tmp_path):
    def open_table():
        return KeyedTable(OutputFolder(spark, str(tmp_path)), "t", ["k", "day"], "day")

    def upsert(load_id, *rows):
        open_table().upsert(
            add_date_column(make_key_value_df(spark, *rows)),
            load_id,
            remove_if="v IS NULL",
        )

    upsert("first", (1, "a"), (2, "b"), (3, "c"))
    upsert("second", (2, "B"), (3, None), (4, "d"))
    with pytest.raises(Exception, match="lost"):
        open_table().upsert(add_date_column(make_failing_df(spark)), "third")
    upsert("second", (2, "again"))
    assert_rows(open_table().read().drop("day"), [(1, "a"), (2, "B"), (4, "d")])
    upsert("third", (3, "back"), (4, None))
    assert_rows(open_table().read().drop("day"), [(1, "a"), (2, "B"), (3, "back")])
    keys_df = add_date_column(make_key_value_df(spark, (2, ""), (4, "")))
    assert_rows(
        open_table().lookup(keys_df, get_month_ranges(keys_df, "day")).drop("day"),
        [(2, "B")],
    )
    upsert("fourth", (3, None))
    assert_rows(open_table().read().drop("day"), [(1, "a"), (2, "B")])
    # Later loads did not touch the 2001 partition, so it is still plain Parquet in version 2.
    (file,) = open_table().read().inputFiles()
    assert "v000002/part=2001" in file
    assert sorted(pq.read_table(file)["v"].to_pylist()) == ["B", "a"]


@pytest.mark.parametrize("day, n_files", [("day", 1), (None, 4)])
def test_append_is_idempotent_per_load_id(spark, tmp_path, day, n_files):
    def open_table():
        return AppendTable(OutputFolder(spark, str(tmp_path)), "t", day)

    for load_id, value in (
        ("x", "a"),
        ("y", "b"),
        ("z", "c"),
        ("w", "d"),
        ("w", "resent"),
    ):
        stored_df = open_table().append(
            add_date_column(make_key_value_df(spark, (1, value))), load_id
        )
    assert_rows(stored_df.drop("day"), [(1, "d")])
    assert_rows(open_table().read().select("k", "v"), [(1, value) for value in "abcd"])
    assert len(open_table().read().inputFiles()) == n_files


def test_only_latest_manifest_is_read(spark, tmp_path):
    out = OutputFolder(spark, str(tmp_path))
    old_path, new_path = (
        out.write("t", make_key_value_df(spark, (1, value))) for value in "ab"
    )
    Path(old_path, "_manifest.json").write_text("damaged on purpose")
    assert VersionedFolder(spark, str(tmp_path / "t")).latest.path == new_path


def test_output_folder_defaults_to_configured_checkpoint_dir(spark):
    assert Path(spark.conf.get(CHECKPOINT_DIR_KEY)).name in OutputFolder(spark).path


def test_checkpoint_cleans_up_upstream_shuffle_files(spark):
    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.rglob("shuffle_*.data")
        }

    # The environment may override the configured local dirs, so get them from the block manager.
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    local_dirs = [Path(local_dir.getPath()) for local_dir in disk_manager.localDirs()]
    initial_files = list_shuffle_files()
    checkpointed_df = checkpoint(spark.range(100).repartition(3, "id"))
    deadline = time.monotonic() + 10
    while list_shuffle_files() - initial_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - initial_files
    assert (
        checkpointed_df.distinct().count() == 100
        and list_shuffle_files() - initial_files
    )


def test_size_estimates_stay_bounded_across_iterative_self_joins(spark):
    df = spark.range(10)
    for _ in range(7):
        df = checkpoint(df.join(df, "id"))
    assert df._jdf.logicalPlan().stats().sizeInBytes() < 2**63
    assert df.count() == 10


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_large_upsert_of_mostly_new_keys_uses_broadcast_join(
    spark, tmp_path, monkeypatch, plans
):
    def upsert(sites, value):
        rows = [(site, date(2001, 1, 1), value) for site in sites]
        table.upsert(create_small_df(spark, rows, "site int, day date, value int"))

    table = KeyedTable(
        OutputFolder(spark, str(tmp_path)), "levels", ["site", "day"], "day"
    )
    monkeypatch.setattr("tarn.operators.frames.MAX_BROADCAST_ROWS", 5)
    upsert(range(20), 1)
    upsert(range(18, 40), 2)
    assert "BroadcastHashJoin" in plans[-1] and "SortMergeJoin" not in plans[-1]
    assert_rows(
        table.read().drop("day"), [(site, 1 + (site >= 18)) for site in range(40)]
    )
