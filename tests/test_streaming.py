"""Check that streaming output matches batch output regardless of arrival order or interruptions."""

import random
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tarn.sources.store import InputChangedError, OutputFolder, VersionedFolder
from tarn.sources.tables import get_table_path
from tarn.sources.yearly_tables import AppendTable
from tarn.streaming.basins import stream_basin_weather
from tarn.streaming.inbox import stream_inbox_audit
from tarn.streaming.status import stream_lake_status
from tarn.streaming.weather import refresh_seasonal_weather, stream_monthly_weather
from tests.awkward import make_edge_case_tables, make_ring
from tests.support import (
    assert_rows,
    assert_same_rows,
    make_input_table,
    run_reference_query,
    interrupt_before_commit,
    write_tables,
)
from tests.workbook_files import build_summer_counts_workbook

TABLES = make_edge_case_tables()
STREAMS = [
    (stream_monthly_weather, "weather_daily"),
    (stream_lake_status, "lake_samples"),
    (stream_basin_weather, "grid_slices"),
    (stream_inbox_audit, "inbox_files"),
]


def deliver(data_dir: Path, table_name: str, rows: list[dict]) -> None:
    table_dir = Path(get_table_path(str(data_dir), table_name))
    table_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_input_table(table_name, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


@pytest.mark.parametrize(
    ("job", "table", "result", "statement"),
    [
        (stream_monthly_weather, "weather_daily", "monthly_weather", "monthly_weather"),
        (stream_lake_status, "lake_samples", "lake_status", "monthly_lake_status"),
        (
            stream_basin_weather,
            "grid_slices",
            "basin_weather",
            "surveyed_basin_weather",
        ),
    ],
)
def test_stream_handles_out_of_order_rows_and_restart(
    spark, tmp_path, monkeypatch, job, table, result, statement
):
    def run():
        return job(spark, str(tmp_path), str(tmp_path / "out"))

    rows = random.Random(0).sample(TABLES[table], len(TABLES[table]))
    deliver(tmp_path, "basin_vertices", TABLES["basin_vertices"])
    deliver(tmp_path, table, rows[0::3])
    assert_same_rows(run(), run_reference_query(statement, str(tmp_path)))
    deliver(tmp_path, table, rows[1::3])
    interrupt_before_commit(monkeypatch, result, run)
    deliver(tmp_path, table, rows[2::3])
    assert_same_rows(run(), run_reference_query(statement, str(tmp_path)))


def test_empty_slice_deletes_basin_day_and_stale_slice_does_not_restore_it(
    spark, tmp_path
):
    def ingest_and_count(slice_id, values):
        tile = {
            "var_name": "RR",
            "obs_date": date(2018, 1, 1),
            "ix0": 4400,
            "iy0": 4100,
        }
        deliver(
            tmp_path,
            "grid_slices",
            [tile | {"slice_id": slice_id, "cell_values": values}],
        )
        return stream_basin_weather(spark, str(tmp_path), str(tmp_path / "out")).count()

    deliver(tmp_path, "basin_vertices", TABLES["basin_vertices"])
    assert [
        ingest_and_count(1, [[5.0]]),
        ingest_and_count(3, None),
        ingest_and_count(2, [[7.0]]),
    ] == [2, 0, 0]


def test_every_file_is_loaded_and_audited_once(spark, tmp_path, monkeypatch):
    def run():
        return stream_inbox_audit(spark, str(tmp_path), str(tmp_path / "out"))

    deliver(tmp_path, "inbox_files", TABLES["inbox_files"])
    interrupt_before_commit(monkeypatch, "inbox_audit", run)
    # The second workbook is deliberately truncated.
    contents = {
        20: build_summer_counts_workbook(),
        21: build_summer_counts_workbook()[:99],
    }
    workbooks = [
        {"file_id": i, "file_name": "b.xlsx", "content": c} for i, c in contents.items()
    ]
    deliver(tmp_path, "inbox_files", workbooks)
    assert_rows(
        run().drop("site_id"),
        [
            (0, "csv", "loaded", 5, 0),
            (1, "csv", "loaded", 2, 4),
            (2, "csv", "loaded", 1, 4),
            (6, "csv", "loaded", 0, 0),
            *((file_id, "csv", "rejected", 0, 0) for file_id in (3, 4, 5, 7, 8)),
            (9, "other", "ignored", 0, 0),
            (20, "xlsx", "loaded", 3, 0),
            (21, "xlsx", "rejected", 0, 0),
        ],
    )
    out = OutputFolder(spark, str(tmp_path / "out"))
    table_names = ("inbox_readings", "inbox_plankton", "inbox_quarantine")
    assert [AppendTable(out, name).read().count() for name in table_names] == [8, 3, 14]


def test_refresh_is_idempotent_and_writes_only_affected_years(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def run():
        return refresh_seasonal_weather(spark, awkward_dir, str(tmp_path))

    expected = run_reference_query("seasonal_weather", awkward_dir)
    interrupt_before_commit(monkeypatch, "seasonal_weather", run)
    assert_same_rows(run(), expected)
    assert_same_rows(run(), expected)
    folder = VersionedFolder(spark, str(tmp_path / "seasonal_weather"))
    assert len(list(Path(folder.path).glob("*/_manifest.json"))) == 2
    years = expected.period_end.map(lambda day: day.year)
    assert 0 < expected.refreshed.sum() < len(expected)
    assert folder.read().count() == years.isin(years[expected.refreshed]).sum()


@pytest.mark.parametrize(("job", "table"), STREAMS)
def test_stream_rejects_modified_file_and_accepts_empty_directory(
    spark, tmp_path, job, table
):
    def run(name):
        return job(spark, str(tmp_path / name), str(tmp_path / name / "out"))

    tables = {"basin_vertices": TABLES["basin_vertices"], table: TABLES[table][:2]}
    single_file = get_table_path(write_tables(tmp_path / "single", **tables), table)
    initial_df = run("single")
    assert_same_rows(run("single"), initial_df)
    pq.write_table(make_input_table(table, TABLES[table][:9]), single_file)
    with pytest.raises(InputChangedError, match=table):
        run("single")

    Path(get_table_path(str(tmp_path / "empty"), table)).mkdir(parents=True)
    deliver(tmp_path / "empty", "basin_vertices", TABLES["basin_vertices"])
    empty_df = run("empty")
    assert (empty_df.dtypes, empty_df.count()) == (initial_df.dtypes, 0)
    deliver(tmp_path / "empty", table, tables[table])
    assert_same_rows(run("empty"), initial_df)


def test_stream_rejects_changed_basin_polygons(spark, tmp_path):
    Path(get_table_path(str(tmp_path), "grid_slices")).mkdir()
    deliver(tmp_path, "basin_vertices", TABLES["basin_vertices"])
    stream_basin_weather(spark, str(tmp_path), str(tmp_path / "out"))
    deliver(tmp_path, "basin_vertices", make_ring(9, [(0, 0), (900, 0), (0, 900)]))
    with pytest.raises(InputChangedError, match="basin_vertices"):
        stream_basin_weather(spark, str(tmp_path), str(tmp_path / "out"))


@pytest.mark.parametrize(("job", "table"), STREAMS[:2])
def test_micro_batch_reads_and_writes_only_affected_partition(
    spark, tmp_path, monkeypatch, job, table
):
    def spy_read(folder, paths=None):
        df = original_read(folder, paths)
        partitions_read.append({Path(file).parent.name for file in df.inputFiles()})
        return df

    def make_readings(first_id, years):
        dates = (date(year, 7, 1) for year in years)
        return [
            dict(sample_id=i, obs_date=day, tp=1.0)
            for i, day in enumerate(dates, first_id)
        ]

    out = tmp_path / "out"
    original_read = VersionedFolder.read
    partitions_read = []
    deliver(tmp_path, table, make_readings(0, range(2000, 2010)))
    job(spark, str(tmp_path), str(out))
    old_files = set(out.rglob("*.parquet"))
    deliver(tmp_path, table, make_readings(100, [2004]))
    monkeypatch.setattr(VersionedFolder, "read", spy_read)
    assert job(spark, str(tmp_path), str(out)).count() == 10
    *batch_partitions, result_partitions = partitions_read
    assert set().union(*batch_partitions) == {"part=2004"} < result_partitions
    assert {file.parent.name for file in set(out.rglob("*.parquet")) - old_files} == {
        "part=2004"
    }


def test_batch_bytes_limits_micro_batch_size(spark, tmp_path):
    for row in TABLES["weather_daily"][:5]:
        deliver(tmp_path, "weather_daily", [row])
    stream_monthly_weather(spark, str(tmp_path), str(tmp_path / "out"), batch_bytes=100)
    assert len(list((tmp_path / "out" / "monthly_weather").glob("v*"))) == 5
