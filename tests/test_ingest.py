"""File ingestion: loading, quarantining invalid input and precedence of corrections."""

from datetime import date, datetime

import pyarrow as pa
import pytest

from tarn.plans import ingest
from tarn.sources import workbooks
from tarn.sources.inbox import read_inbox_folder
from tarn.sources.store import OutputFolder
from tarn.sources.tables import read_table
from tarn.sources.yearly_tables import KeyedTable
from tests.support import assert_rows, write_tables
from tests.workbook_files import HEADERS, build_summer_counts_workbook, build_workbook

JULY_COUNTS = [
    (date(2017, 7, 1), 2.5, None, 0.25),
    (date(2017, 7, 2), None, None, None),
    (date(2017, 7, 3), None, None, None),
]


def test_bad_csv_files_and_lines_are_quarantined_with_a_reason(
    spark, awkward_dir, tmp_path
):
    readings_df = ingest.ingest_observation_csv(spark, awkward_dir, str(tmp_path))
    august = date(2000, 8, 1)
    leap_day = date(2000, 2, 29)
    assert_rows(
        readings_df.drop("site_id"),
        [
            (0, 2, august, "TP", 1.5),
            (0, 2, august, "Colour", -2),
            (0, 5, august, "TP", 3),
            (0, 5, august, "colour", 4),
            (0, 5, august, "Colour", 5),
            (1, 2, august, "TP", 7),
            (1, 3, august, "TP", 7),
            (2, 2, leap_day, "Cyano_biovol_mm3_per_l", 0.12),
        ],
    )
    quarantine_df = OutputFolder(spark, str(tmp_path)).read("csv_quarantine")
    assert_rows(
        quarantine_df.select("file_id", "line_no", "reason"),
        [
            (1, 4, "not a date"),
            (1, 5, "not a date"),
            (1, 6, "not a number"),
            (1, 7, "not a number"),
            (2, 3, "wrong number of fields"),
            (2, 4, "wrong number of fields"),
            (2, 5, "not a date"),
            (2, 6, "not a number"),
            (3, None, "repeated column name"),
            (4, None, "first column is not Date"),
            (5, None, "not UTF-8"),
            (7, None, "empty file"),
            (8, None, "empty file"),
        ],
    )


def test_workbooks_are_merged_by_date_and_invalid_files_quarantined(spark, tmp_path):
    # The malformed files are synthetic test data.
    contents = [
        build_summer_counts_workbook(shared_text=True),
        build_summer_counts_workbook(shared_text=False),
        build_workbook([[header] for header in HEADERS]),
        build_workbook([[HEADERS[0], [1, None, None, 42917]], [HEADERS[1]]]),
        build_workbook([[header] for header in reversed(HEADERS)]),
        build_summer_counts_workbook()[:200],
        b"",
        None,
    ]
    files = [{"file_name": "counts.XLSX", "content": content} for content in contents]
    out = OutputFolder(spark, str(tmp_path / "out"))
    data_dir = write_tables(tmp_path, inbox_files=files)
    loaded_df = ingest.ingest_ecology_workbooks(spark, data_dir, out.path)
    assert_rows(
        loaded_df, [(file_id, 1, *row) for file_id in (0, 1) for row in JULY_COUNTS]
    )
    reasons = {
        row.file_id: row.reason for row in out.read("workbook_quarantine").collect()
    }
    assert sorted(reasons) == [3, 4, 5, 6, 7]
    assert "Cyano_biovol_mm3_per_l" in reasons[3] and "PTI" in reasons[4]


def test_ingests_files_from_per_site_directories(spark, tmp_path):
    site_dir = tmp_path / "5000000001"
    site_dir.mkdir()
    (site_dir / "chemistry.csv").write_text("Date,TP\n21.11.11.,12\n")
    (site_dir / "counts.xlsx").write_bytes(build_summer_counts_workbook())
    readings_df = ingest.ingest_observation_csv(
        spark, "unused", inbox_dir=str(tmp_path)
    )
    assert_rows(
        readings_df.drop("file_id"), [(5000000001, 2, date(2011, 11, 21), "TP", 12)]
    )
    counts_df = ingest.ingest_ecology_workbooks(
        spark, "unused", inbox_dir=str(tmp_path)
    )
    assert_rows(counts_df.drop("file_id", "site_id"), JULY_COUNTS)


def test_empty_and_hidden_files_are_loaded_or_quarantined(spark, tmp_path):
    inbox = tmp_path / "in box"
    out = OutputFolder(spark, str(tmp_path / "out"))
    names = [
        "1/a b.csv",
        "1/_b å%20.csv",
        "1/.c.csv",
        "_old/2/d.csv",
        "_site=3/e f.csv",
    ]
    files = {
        name: f"Date,TP\n2011-11-21,{i}\n".encode() for i, name in enumerate(names)
    }
    files |= {
        "1/empty.csv": b"",
        "1/empty.xlsx": b"",
        "1/_counts.xlsx": build_summer_counts_workbook(),
    }
    for name, content in files.items():
        (inbox / name).parent.mkdir(parents=True, exist_ok=True)
        (inbox / name).write_bytes(content)
    readings_df = ingest.ingest_observation_csv(spark, "unused", out.path, str(inbox))
    assert_rows(
        readings_df.select("site_id", "reading"), zip([1, 1, 1, 2, 3], range(5))
    )
    assert_rows(
        out.read("csv_quarantine").select("site_id", "reason"), [(1, "empty file")]
    )
    counts_df = ingest.ingest_ecology_workbooks(spark, "unused", out.path, str(inbox))
    assert_rows(counts_df.drop("file_id", "site_id"), JULY_COUNTS)
    assert_rows(
        out.read("workbook_quarantine").select("reason"), [("ValueError: empty file",)]
    )


def test_driver_makes_no_py4j_calls_per_inbox_file(spark, tmp_path, monkeypatch):
    def count_py4j_calls(n_sites):
        for site in range(n_sites):
            site_dir = tmp_path / str(n_sites) / "_2018" / str(site)
            site_dir.mkdir(parents=True)
            for name in ("_SUCCESS", ".hidden.csv", "empty.csv", "full.csv"):
                (site_dir / name).write_bytes(b"Date" * (name == "full.csv"))
        calls.clear()
        files_df = read_inbox_folder(spark, str(tmp_path / str(n_sites)))
        totals_df = files_df.selectExpr(
            "count(DISTINCT file_id)", "sum(length(content))", "max(site_id)"
        )
        assert tuple(totals_df.first()) == (4 * n_sites, 4 * n_sites, n_sites - 1)
        return sum(command.startswith("c") for command in calls)

    client = spark.sparkContext._gateway._gateway_client
    calls = []
    send = client.send_command
    monkeypatch.setattr(
        client, "send_command", lambda c, **kwargs: calls.append(c) or send(c, **kwargs)
    )
    assert count_py4j_calls(2) + 50 > count_py4j_calls(300)


def parse_without_spark(contents):
    batch = pa.record_batch({"file_id": range(len(contents)), "content": contents})
    return list(workbooks._parse_batches(workbooks.SHEET_LAYOUT, [batch]))


def test_single_byte_corruption_does_not_fail_task():
    # Corrupt each byte of a synthetic workbook in turn.
    content = build_summer_counts_workbook()
    corrupted = [
        content[:i] + bytes([byte ^ 0x55]) + content[i + 1 :]
        for i, byte in enumerate(content)
    ]
    assert len(parse_without_spark(corrupted)) == len(content)


def test_memory_error_fails_task_instead_of_quarantining_workbook(monkeypatch):
    def raise_memory_error(*_):
        raise MemoryError

    monkeypatch.setattr(workbooks, "_cell_value", raise_memory_error)
    with pytest.raises(MemoryError):
        parse_without_spark([build_summer_counts_workbook()])


def test_merges_are_order_independent_and_idempotent(spark, tmp_path):
    def make_inbox_file(day, content):
        return {
            "file_name": "a.csv",
            "received_at": datetime(2018, 1, day),
            "content": content,
        }

    data_dir = write_tables(
        tmp_path,
        lake_samples=[{"obs_date": date(2017, 7, 1), "tp": 1.0, "toc": 2.0}],
        inbox_files=[
            make_inbox_file(9, b"Date,TP,TOC\n2017-07-01,10,\n2017-07-01,11,\n"),
            make_inbox_file(2, b"Date,TP,SS\n2017-07-01,20,21\n"),
            make_inbox_file(2, b"Date,SS\n2017-07-01,31\n"),
        ],
    )
    samples_df, files_df = (
        read_table(spark, data_dir, name) for name in ("lake_samples", "inbox_files")
    )
    for order in ((0, 1, 2), (2, 1, 0, 1)):
        table = KeyedTable(
            OutputFolder(spark), "observations", ingest.OBSERVATION_KEYS, "obs_date"
        )
        table.upsert(ingest.initial_observations(samples_df))
        for file_id in order:
            ingest.merge_files(table, files_df.filter(f"file_id = {file_id}"))
        assert_rows(
            table.read().select("var_name", "reading", "file_id"),
            [("tp", 11, 0), ("toc", 2, None), ("ss", 31, 2)],
        )
