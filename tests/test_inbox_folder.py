"""Incremental inbox ingestion: each file version is loaded exactly once, even if a run fails."""

import pytest

from tarn.sources.listing import list_folder, add_file_content
from tarn.sources.store import InputChangedError, OutputFolder
from tarn.sources.yearly_tables import AppendTable
from tarn.streaming.inbox import load_inbox_folder, stream_inbox_audit
from tests.support import assert_rows, interrupt_before_commit
from tests.workbook_files import build_summer_counts_workbook

ONE_READING = b"Date,TP\n2017-07-01,10\n"
TWO_READINGS = b"Date,TP,TOC\n2017-07-01,11,5\n"


def deliver(inbox, files):
    for name, content in files.items():
        (inbox / name).parent.mkdir(parents=True, exist_ok=True)
        (inbox / name).write_bytes(content)


def select_outcomes(audit_df):
    name_expr = "substring_index(path, '/', -1) AS name"
    return audit_df.selectExpr(name_expr, "site_id", "outcome", "n_rows")


@pytest.mark.parametrize("stopped_at", ["inbox_deliveries", "inbox_quarantine"])
def test_new_and_replaced_files_are_loaded_once(
    spark, tmp_path, monkeypatch, stopped_at
):
    def run():
        return stream_inbox_audit(spark, "unused", out.path, inbox_dir=str(inbox))

    inbox = tmp_path / "in box"
    out = OutputFolder(spark, str(tmp_path / "out"))
    deliver(inbox, {"7/a.csv": ONE_READING, "7/.empty.csv": b"", "_SUCCESS": b""})
    run()
    deliver(
        inbox,
        {"2018/8/b.xlsx": build_summer_counts_workbook(), "7/a.csv": TWO_READINGS},
    )
    interrupt_before_commit(monkeypatch, stopped_at, run)
    deliver(inbox, {"9/late.csv": ONE_READING})
    expected = [
        ("a.csv", 7, "loaded", 1),
        ("a.csv", 7, "loaded", 2),
        (".empty.csv", 7, "rejected", 0),
        ("_SUCCESS", None, "ignored", 0),
        ("b.xlsx", 8, "loaded", 3),
        ("late.csv", 9, "loaded", 1),
    ]
    assert_rows(select_outcomes(run()), expected)
    output_paths = sorted((tmp_path / "out").rglob("*"))
    assert_rows(select_outcomes(run()), expected)
    assert sorted((tmp_path / "out").rglob("*")) == output_paths
    table_names = ("inbox_readings", "inbox_plankton")
    assert [AppendTable(out, name).read().count() for name in table_names] == [4, 3]


def test_backlog_is_loaded_in_multiple_batches(spark, tmp_path):
    deliver(tmp_path / "in", {f"{site}/a.csv": ONE_READING for site in range(40)})
    out = OutputFolder(spark, str(tmp_path / "out"))
    audit_df = load_inbox_folder(
        spark, str(tmp_path / "in"), out.path, 20 * len(ONE_READING)
    )
    assert_rows(
        select_outcomes(audit_df), [("a.csv", site, "loaded", 1) for site in range(40)]
    )
    assert (
        AppendTable(out, "inbox_readings").read().select("load_id").distinct().count()
        == 2
    )


def test_empty_inbox_returns_empty_audit_and_changed_inbox_path_raises(spark, tmp_path):
    (tmp_path / "in").mkdir()
    assert load_inbox_folder(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    ).isEmpty()
    with pytest.raises(InputChangedError):
        load_inbox_folder(spark, str(tmp_path), str(tmp_path / "out"))


def test_file_deleted_after_listing_has_null_content(spark, tmp_path):
    deliver(tmp_path, {"kept.csv": ONE_READING, "withdrawn.csv": TWO_READINGS})
    listing_df = list_folder(spark, str(tmp_path))
    (tmp_path / "withdrawn.csv").unlink()
    content_df = add_file_content(listing_df, str(tmp_path)).select("length", "content")
    assert_rows(
        content_df, [(len(ONE_READING), ONE_READING), (len(TWO_READINGS), None)]
    )
