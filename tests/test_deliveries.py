"""Tests that incremental seasonal matrix loads match a full rebuild from corrected sample tables."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from tarn.plans.deliveries import deliveries_to_seasonal_matrix
from tarn.sources.store import OutputFolder
from tarn.sources.tables import get_table_path
from tarn.sources.yearly_tables import KeyedTable
from tests import plain
from tests.awkward import CONSTANT, LONG, NO_WEATHER, make_edge_case_tables
from tests.support import (
    assert_rows,
    assert_same_rows,
    make_input_table,
    interrupt_before_commit,
    write_tables,
)
from tests.workbook_files import build_summer_counts_workbook


def make_delivery(file_id, site, day, content, file_name="a.csv"):
    received_at = datetime(2018, 1, day)
    record = dict(file_id=file_id, file_name=file_name, content=content)
    return record | dict(site_id=site, received_at=received_at)


# Synthetic test data, including the corruption in the last two files.
DELIVERED_FILES = [
    make_delivery(1, CONSTANT, 9, b"Date,TP,chl-a\n2010-06-01,70,\n2010-06-01,80,\n"),
    make_delivery(
        2, CONSTANT, 2, b"Date,TP,chl-a,colour\n2010-06-01,1,33,\n2013-06-01,,,44\n"
    ),
    make_delivery(3, CONSTANT, 2, b"Date,Colour\n2010-06-01,55\n"),
    make_delivery(4, NO_WEATHER, 2, b"Date,TP\n2000-06-01,5\n"),
    make_delivery(5, LONG, 5, build_summer_counts_workbook(), "a.xlsx"),
    make_delivery(
        6, LONG, 5, b"Date,Cyano_biovol_mm3_per_m3\n2017-07-01,900\nnever,1\n"
    ),
    make_delivery(7, LONG, 5, build_summer_counts_workbook()[:50], "a.xlsx"),
]
JUNE = date(2010, 6, 1)
LATER_JUNE = date(2013, 6, 1)
JULY = date(2017, 7, 1)
CORRECTIONS = [
    ("lake_samples", CONSTANT, JUNE, {"tp": 80.0, "chla": 33.0}),
    ("lake_samples", CONSTANT, LATER_JUNE, {"colour": 44.0}),
    ("ecology_samples", LONG, JULY, {"pti": 2.5, "cyano": 0.9}),
]


@pytest.fixture
def tables():
    tables = make_edge_case_tables()
    tables["weather_daily"] += [
        dict(site_id=site, obs_date=day) for _, site, day, _ in CORRECTIONS
    ]
    tables["lake_samples"] += [dict(site_id=CONSTANT, obs_date=JUNE, tp=3.0)] * 2
    return tables


def recompute_seasons(tables, data_dir):
    for name, site, day, values in CORRECTIONS:
        nulls, key = dict.fromkeys(values), dict(site_id=site, obs_date=day)
        existing_rows = [
            row | nulls if key.items() <= row.items() else row for row in tables[name]
        ]
        tables[name] = [*existing_rows, key | values]
    first_waterworks_sample = dict(
        site_id=CONSTANT, obs_date=JUNE, provider="waterworks", colour=55.0
    )
    tables["lake_samples"].append(first_waterworks_sample)
    return plain.concat_sites(plain.seasons(write_tables(data_dir, **tables)))


def test_late_duplicate_and_interrupted_deliveries_match_full_rebuild(
    spark, tables, tmp_path, monkeypatch
):
    def ingest(files=DELIVERED_FILES):
        pq.write_table(
            make_input_table("inbox_files", files),
            get_table_path(data_dir, "inbox_files"),
        )
        return deliveries_to_seasonal_matrix(spark, data_dir, out.path)

    data_dir = write_tables(tmp_path, **tables)
    out = OutputFolder(spark, str(tmp_path / "out"))
    batches, original_upsert = [], KeyedTable.upsert
    monkeypatch.setattr(
        KeyedTable,
        "upsert",
        lambda table, df: batches.append(df) or original_upsert(table, df),
    )
    ingest(DELIVERED_FILES[:1])
    assert {row.period_end.year for row in out.read("corrected_seasons").collect()} == {
        2010,
        2011,
    }
    upserted_keys = batches[1].selectExpr("site_id", "date_format(period_end, 'yy-MM')")
    affected_periods = ["10-07", "10-10", "11-01", "11-04", "11-07", "11-10"]
    assert_rows(upserted_keys, [(CONSTANT, month) for month in affected_periods])

    interrupt_before_commit(monkeypatch, "delivered_readings", ingest)
    expected = recompute_seasons(tables, tmp_path / "rebuilt")
    assert_same_rows(ingest(DELIVERED_FILES[1:]), expected)
    version_path = out.location("corrected_seasons")
    assert_same_rows(ingest(), expected)
    assert out.location("corrected_seasons") == version_path
    assert_rows(
        out.read("delivery_quarantine").select("file_id", "line_no"),
        [(6, 3), (7, None)],
    )
