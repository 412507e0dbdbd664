"""Tests for the command-line interface and the scalability of physical plans."""

import re
from pathlib import Path

import pytest

from tarn.cli import main
from tarn.jobs import JOBS
from tarn.sources.store import OutputFolder


def capture_physical_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_scans_are_pruned_and_readings_aggregated_before_first_shuffle(
    spark, tiny_dir, capsys
):
    plan = capture_physical_plan(JOBS["weather_thresholds"](spark, tiny_dir), capsys)
    assert "GreaterThanOrEqual(obs_date,1980-01-01)" in plan
    assert "struct<site_id:bigint,obs_date:date,rr:double,wind:double>" in plan
    operators = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    assert operators[operators.index("Exchange") - 1] == "HashAggregate"


def test_cli_runs_job_with_options(spark, tiny_dir, tmp_path):
    dir_args = ["--data-dir", tiny_dir, "--out-dir", str(tmp_path)]
    main(JOBS, ["weather_histograms", *dir_args, "--bins", "4"])
    result = OutputFolder(spark, str(tmp_path)).read("results/weather_histograms")
    assert {row.bin_no for row in result.collect()} == {1, 2, 3, 4}


def test_documentation_lists_every_job():
    page = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(encoding="utf-8")
    assert re.findall(r"^- `(\w+)`", page, re.MULTILINE) == list(JOBS)


def test_cli_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(JOBS, ["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())
