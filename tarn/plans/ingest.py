"""Ingest inbox files and upsert their corrections into the lake observations table."""

from pyspark.sql import DataFrame, SparkSession

from tarn.operators.align import daily_means
from tarn.operators.frames import derive, latest_per_key, to_long
from tarn.plans.lakes import SITE_KEYS, SITE_DAY_KEYS
from tarn.session import checkpoint
from tarn.sources.inbox import read_inbox_folder
from tarn.sources.observation_csv import (
    extract_valid_readings,
    parse_lines,
    get_rejected_lines,
)
from tarn.sources.store import OutputFolder
from tarn.sources.tables import read_table
from tarn.sources.workbooks import merge_sheets, parse_workbooks, get_rejected_workbooks
from tarn.sources.yearly_tables import KeyedTable, get_month_ranges

# Maps chemistry headers in the source files to stored variable names.
CHEMISTRY_HEADERS = {
    "colour": "colour",
    "chl-a": "chla",
    "TP": "tp",
    "SS_min": "ss_min",
    "SS": "ss",
    "TOC": "toc",
    "TDP": "tdp",
}
OBSERVATION_KEYS = [*SITE_DAY_KEYS, "var_name"]
# For duplicate keys, keep the highest-ranked row by these columns; rows with no file rank lowest.
PRECEDENCE_COLUMNS = {
    "received_at": "timestamp_ntz",
    "file_id": "bigint",
    "line_no": "int",
}


def read_inbox(spark: SparkSession, data_dir: str, inbox_dir: str | None) -> DataFrame:
    """Read incoming files from `inbox_dir` if provided, otherwise from the inbox table."""
    if inbox_dir:
        return read_inbox_folder(spark, inbox_dir)
    return read_table(spark, data_dir, "inbox_files")


def ingest_observation_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Ingest readings from CSV files and quarantine invalid files and lines with a reason.

    Files are read from `inbox_dir` if provided, otherwise from the inbox table.
    """
    parsed_lines = checkpoint(parse_lines(read_inbox(spark, data_dir, inbox_dir)))
    output = OutputFolder(spark, out_dir)
    output.write("csv_quarantine", get_rejected_lines(parsed_lines))
    return output.save(
        "csv_readings", extract_valid_readings(parsed_lines).drop("received_at")
    )


def ingest_ecology_workbooks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Ingest plankton counts by date from workbooks and quarantine unreadable workbooks.

    Files are read from `inbox_dir` if provided, otherwise from the inbox table.
    """
    parsed_entries = checkpoint(parse_workbooks(read_inbox(spark, data_dir, inbox_dir)))
    output = OutputFolder(spark, out_dir)
    output.write("workbook_quarantine", get_rejected_workbooks(parsed_entries))
    return output.save("workbook_readings", merge_sheets(parsed_entries))


def initial_observations(samples: DataFrame) -> DataFrame:
    """Build the observation table's initial load: daily means, excluding waterworks samples."""
    variables = list(CHEMISTRY_HEADERS.values())
    daily = daily_means(
        samples.filter("provider != 'waterworks'"), SITE_KEYS, variables
    )
    readings = to_long(daily, SITE_DAY_KEYS, variables, value="reading").filter(
        "reading IS NOT NULL"
    )
    return derive(
        readings,
        **{
            name: f"CAST(NULL AS {dtype})" for name, dtype in PRECEDENCE_COLUMNS.items()
        },
    )


def filter_superseding_readings(incoming: DataFrame, table: KeyedTable) -> DataFrame:
    """Return `incoming` readings that are new or take precedence over the stored ones.

    Only the months present in `incoming` are read from `table`.
    """
    rank_expr = f"struct({', '.join(PRECEDENCE_COLUMNS)})"
    stored = table.read(get_month_ranges(incoming))
    stored_ranks = stored.filter("file_id IS NOT NULL").selectExpr(
        *OBSERVATION_KEYS, f"{rank_expr} AS held"
    )
    updates = incoming.join(stored_ranks, OBSERVATION_KEYS, "left").filter(
        f"held IS NULL OR {rank_expr} > held"
    )
    return updates.select(*stored.columns)


def merge_files(table: KeyedTable, files: DataFrame) -> None:
    """Upsert chemistry readings from `files` that are new or supersede the stored ones.

    Each stored reading tracks its source, so the merge is idempotent and independent of file order.
    """
    when_clauses = " ".join(
        f"WHEN '{header}' THEN '{name}'" for header, name in CHEMISTRY_HEADERS.items()
    )
    readings = derive(
        extract_valid_readings(parse_lines(files)),
        var_name=f"CASE var_name {when_clauses} END",
    )
    incoming = latest_per_key(
        readings.filter("var_name IS NOT NULL"),
        OBSERVATION_KEYS,
        list(PRECEDENCE_COLUMNS),
    )
    table.upsert(filter_superseding_readings(checkpoint(incoming), table))


def upsert_lake_observations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Upsert corrections from inbox files, keeping one reading per site, day and variable.

    The first run initialises the table from the lake samples; later runs only merge the inbox.
    """
    table = KeyedTable(
        OutputFolder(spark, out_dir), "lake_observations", OBSERVATION_KEYS, "obs_date"
    )
    if not table.exists():
        table.upsert(initial_observations(read_table(spark, data_dir, "lake_samples")))
    merge_files(table, read_inbox(spark, data_dir, inbox_dir))
    return table.read().select(*OBSERVATION_KEYS, "reading", "file_id")
