"""Incrementally ingest inbox files and write an audit row for each."""

import math
import uuid

from pyspark.sql import DataFrame, SparkSession

from tarn.operators.frames import aggregate, derive, union_all
from tarn.session import checkpoint
from tarn.sources.files import FileSystem
from tarn.sources.inbox import FILE_KIND_EXPR, list_inbox_folder
from tarn.sources.listing import add_file_content
from tarn.sources.observation_csv import (
    extract_valid_readings,
    parse_lines,
    get_rejected_lines,
)
from tarn.sources.store import OutputFolder
from tarn.sources.workbooks import merge_sheets, parse_workbooks, get_rejected_workbooks
from tarn.sources.yearly_tables import AppendTable
from tarn.streaming.feed import MAX_BATCH_BYTES, run_batches, stream_table

OUTCOME_EXPR = "CASE WHEN kind = 'other' THEN 'ignored' WHEN refused THEN 'rejected' ELSE 'loaded' END"


def _build_audit(
    files: DataFrame, loaded_dfs: list[DataFrame], quarantine: DataFrame
) -> DataFrame:
    events = union_all(
        [
            *(df.selectExpr("file_id", "'row' AS event") for df in loaded_dfs),
            quarantine.selectExpr(
                "file_id", "nvl2(line_no, 'bad line', 'bad file') AS event"
            ),
        ]
    )
    counts = aggregate(
        events,
        ["file_id"],
        n_rows="count_if(event = 'row')",
        n_rejected_lines="count_if(event = 'bad line')",
        refused="bool_or(event = 'bad file')",
    )
    file_kinds = files.selectExpr("file_id", "site_id", f"{FILE_KIND_EXPR} AS kind")
    return file_kinds.join(counts, "file_id", "left").selectExpr(
        *file_kinds.columns,
        f"{OUTCOME_EXPR} AS outcome",
        "coalesce(n_rows, 0) AS n_rows",
        "coalesce(n_rejected_lines, 0) AS n_rejected_lines",
    )


class _InboxTables:
    """The readings, plankton, quarantine and audit tables for an inbox."""

    def __init__(self, out: OutputFolder):
        self.readings = AppendTable(out, "inbox_readings")
        self.plankton = AppendTable(out, "inbox_plankton")
        self.quarantine = AppendTable(out, "inbox_quarantine")
        self.audit = AppendTable(out, "inbox_audit")

    def load(self, files: DataFrame, load_id: str) -> None:
        """Parse `files` and append to each table missing this load, writing the audit last."""
        lines = checkpoint(parse_lines(files))
        entries = checkpoint(parse_workbooks(files))
        loaded_dfs = [
            self.readings.append(extract_valid_readings(lines), load_id),
            self.plankton.append(merge_sheets(entries), load_id),
        ]
        rejects = get_rejected_lines(lines).unionByName(
            get_rejected_workbooks(entries), allowMissingColumns=True
        )
        self.audit.append(
            _build_audit(files, loaded_dfs, self.quarantine.append(rejects, load_id)),
            load_id,
        )


def stream_inbox_audit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Ingest each file's readings and rejected records exactly once, and return the audit table.

    The audit is written last and counts the rows actually stored. Files are read from the inbox
    table, or from `inbox_dir` if given, in which case the result also includes their `path`.
    """
    if inbox_dir:
        return load_inbox_folder(spark, inbox_dir, out_dir, batch_bytes)
    out = OutputFolder(spark, out_dir)
    tables = _InboxTables(out)

    def process_batch(files: DataFrame, batch_id: int) -> None:
        tables.load(files, f"batch {batch_id}")

    file_stream = stream_table(out, data_dir, "inbox_files", batch_bytes)
    return run_batches(file_stream, out, "inbox", process_batch, tables.audit).drop(
        "load_id"
    )


def load_inbox_folder(
    spark: SparkSession,
    inbox_dir: str,
    out_dir: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Ingest new files under `inbox_dir` and return the full audit table.

    A file stream would keep every file name on the driver and skip empty, hidden and overwritten
    files. Instead, tasks list the directory tree and an anti-join selects the new files, which are
    read in batches of about `batch_bytes`. A file whose size or modification time has changed is
    treated as new and gets a new ID. Each load records its file list first, so an interrupted load
    resumes with exactly the same files.
    """
    out = OutputFolder(spark, out_dir)
    out.pin("source_inbox_files", FileSystem(spark, inbox_dir).uri(inbox_dir))
    tables = _InboxTables(out)
    file_log = AppendTable(out, "inbox_deliveries")

    def complete_pending_load() -> None:
        if file_log.last_load != tables.audit.last_load:
            tables.load(
                add_file_content(file_log.last_rows(), inbox_dir), file_log.last_load
            )

    complete_pending_load()
    new_files = derive(
        list_inbox_folder(spark, inbox_dir),
        file_id="xxhash64(path, length, received_at)",
    )
    if file_log.exists():
        new_files = new_files.join(file_log.read(), "file_id", "left_anti")
    new_files = checkpoint(new_files)
    n_files, n_bytes = new_files.selectExpr(
        "count(*)", "coalesce(sum(length), 0)"
    ).first()
    # Run the first load even if there are no files, to initialize the table schemas.
    if n_files or not file_log.exists():
        n_loads = max(1, min(math.ceil(n_bytes / batch_bytes), n_files))
        for bucket in range(n_loads):
            file_log.append(
                new_files.filter(f"pmod(file_id, {n_loads}) = {bucket}"),
                uuid.uuid4().hex,
            )
            complete_pending_load()
    paths = file_log.read().select("file_id", "path")
    return tables.audit.read().drop("load_id").join(paths, "file_id")
