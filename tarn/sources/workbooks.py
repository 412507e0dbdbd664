"""Parse ecology workbooks (.xlsx), which contain one time series on each of three sheets."""

import io
import lzma
import math
import posixpath
import re
import struct
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Sequence
from datetime import date, timedelta
from functools import partial
from typing import IO
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tarn.operators.frames import aggregate, repartition_across_cores
from tarn.sources.inbox import filter_files_by_kind

# (variable name, column header, 1-based date column) for each sheet, in workbook order.
SHEET_LAYOUT = (
    ("pti", "PTI", 4),
    ("biovolume", "Biovolume_mm3_per_l", 4),
    ("cyano", "Cyano_biovol_mm3_per_l", 1),
)
EXCEL_EPOCH = date(1899, 12, 30)

ENTRY_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "site_id": pa.int64(),
        "var_name": pa.string(),
        "obs_date": pa.date32(),
        "reading": pa.float64(),
        "reason": pa.string(),
    }
)

# Raised by the zip, compression and XML layers for corrupt, encrypted or unsupported workbooks. Any
# other error, such as running out of memory, is not caused by the file and must fail the task.
CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    ElementTree.ParseError,
    EOFError,
    OSError,
    NotImplementedError,
    LookupError,
    OverflowError,
    ValueError,
)

Layout = Sequence[tuple[str, str, int]]
Cell = str | float | None
# (row number, cell values keyed by column number)
Row = tuple[int, dict[int, Cell]]


def _extract_text(element: ElementTree.Element) -> str:
    runs = [*element.iterfind("{*}t"), *element.iterfind("{*}r/{*}t")]
    return "".join(run.text or "" for run in runs)


def _cell_value(cell: ElementTree.Element, shared: list[str]) -> Cell:
    cell_type = cell.get("t", "n")
    raw_value = cell.findtext("{*}v")
    if cell_type == "inlineStr":
        return "".join(map(_extract_text, cell.iterfind("{*}is")))
    if not raw_value:
        return None
    if cell_type == "s":
        return shared[int(raw_value)]
    if cell_type == "d":
        return raw_value.partition("T")[0]
    return (
        float(raw_value)
        if cell_type == "n" and math.isfinite(float(raw_value))
        else raw_value
    )


def _parse_column_number(cell_ref: str) -> int:
    letters = cell_ref.rstrip("0123456789")
    return sum(
        (ord(letter) - ord("A") + 1) * 26**i
        for i, letter in enumerate(reversed(letters))
    )


def _elements(source: IO[bytes], name: str) -> Iterator[ElementTree.Element]:
    """Yield XML elements with the local name `name`, detaching each after use to free memory."""
    open_elements = []
    for event, element in ElementTree.iterparse(source, ("start", "end")):
        if event == "start":
            open_elements.append(element)
        elif open_elements.pop().tag.rpartition("}")[2] == name:
            yield element
            open_elements[-1].remove(element)


def _rows(elements: Iterable[ElementTree.Element], shared: list[str]) -> Iterator[Row]:
    """Yield a sheet's rows. Rows and cells without a reference take the next position."""
    row_no = 0
    for row in elements:
        row_no = int(row.get("r", row_no + 1))
        column = 0
        values = {}
        for cell in row.iterfind("{*}c"):
            column = _parse_column_number(cell.get("r", "")) or column + 1
            values[column] = _cell_value(cell, shared)
        yield row_no, values


def _iter_sheets(content: bytes) -> Iterator[Iterator[Row]]:
    """Yield sheets in workbook order, regardless of their file names in the archive."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    if any(member.flag_bits & 1 for member in archive.infolist()):
        raise ValueError("the workbook is encrypted")

    def read_elements(target: str, name: str) -> Iterator[ElementTree.Element]:
        member = posixpath.normpath(posixpath.join("/xl", target)).lstrip("/")
        return _elements(archive.open(member), name)

    relationships = list(read_elements("_rels/workbook.xml.rels", "Relationship"))
    targets = {rel.get("Id"): rel.get("Target", "") for rel in relationships}
    shared = [
        _extract_text(item)
        for rel in relationships
        if rel.get("Type", "").endswith("/sharedStrings")
        for item in read_elements(targets[rel.get("Id")], "si")
    ]
    for sheet in read_elements("workbook.xml", "sheet"):
        (rel_id,) = (value for name, value in sheet.items() if name.endswith("}id"))
        yield _rows(read_elements(targets[rel_id], "row"), shared)


def _parse_date(value: Cell) -> date | None:
    try:
        if isinstance(value, float):
            return EXCEL_EPOCH + timedelta(days=math.floor(value))
        return (
            date.fromisoformat(value)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", value or "")
            else None
        )
    except (ValueError, OverflowError):
        return None


def _iter_entries(content: bytes | None, layout: Layout) -> Iterator[dict]:
    if not content:
        raise ValueError("empty file")
    sheets = _iter_sheets(content)
    for name, header, date_column in layout:
        rows = next(sheets, iter(()))
        row_no, headers = next(rows, (1, {}))
        columns = [
            column for column, text in headers.items() if row_no == 1 and text == header
        ]
        if not columns:
            raise ValueError(f"no sheet with a column {header} in its place")
        for _, row in rows:
            if obs_date := _parse_date(row.get(date_column)):
                value = row.get(min(columns))
                reading = value if isinstance(value, float) else None
                yield {"var_name": name, "obs_date": obs_date, "reading": reading}


def _parse_batches(
    layout: Layout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for index in range(batch.num_rows):
            (file,) = batch.slice(index, 1).to_pylist()
            try:
                entries = list(_iter_entries(file.pop("content"), layout))
            except CORRUPT_WORKBOOK_ERRORS as error:
                entries = [{"reason": f"{type(error).__name__}: {error}"}]
            yield pa.RecordBatch.from_pylist(
                [file | entry for entry in entries], ENTRY_SCHEMA
            )


def parse_workbooks(files: DataFrame, layout: Layout = SHEET_LAYOUT) -> DataFrame:
    """Parse inbox workbooks into one row per dated sheet row, or one `reason` row if rejected."""
    workbooks = filter_files_by_kind(files, "xlsx").select(
        "file_id", "site_id", "content"
    )
    parse = partial(_parse_batches, layout)
    return repartition_across_cores(workbooks, ["file_id"]).mapInArrow(
        parse, from_arrow_schema(ENTRY_SCHEMA)
    )


def merge_sheets(entries: DataFrame, layout: Layout = SHEET_LAYOUT) -> DataFrame:
    """Pivot entries from all sheets to one row per workbook and date, averaging each variable."""
    means = {
        name: f"avg(if(var_name = '{name}', reading, NULL))" for name, _, _ in layout
    }
    return aggregate(
        entries.where("reason IS NULL"), ["file_id", "site_id", "obs_date"], **means
    )


def get_rejected_workbooks(entries: DataFrame) -> DataFrame:
    """Return the workbooks that failed to parse, with their rejection reasons."""
    return entries.where("reason IS NOT NULL").select("file_id", "site_id", "reason")
