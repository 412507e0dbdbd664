"""Parser for incoming lake observation CSV files: a `Date` column, then one column per variable.

Spark's CSV reader requires the same header in every file and does not expose line numbers. These
files have varying columns and rejected lines must be traceable, so they are parsed with SQL
expressions instead.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tarn.functions.numbers import literal
from tarn.operators.frames import derive, repartition_across_cores
from tarn.sources.inbox import filter_files_by_kind

# Regex for each accepted date format, mapped to the replacement that normalises it to yyyy-MM-dd.
DATE_FORMATS = {
    r"^(\d{4})-(\d\d)-(\d\d)\z": "$1-$2-$3",
    r"^(\d\d)/(\d\d)/(\d{4})\z": "$3-$2-$1",
    r"^(\d\d)\.(\d\d)\.(\d\d)\.\z": "20$3-$2-$1",
}
NUMBER_OR_BLANK_PATTERN = r"^(-?\d+(\.\d+)?)?\z"
BOM_PATTERN = r"^\x{FEFF}"
LINE_END_PATTERN = r"\r?\n|\r\z"
# Columns that need unit conversion: source name -> (stored name, divisor).
UNIT_CONVERSIONS = {"Cyano_biovol_mm3_per_m3": ("Cyano_biovol_mm3_per_l", 1000)}

FILE_COLUMNS = ["file_id", "site_id", "received_at"]
FILE_REJECT_REASON_EXPR = """CASE
    WHEN n_bytes = 0 THEN 'empty file'
    WHEN lines IS NULL THEN 'not UTF-8'
    WHEN get(header, 0) != 'Date' THEN 'first column is not Date'
    WHEN array_contains(header, '') THEN 'unnamed column'
    WHEN size(array_distinct(header)) < size(header) THEN 'repeated column name'
END"""
LINE_REJECT_REASON_EXPR = f"""CASE
    WHEN line_no IS NULL THEN reason
    WHEN size(fields) != size(header) THEN 'wrong number of fields'
    WHEN obs_date IS NULL OR year(obs_date) = 0 THEN 'not a date'
    WHEN NOT forall(slice(fields, 2, size(fields)), f -> f RLIKE {literal(NUMBER_OR_BLANK_PATTERN)})
        THEN 'not a number'
END"""


def _fields(line_expr: str) -> str:
    return f"split(trim({line_expr}), ' *, *')"


def _parse_date_expr(text_expr: str, formats: Mapping[str, str]) -> str:
    when_clauses = " ".join(
        f"WHEN {text_expr} RLIKE {literal(pattern)} "
        f"THEN regexp_replace({text_expr}, {literal(pattern)}, {literal(replacement)})"
        for pattern, replacement in formats.items()
    )
    return f"try_cast(CASE {when_clauses} END AS date)"


def _explode_numbered_lines(files_df: DataFrame) -> DataFrame:
    text_expr = f"regexp_replace(try_validate_utf8(string(content)), {literal(BOM_PATTERN)}, '')"
    split_df = filter_files_by_kind(files_df, "csv").selectExpr(
        *FILE_COLUMNS,
        "coalesce(length(content), 0) AS n_bytes",
        f"split({text_expr}, {literal(LINE_END_PATTERN)}) AS lines",
    )
    validated_df = derive(
        derive(split_df, header=_fields("get(lines, 0)")),
        reason=FILE_REJECT_REASON_EXPR,
    )
    accepted_lines_expr = "if(reason IS NULL, lines, NULL)"
    lines_df = validated_df.selectExpr(
        *FILE_COLUMNS,
        "header",
        "reason",
        f"posexplode_outer({accepted_lines_expr}) AS (i, line)",
    )
    data_lines_df = lines_df.filter("i IS NULL OR (i > 0 AND trim(line) != '')")
    return derive(data_lines_df, line_no="i + 1").drop("i")


def parse_lines(
    files_df: DataFrame, date_formats: Mapping[str, str] = DATE_FORMATS
) -> DataFrame:
    """Parse inbox CSV files into one row per non-blank data line, with a `reason` if rejected.

    A file-level rejection produces a single row with a NULL `line_no`. Lines are repartitioned
    before validation so that one large file does not cause a straggler task.
    """
    lines_df = derive(
        repartition_across_cores(
            _explode_numbered_lines(files_df), ["file_id", "line_no"]
        ),
        fields=_fields("line"),
    )
    return derive(
        derive(lines_df, obs_date=_parse_date_expr("get(fields, 0)", date_formats)),
        reason=LINE_REJECT_REASON_EXPR,
    )


def extract_valid_readings(lines_df: DataFrame) -> DataFrame:
    """Unpivot valid lines to one row per non-empty reading and apply unit conversions."""
    long_df = lines_df.filter("reason IS NULL").selectExpr(
        *FILE_COLUMNS,
        "line_no",
        "obs_date",
        "inline(arrays_zip(header, fields)) AS (name, field)",
    )
    rename_clauses = " ".join(
        f"WHEN '{old}' THEN '{new}'" for old, (new, _) in UNIT_CONVERSIONS.items()
    )
    divisor_clauses = " ".join(
        f"WHEN '{old}' THEN {divisor}" for old, (_, divisor) in UNIT_CONVERSIONS.items()
    )
    return long_df.filter("name != 'Date' AND field != ''").selectExpr(
        *FILE_COLUMNS,
        "line_no",
        "obs_date",
        f"CASE name {rename_clauses} ELSE name END AS var_name",
        f"try_cast(field AS double) / CASE name {divisor_clauses} ELSE 1 END AS reading",
    )


def get_rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return the rejected files and lines with their rejection reasons."""
    rejected_df = lines_df.filter("reason IS NOT NULL")
    return rejected_df.select("file_id", "site_id", "line_no", "line", "reason")
