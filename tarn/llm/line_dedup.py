"""Remove duplicate runs of lines using winnowing, implemented entirely in Spark SQL.

A window starts at every line and ends once it reaches `min_lines` lines or `min_bytes`, so a
single-line paragraph forms its own window. The minimum line hash in a window is its fingerprint.
Duplicate runs select the same fingerprint, so none are missed. Positions that share a fingerprint
are extended in both directions, and all but the earliest of the matching extensions are removed.
Short lines are also counted by frequency to distinguish boilerplate from chance repetition.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tarn.llm.expressions import (
    DOCUMENT_KEY_EXPR,
    let,
    merge_spans,
    map_gaps,
    total_length,
    with_group_totals,
)
from tarn.operators.frames import derive
from tarn.session import checkpoint

LINES_EXPR = r"split(text, '\n')"
NON_BLANK_LINES_EXPR = rf"""filter(
    transform(transform({LINES_EXPR}, line -> btrim(line, ' \t\r')), (line, line_no) ->
        named_struct('line_no', line_no, 'hash', xxhash64(line), 'n_bytes', octet_length(line))),
    l -> l.n_bytes > 0)"""


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 3, min_bytes: int = 20, min_count: int = 10
) -> DataFrame:
    """Remove duplicate runs of one or more lines from `text`, keeping the first occurrence.

    A duplicate run is removed if it has at least `min_lines` lines or `min_bytes` bytes, if it is a
    line that occurs at least `min_count` times overall, or if both occurrences are entire texts.

    Occurrences are ordered by `doc_id`, then by position in the text. They may overlap and are
    detected on the original input. Lines are trimmed before comparison. Blank lines are ignored
    and only removed from inside a run. `removed` lists the runs as zero-based [`start`, `end`) line
    ranges, and `n_lines_removed` is their total length. Existing columns with these names are
    overwritten; all others are kept.

    Every row is returned, regardless of length. Null and empty texts are unchanged, and a text with
    all lines removed becomes empty. Repeated rows are not treated as duplicates of each other. Null
    ids sort first, and different texts with the same id are ordered by hash. An empty input
    produces an empty result.
    """
    if min(min_lines, min_bytes, min_count) < 1:
        raise ValueError("min_lines, min_bytes and min_count must be positive")
    fingerprints = compute_fingerprints(docs, min_lines, min_bytes)
    shared = with_group_totals(
        fingerprints, "fingerprint", "document", "n > 1", n="count(*)"
    )
    extended = _extend_matches(shared, min_lines, min_bytes)
    candidates = checkpoint(
        extended.unionByName(_short_line_runs(docs, min_bytes, min_count))
    )
    position = "struct(document, start)"
    agg_exprs = {
        "first": f"min({position})",
        "last": f"max({position})",
        "n": "count(*)",
    }
    is_repeated = "first < last AND n >= run.min_count"
    matches = with_group_totals(candidates, "run", "document", is_repeated, **agg_exprs)
    runs = merge_spans(matches.filter(f"{position} > first"), ["document"])

    rows = docs.selectExpr("struct(*) AS row", DOCUMENT_KEY_EXPR).join(
        runs, "document", "left"
    )
    rows = derive(rows, text="row.text", removed="coalesce(removed, array())")
    retained_slices = map_gaps(
        "removed", "size(lines)", "slice(lines, {first}, {size})"
    )
    deduped_text = let(
        "lines", LINES_EXPR, rf"array_join(flatten({retained_slices}), '\n')"
    )
    row = (
        col("row")
        .withField("text", expr(f"IF(size(removed) = 0, text, {deduped_text})"))
        .withField("removed", col("removed"))
        .withField("n_lines_removed", expr(total_length("removed")))
    )
    return rows.select(row.alias("row")).select("row.*")


def compute_fingerprints(
    docs: DataFrame, min_lines: int, min_bytes: int | None = None
) -> DataFrame:
    """Select the minimum line hash in each window, returning one row per selected position.

    Ties go to the earliest line. Without `min_bytes`, windows are bounded by line count only. A
    text shorter than a window is treated as a single window. `around` holds the line number, hash
    and byte length of each non-blank line within `min_lines - 1` positions of the fingerprint.
    """
    run = f"slice(lines, start + 1, {min_lines})"
    argmin = let(
        "hashes",
        _first_window_hashes(run, min_bytes),
        "start + int(array_position(hashes, array_min(hashes))) - 1",
    )
    has_window = _has_full_window(run, "lines", min_lines, min_bytes)
    starts = f"filter(sequence(0, size(lines) - 1), start -> {has_window})"
    positions = f"array_distinct(transform({starts}, start -> {argmin}))"
    lookback = f"least(at, {min_lines - 1})"
    context = f"slice(lines, at - {lookback} + 1, {lookback} + {min_lines})"
    structs = f"transform({positions}, at -> struct(lines[at].hash AS fingerprint, {context} AS around))"
    fingerprints = let(
        "lines", NON_BLANK_LINES_EXPR, f"IF(size(lines) > 0, {structs}, NULL)"
    )
    return docs.selectExpr(DOCUMENT_KEY_EXPR, "text").selectExpr(
        "document", f"inline({fingerprints})"
    )


def _extend_matches(positions: DataFrame, min_lines: int, min_bytes: int) -> DataFrame:
    """Extend each fingerprint to the runs of up to `min_lines` lines whose first window selects it.

    Longer matches are chains of these extensions, which avoids enumerating pairs of positions.
    """
    runs = f"""flatten(transform(sequence(1, least({min_lines}, size(around))),
        k -> transform(sequence(1, size(around) - k + 1), start -> slice(around, start, k))))"""
    has_window = _has_full_window("run", "around", min_lines, min_bytes)
    matches_fingerprint = (
        f"array_min({_first_window_hashes('run', min_bytes)}) = fingerprint"
    )
    extensions = (
        f"explode(filter({runs}, run -> {has_window} AND {matches_fingerprint}))"
    )
    return positions.selectExpr("document", f"{extensions} AS lines").selectExpr(
        "document",
        "struct(lines.hash AS hashes, 2 AS min_count) AS run",
        "lines[0].line_no AS start",
        "element_at(lines, -1).line_no + 1 AS end",
    )


def _short_line_runs(docs: DataFrame, min_bytes: int, min_count: int) -> DataFrame:
    """Return a single-line run for each distinct position of a line shorter than `min_bytes`.

    These runs must occur at least `min_count` times to be removed.
    """
    short_expr = f"inline(filter({NON_BLANK_LINES_EXPR}, l -> l.n_bytes < {min_bytes}))"
    lines = (
        docs.selectExpr(DOCUMENT_KEY_EXPR, "text")
        .selectExpr("document", short_expr)
        .distinct()
    )
    return lines.selectExpr(
        "document",
        f"struct(array(hash) AS hashes, {min_count} AS min_count) AS run",
        "line_no AS start",
        "line_no + 1 AS end",
    )


def _has_full_window(
    run: str, lines: str, min_lines: int, min_bytes: int | None
) -> str:
    """Build a SQL predicate for whether `run` fills a window or covers all of `lines`.

    `run` must have at most `min_lines` lines.
    """
    meets_min_bytes = (
        f"{_run_byte_length(run)} >= {min_bytes}" if min_bytes else "false"
    )
    return f"(size({run}) IN ({min_lines}, size({lines})) OR {meets_min_bytes})"


def _first_window_hashes(run: str, min_bytes: int | None) -> str:
    """Build a SQL expression for the hashes in `run`, through the line that reaches `min_bytes`."""
    in_window = (
        f"{_run_byte_length(f'slice({run}, 1, i)')} < {min_bytes}"
        if min_bytes
        else "true"
    )
    return f"filter({run}.hash, (line_hash, i) -> {in_window})"


def _run_byte_length(run: str) -> str:
    return f"aggregate({run}.n_bytes, 0L, (total, part) -> total + part)"
