"""Incrementally update the stored seasonal matrix from delivered chemistry and plankton data."""

from pyspark.sql import DataFrame, SparkSession

from tarn.functions.calendars import LAKE_SEASONS, in_months
from tarn.functions.numbers import literal
from tarn.operators.align import daily_means
from tarn.operators.frames import (
    aggregate,
    broadcast_if_small,
    derive,
    latest_per_key,
    to_long,
    union_all,
)
from tarn.plans.daily import LAKE_COLUMNS, RECORD_START, SOURCE_COLUMNS
from tarn.plans.ingest import (
    OBSERVATION_KEYS,
    PRECEDENCE_COLUMNS,
    filter_superseding_readings,
    read_inbox,
)
from tarn.plans.lakes import (
    COLOUR_EXPRS_BY_PROVIDER,
    ECOLOGY_COLUMNS,
    SITE_KEYS,
    SITE_DAY_KEYS,
    WATERWORKS_SEGMENT,
    add_spliced_colour,
)
from tarn.plans.monthly import SITE_PERIOD_KEYS
from tarn.plans.seasonal import SUMMER_MONTHS, seasonal_features, build_seasonal_matrix
from tarn.session import checkpoint, checkpoint_with_counts
from tarn.sources.observation_csv import (
    extract_valid_readings,
    parse_lines,
    get_rejected_lines,
)
from tarn.sources.store import OutputFolder
from tarn.sources.tables import read_table, compute_tables_signature
from tarn.sources.workbooks import merge_sheets, parse_workbooks, get_rejected_workbooks
from tarn.sources.yearly_tables import KeyedTable, get_month_ranges

# Map the delivered CSV headers used by the matrix to the daily series they correct.
MATRIX_HEADERS = {
    "TP": "tp",
    "chl-a": "chla",
    "Cyano_biovol_mm3_per_l": "cyano",
    "colour": "agency",
    "Colour": "waterworks",
}
CHEMISTRY_SERIES = {**COLOUR_EXPRS_BY_PROVIDER, "chla": "chla", "tp": "tp"}


def deliveries_to_seasonal_matrix(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Upsert delivered corrections into the seasonal matrix, updating dependent lags and levels.

    A delivered reading overrides that day's sample mean, and the latest file takes precedence.
    The first run builds the matrix from the raw tables, which must not change afterwards. Applied
    readings are tracked in a separate table, so files may arrive out of order, across runs, or
    twice. That table is written last, so an interrupted run is reprocessed without data loss.
    """
    out = OutputFolder(spark, out_dir)
    out.pin(
        "seasonal_sources", compute_tables_signature(spark, data_dir, *SOURCE_COLUMNS)
    )
    matrix_table = KeyedTable(out, "corrected_seasons", SITE_PERIOD_KEYS, "period_end")
    if not matrix_table.exists():
        matrix_table.upsert(seasonal_features(spark, data_dir))

    applied_table = KeyedTable(out, "delivered_readings", OBSERVATION_KEYS, "obs_date")
    incoming_df = _load_delivered_readings(out, read_inbox(spark, data_dir, inbox_dir))
    updates = (
        checkpoint(filter_superseding_readings(incoming_df, applied_table))
        if applied_table.exists()
        else incoming_df
    )
    sites, n_sites = checkpoint_with_counts(
        updates.select(*SITE_KEYS).distinct(), "true"
    )
    if n_sites:
        readings = (
            union_all([updates, applied_table.read()])
            if applied_table.exists()
            else updates
        )
        lake_features = _lake_seasonal_features(
            spark, data_dir, broadcast_if_small(sites, n_sites), readings
        )
        changed_df = checkpoint(
            lake_features.join(
                _affected_seasons(updates), SITE_PERIOD_KEYS, "left_semi"
            )
        )
        stored_df = matrix_table.read(get_month_ranges(changed_df, "period_end"))
        passthrough_df = stored_df.drop(
            *set(changed_df.columns) - set(SITE_PERIOD_KEYS)
        )
        matrix_table.upsert(
            passthrough_df.join(changed_df, SITE_PERIOD_KEYS).select(*stored_df.columns)
        )
        applied_table.upsert(updates)
    return matrix_table.read()


def _load_delivered_readings(out: OutputFolder, files: DataFrame) -> DataFrame:
    """Return the latest reading in `files` per site, day and series, and quarantine rejects."""
    lines = checkpoint(parse_lines(files))
    entries = checkpoint(parse_workbooks(files))
    rejected_df = get_rejected_lines(lines).unionByName(
        get_rejected_workbooks(entries), True
    )
    out.write("delivery_quarantine", rejected_df)

    when_clauses = " ".join(
        f"WHEN '{header}' THEN '{name}'" for header, name in MATRIX_HEADERS.items()
    )
    chemistry = derive(
        extract_valid_readings(lines), var_name=f"CASE var_name {when_clauses} END"
    )
    sheets = merge_sheets(entries).join(
        files.select("file_id", "received_at"), "file_id"
    )
    plankton = to_long(
        derive(sheets, line_no="0"),
        [*SITE_DAY_KEYS, *PRECEDENCE_COLUMNS],
        ECOLOGY_COLUMNS,
        value="reading",
    )
    readings = union_all([chemistry, plankton]).dropna(subset=["var_name", "reading"])
    return checkpoint(
        latest_per_key(readings, OBSERVATION_KEYS, list(PRECEDENCE_COLUMNS))
    )


def _lake_seasonal_features(
    spark: SparkSession, data_dir: str, sites: DataFrame, readings: DataFrame
) -> DataFrame:
    """Recompute the seasonal lake features for `sites`, with `readings` overriding the samples."""

    def read_for_sites(table: str) -> DataFrame:
        return read_table(spark, data_dir, table).join(sites, SITE_KEYS, "left_semi")

    sample_means = union_all(
        to_long(
            daily_means(read_for_sites(table), SITE_KEYS, series),
            SITE_DAY_KEYS,
            list(series),
            value="reading",
        )
        for table, series in (
            ("lake_samples", CHEMISTRY_SERIES),
            ("ecology_samples", ECOLOGY_COLUMNS),
        )
    )
    all_readings = readings.join(sites, SITE_KEYS, "left_semi").unionByName(
        sample_means, True
    )
    precedence_expr = f"struct({', '.join(PRECEDENCE_COLUMNS)})"
    latest_exprs = {
        name: f"max_by(reading, if(var_name = '{name}', {precedence_expr}, NULL))"
        for name in (*CHEMISTRY_SERIES, *ECOLOGY_COLUMNS)
    }
    daily_df = derive(
        add_spliced_colour(aggregate(all_readings, SITE_DAY_KEYS, **latest_exprs)),
        **LAKE_COLUMNS,
    )
    weather = read_for_sites("weather_daily").filter(
        f"obs_date >= {literal(RECORD_START)}"
    )
    return build_seasonal_matrix(
        weather.select(*SITE_DAY_KEYS).distinct().join(daily_df, SITE_DAY_KEYS, "left")
    )


def _affected_seasons(readings: DataFrame) -> DataFrame:
    """Return the seasons `readings` can affect: their own, the next, and for summers the next year.

    A waterworks colour reading may be a site's first, which switches its colour provider, so it
    also invalidates the entire waterworks segment.
    """
    segment_start = literal(WATERWORKS_SEGMENT.start)
    segment_end = literal(WATERWORKS_SEGMENT.end)
    seasons = readings.selectExpr(
        *SITE_KEYS,
        f"{LAKE_SEASONS.period_end('obs_date')} AS own",
        "var_name = 'waterworks' AS switches",
    ).distinct()
    splice_dates_expr = (
        f"array_append(sequence({segment_start}, {segment_end}, INTERVAL 1 MONTH), own)"
    )
    changed_dates = seasons.selectExpr(
        *SITE_KEYS, f"explode(if(switches, {splice_dates_expr}, array(own))) AS day"
    )
    next_year_expr = (
        "transform(array(1, 4, 7, 10), month -> make_date(year(day) + 1, month, 1))"
    )
    summer_lag_expr = (
        f"if({in_months('day', *SUMMER_MONTHS)}, {next_year_expr}, array())"
    )
    affected_dates = changed_dates.selectExpr(
        *SITE_KEYS,
        f"explode(array(day, add_months(day, {LAKE_SEASONS.months})) || {summer_lag_expr}) AS day",
    )
    return affected_dates.selectExpr(
        *SITE_KEYS, f"{LAKE_SEASONS.period_end('day')} AS period_end"
    ).distinct()
