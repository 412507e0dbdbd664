"""Build the daily matrix: weather, river and lake records aligned to each site's weather dates."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tarn.operators.align import align_to_spine, copartition_series
from tarn.operators.clean import clip_lower, slice_time
from tarn.operators.flags import ThresholdRule, add_quantile_flags, add_threshold_flags
from tarn.plans.lakes import (
    ECOLOGY_COLUMNS,
    SITE_KEYS,
    SITE_DAY_KEYS,
    select_lake_readings,
    aggregate_spliced_daily,
)
from tarn.sources.store import CSV, OutputFolder
from tarn.sources.tables import read_table

RECORD_START = date(1980, 1, 1)

# For each source table, map measurement names to the source columns that are averaged per day.
WEATHER_COLUMNS = {"pptn": "rr", "air_temp": "tg", "wind_speed": "wind", "pet": "pet"}
LAKE_COLUMNS = {"colour_lake": "colour", "chla_lake": "chla", "tp_lake": "tp"}
SOURCE_COLUMNS = {
    "weather_daily": WEATHER_COLUMNS,
    "discharge_daily": {"q": "q"},
    "river_samples": {"tp_catch": "tp"},
    "lake_samples": LAKE_COLUMNS,
    "ecology_samples": {name: name for name in ECOLOGY_COLUMNS},
}
MEASUREMENTS = tuple(name for columns in SOURCE_COLUMNS.values() for name in columns)
NON_RIVER_MEASUREMENTS = (*WEATHER_COLUMNS, *LAKE_COLUMNS, *ECOLOGY_COLUMNS)

DAY_FLAGS = {
    "rain_day": ThresholdRule("pptn", ">", 0.0),
    "pptn_intense": ThresholdRule("pptn", ">", 8.2),
    "temp_subzero": ThresholdRule("air_temp", "<", 0.0),
}


def wind_flag_rules(
    calm: Sequence[int], windy: Sequence[int]
) -> dict[str, ThresholdRule]:
    """Build rules that flag wind speeds below a site's `calm` or above its `windy` percentiles."""
    return {
        **{
            f"wind_under_q{pct}": ThresholdRule("wind_speed", "<", pct / 100)
            for pct in calm
        },
        **{
            f"wind_over_q{pct}": ThresholdRule("wind_speed", ">", pct / 100)
            for pct in windy
        },
    }


WIND_FLAGS = wind_flag_rules(calm=(20, 40), windy=(60, 80))


def clean_weather(readings: DataFrame) -> DataFrame:
    """Clip negative rainfall, a gauge artefact, to zero."""
    return clip_lower(readings, ["rr"], 0.0)


def _load_readings(
    spark: SparkSession, data_dir: str, table: str, start: date | None
) -> DataFrame:
    readings = read_table(spark, data_dir, table)
    if table == "lake_samples":
        return select_lake_readings(readings, ["chla", "tp"])
    readings = clean_weather(readings) if table == "weather_daily" else readings
    return slice_time(readings, start).select(
        *SITE_DAY_KEYS, *SOURCE_COLUMNS[table].values()
    )


def _select_measurements(
    table: str, readings: DataFrame, variables: Sequence[str], start: date | None
) -> DataFrame:
    if table == "lake_samples":
        # Splicing needs a site's full history, so it must run before the date filter.
        readings = slice_time(aggregate_spliced_daily(readings), start)
    columns = SOURCE_COLUMNS[table]
    select_exprs = (
        f"{column} AS {name}" for name, column in columns.items() if name in variables
    )
    return readings.selectExpr(*SITE_DAY_KEYS, *select_exprs)


def daily_measurements(
    spark: SparkSession,
    data_dir: str,
    variables: Sequence[str] = MEASUREMENTS,
    start: date | None = RECORD_START,
) -> DataFrame:
    """Average `variables` per site and weather date, reading only the required tables."""
    tables = [
        table
        for table, columns in SOURCE_COLUMNS.items()
        if columns is WEATHER_COLUMNS or set(columns) & set(variables)
    ]
    sources = [_load_readings(spark, data_dir, table, start) for table in tables]
    if len(sources) > 1:
        sources = copartition_series(sources, SITE_KEYS)
    spine, *other_sources = (
        _select_measurements(*source, variables, start)
        for source in zip(tables, sources)
    )
    return align_to_spine(spine, other_sources, SITE_DAY_KEYS)


def with_measurements(
    spark: SparkSession, data_dir: str, daily_df: DataFrame
) -> DataFrame:
    """Add per-site daily means for the measurement columns missing from `daily_df`."""
    missing_columns = [name for name in MEASUREMENTS if name not in daily_df.columns]
    readings = {
        table: _load_readings(spark, data_dir, table, RECORD_START)
        for table in SOURCE_COLUMNS
    }
    sources = (
        _select_measurements(*source, missing_columns, RECORD_START)
        for source in readings.items()
    )
    return align_to_spine(daily_df, sources, SITE_DAY_KEYS)


def flagged_days(
    spark: SparkSession, data_dir: str, variables: Sequence[str] = MEASUREMENTS
) -> DataFrame:
    """Return `daily_measurements` with flags for rain, intense rain, frost, calm and wind."""
    daily_df = daily_measurements(spark, data_dir, variables)
    flagged_df = add_threshold_flags(
        add_quantile_flags(daily_df, SITE_KEYS, WIND_FLAGS), DAY_FLAGS
    )
    return flagged_df.selectExpr(*daily_df.columns, *DAY_FLAGS, *WIND_FLAGS)


def daily_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save twelve measurements and seven flags per site and weather date since 1980 as CSV."""
    return OutputFolder(spark, out_dir).save(
        "daily_matrix", flagged_days(spark, data_dir), CSV
    )
