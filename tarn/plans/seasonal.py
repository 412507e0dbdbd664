"""Seasonal and yearly feature matrices, focused on early and late summer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tarn.functions.calendars import LAKE_SEASONS, season_name
from tarn.functions.hydrology import daily_volume
from tarn.functions.numbers import rounded
from tarn.operators.frames import derive
from tarn.operators.history import lag_features, previous_summer_means, winter_sums
from tarn.operators.resample import resample, seasons_to_wide
from tarn.plans.daily import (
    DAY_FLAGS,
    MEASUREMENTS,
    WIND_FLAGS,
    NON_RIVER_MEASUREMENTS,
    flagged_days,
)
from tarn.plans.lakes import SITE_KEYS
from tarn.plans.monthly import SITE_PERIOD_KEYS, get_existing_columns
from tarn.sources.store import CSV, OutputFolder

EARLY_SUMMER, LATE_SUMMER = "summ", "aut"
SUMMER_SEASONS = (EARLY_SUMMER, LATE_SUMMER)
WINTER_MONTHS = (11, 4)
SUMMER_MONTHS = (5, 10)
SEASON_NAME_EXPR = season_name("period_end", winter_start=WINTER_MONTHS[0])

FLAG_COLUMNS = (*DAY_FLAGS, *WIND_FLAGS)
SUM_COLUMNS = ("pptn", "pet", "q", *FLAG_COLUMNS)
# Maps the short names used in the yearly tables to the lake measurement columns.
LAKE_VARIABLE_COLUMNS = {
    "tp": "tp_lake",
    "chla": "chla_lake",
    "colour": "colour_lake",
    "cyano": "cyano",
}

# Maps each yearly variable to its source (season, column) in the summer tables.
YEARLY_SOURCES = {
    **{
        f"{name}_{suffix}": source
        for name in LAKE_VARIABLE_COLUMNS
        for suffix, source in (
            ("es", (EARLY_SUMMER, name)),
            ("ls", (LATE_SUMMER, name)),
            ("prev", (EARLY_SUMMER, f"{name}_prev")),
        )
    },
    "rain_es": (EARLY_SUMMER, "rain"),
    "rain_days_winter": (EARLY_SUMMER, "rain_days_winter"),
    "temp_ls": (LATE_SUMMER, "air_temp"),
    "windy_days_ls": (LATE_SUMMER, "windy_days"),
    "calm_days_ls": (LATE_SUMMER, "calm_days"),
}


def build_seasonal_matrix(days: DataFrame) -> DataFrame:
    """Aggregate a daily matrix by season, converting discharge to the seasonal volume in m3."""
    columns = get_existing_columns(days, (*MEASUREMENTS, *FLAG_COLUMNS))
    sum_columns = get_existing_columns(days, SUM_COLUMNS)
    mean_columns = [column for column in columns if column not in sum_columns]
    seasons = resample(
        days,
        SITE_KEYS,
        LAKE_SEASONS,
        sum_columns,
        mean_columns,
        {"first_day": "min(obs_date)"},
    )
    if "q" in columns:
        seasons = derive(seasons, q=f"nullif({daily_volume('q')}, 0)")
    seasons = seasons.selectExpr(
        *SITE_PERIOD_KEYS, f"{SEASON_NAME_EXPR} AS season", *columns, "first_day"
    )
    matrix = lag_features(seasons, SITE_KEYS, columns, "_lag1")
    matrix = winter_sums(
        matrix, SITE_KEYS, sum_columns, WINTER_MONTHS, "first_day"
    ).drop("first_day")
    lake_columns = ("tp_lake", "colour_lake", "chla_lake", "cyano")
    return previous_summer_means(matrix, SITE_KEYS, lake_columns, SUMMER_MONTHS)


def seasonal_features(
    spark: SparkSession, data_dir: str, variables: Sequence[str] = MEASUREMENTS
) -> DataFrame:
    """Return the `seasonal_matrix` rows, partitioned by site, without saving them."""
    return build_seasonal_matrix(flagged_days(spark, data_dir, variables))


def seasonal_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate raw records by site and season, saving the daily and seasonal matrices as CSV.

    Seasons end in January, April, July and October. Each row holds the season's sums and means,
    those of the previous season (`_lag1`), November to April totals (`_wintersum`) and the
    previous summer's mean lake measurements (`_prevsummer`).
    """
    out = OutputFolder(spark, out_dir)
    days = out.save("daily_matrix", flagged_days(spark, data_dir), CSV)
    return out.save("seasonal_matrix", build_seasonal_matrix(days), CSV)


def select_summer_seasons(seasons: DataFrame) -> DataFrame:
    """Filter a seasonal matrix to early and late summer and select the network variables."""
    lake_exprs = (
        expression
        for name, column in LAKE_VARIABLE_COLUMNS.items()
        for expression in (
            f"{column} AS {name}",
            f"if(season = '{LATE_SUMMER}', {column}_lag1, NULL) AS {name}_lag1",
            f"{column}_prevsummer AS {name}_prev",
        )
    )
    return seasons.filter(f"season IN {SUMMER_SEASONS}").selectExpr(
        "site_id",
        "season",
        "year(period_end) AS obs_year",
        *lake_exprs,
        "pptn AS rain",
        "pptn_lag1 AS rain_lag1",
        "air_temp",
        "rain_day_wintersum AS rain_days_winter",
        "wind_under_q40 AS calm_days",
        "wind_over_q60 AS windy_days",
    )


def pivot_seasons_to_years(seasons: DataFrame) -> DataFrame:
    """Pivot to one row per site and year, with separate columns for early and late summer."""
    return seasons_to_wide(
        select_summer_seasons(seasons), ["site_id", "obs_year"], YEARLY_SOURCES
    )


def round_yearly_variables(years: DataFrame) -> DataFrame:
    """Round the yearly variables so that means compare equal despite floating-point error."""
    return derive(years, **{name: rounded(name) for name in YEARLY_SOURCES})


def summer_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build yearly early-summer and late-summer tables from the saved seasonal matrix.

    Lakes are rarely sampled in spring, so early summer has no previous-season lake values.
    """
    out = OutputFolder(spark, out_dir)
    seasons = out.save(
        "lake_seasons", seasonal_features(spark, data_dir, NON_RIVER_MEASUREMENTS)
    )
    return out.save(
        "summer_tables", select_summer_seasons(seasons), CSV, partition_by=["season"]
    )


def annual_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the lake survey's 17 yearly variables for each monitored site."""
    years = pivot_seasons_to_years(
        seasonal_features(spark, data_dir, NON_RIVER_MEASUREMENTS)
    )
    return OutputFolder(spark, out_dir).save("annual_matrix", years, CSV)
