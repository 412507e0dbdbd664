"""Monthly and quarterly feature matrices of current and lagged lake, river and weather data."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tarn.functions.calendars import MONTHS, QUARTERS, in_months, season_name
from tarn.functions.classes import classify_status
from tarn.functions.hydrology import residence_time
from tarn.functions.windows import over_clause
from tarn.operators.flags import add_quantile_flags, add_threshold_flags
from tarn.operators.frames import derive, repartition_across_cores
from tarn.operators.history import (
    lag_features,
    lead_features,
    previous_summer_means,
    trailing_features,
    winter_sums,
)
from tarn.operators.resample import resample
from tarn.plans.daily import (
    DAY_FLAGS,
    LAKE_COLUMNS,
    MEASUREMENTS,
    daily_measurements,
    wind_flag_rules,
)
from tarn.plans.lakes import ECOLOGY_COLUMNS, SITE_KEYS
from tarn.session import checkpoint_with_counts, get_parallelism
from tarn.sources.store import CSV, OutputFolder
from tarn.sources.tables import read_table

SITE_PERIOD_KEYS = ["site_id", "period_end"]
WINTER_MONTHS = (10, 3)
SUMMER_MONTHS = (6, 8)
GROWING_MONTHS = (4, 9)
# Limits task size: a monthly row has about 170 columns with history, and a task sorts twice.
MONTHS_PER_TASK = 50_000

WIND_FLAGS = wind_flag_rules(calm=(10, 20, 30, 40, 50), windy=(50, 60, 70, 80, 90))
SUM_COLUMNS = ("pptn", "pet", "rain_day", "pptn_intense", *WIND_FLAGS)
MEAN_COLUMNS = (
    "air_temp",
    "wind_speed",
    "q",
    "rel_res_time",
    "tp_catch",
    *LAKE_COLUMNS,
    *ECOLOGY_COLUMNS,
)
# Lakes are sampled in summer only, so trailing means of lake values would be mostly missing.
TRAILING_MEAN_COLUMNS = ("tp_catch", "air_temp", "q", "rel_res_time")

# Source columns for the status classes and the upstream lake features.
STATUS_SOURCE_COLUMNS = {"tp": "tp_lake", "chla": "chla_lake", "cyano": "cyano"}
STATUS_COLUMNS = tuple(f"status_{variable}" for variable in STATUS_SOURCE_COLUMNS)
UPSTREAM_COLUMNS = {
    "tp_up": "tp_lake",
    "chla_up": "chla_lake",
    "colour_up": "colour_lake",
}
UPSTREAM_SUMMER_COLUMNS = {
    "tp_up_prevsummer": "tp_lake_prevsummer",
    "chla_up_prevsummer": "chla_lake_prevsummer",
}


def get_existing_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the `columns` present in `df`; matrices built from fewer tables may lack some."""
    available = set(df.columns)
    return [column for column in columns if column in available]


def add_status_columns(periods: DataFrame, suffix: str = "") -> DataFrame:
    """Add a water status class for each status source column present in `periods`."""
    status_exprs = {
        f"status_{variable}{suffix}": classify_status(f"{column}{suffix}", variable)
        for variable, column in STATUS_SOURCE_COLUMNS.items()
        if column in periods.columns
    }
    return derive(periods, **status_exprs)


def aggregate_site_months(
    days: DataFrame, last_summer: bool = False, **others: str
) -> DataFrame:
    """Aggregate daily rows by site and month, with `others` as extra aggregate expressions.

    If `last_summer` is true, also add previous-summer means of the status source columns.
    """
    days = add_threshold_flags(
        add_quantile_flags(days, SITE_KEYS, WIND_FLAGS), DAY_FLAGS
    )
    days = derive(days, rel_res_time=residence_time("q"))
    if not last_summer:
        return resample(
            days,
            SITE_KEYS,
            MONTHS,
            SUM_COLUMNS,
            get_existing_columns(days, MEAN_COLUMNS),
            others,
        )
    count_columns = {
        column: f"_days_{column}"
        for column in get_existing_columns(days, STATUS_SOURCE_COLUMNS.values())
    }
    count_exprs = {name: f"count({column})" for column, name in count_columns.items()}
    months = resample(
        days,
        SITE_KEYS,
        MONTHS,
        SUM_COLUMNS,
        get_existing_columns(days, MEAN_COLUMNS),
        count_exprs | others,
    )
    return previous_summer_means(months, SITE_KEYS, count_columns, SUMMER_MONTHS).drop(
        *count_columns.values()
    )


def _build_months_with_upstream(
    spark: SparkSession, data_dir: str, variables: Sequence[str], last_summer: bool
) -> DataFrame:
    months = aggregate_site_months(
        daily_measurements(spark, data_dir, variables), last_summer
    )
    upstream_columns = UPSTREAM_COLUMNS | (
        UPSTREAM_SUMMER_COLUMNS if last_summer else {}
    )
    return add_status_columns(
        join_upstream_columns(
            months, read_table(spark, data_dir, "stations"), upstream_columns
        )
    )


def join_upstream_columns(
    months: DataFrame,
    stations: DataFrame,
    upstream_columns: Mapping[str, str] = UPSTREAM_COLUMNS,
) -> DataFrame:
    """Add `upstream_columns` (alias to source column) from the upstream site for the same month.

    The result is partitioned by site. Partition count scales with row count to limit task size.
    """
    # Checkpoint the monthly rows: every join reuses them, and they are 1/30 of the daily input.
    months, n_months = checkpoint_with_counts(months, "true")
    upstream_lookup = stations.select("site_id", "upstream_site_id")
    upstream_values = months.selectExpr(
        "site_id AS upstream_site_id",
        "period_end",
        *(f"{column} AS {alias}" for alias, column in upstream_columns.items()),
    )
    # Include the month in the join key to avoid skew when one site is upstream of many others.
    join_keys = months.select(*SITE_PERIOD_KEYS).join(upstream_lookup, SITE_KEYS)
    upstream_rows = join_keys.join(
        upstream_values, ["upstream_site_id", "period_end"]
    ).drop("upstream_site_id")
    # Union instead of joining back, so the monthly rows need one shuffle, reused by history windows.
    combined = derive(months, _own="true").unionByName(
        upstream_rows, allowMissingColumns=True
    )
    partitions_per_core = (
        n_months // (get_parallelism(months.sparkSession) * MONTHS_PER_TASK) + 1
    )
    window_exprs = {
        alias: f"max({alias}) {over_clause(SITE_PERIOD_KEYS)}"
        for alias in upstream_columns
    }
    return (
        derive(
            repartition_across_cores(combined, SITE_KEYS, partitions_per_core),
            **window_exprs,
        )
        .filter("_own")
        .drop("_own")
    )


def _get_current_period_columns(months: DataFrame) -> list[str]:
    return [
        c
        for c in months.columns
        if c not in SITE_PERIOD_KEYS and not c.endswith("_prevsummer")
    ]


def monthly_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly sums and means per site, with upstream lake values and status classes."""
    return _build_months_with_upstream(spark, data_dir, MEASUREMENTS, last_summer=False)


def build_monthly_features(
    spark: SparkSession, data_dir: str, variables: Sequence[str] = MEASUREMENTS
) -> DataFrame:
    """Build the `monthly_matrix` DataFrame, partitioned by site, without saving it."""
    months = _build_months_with_upstream(spark, data_dir, variables, last_summer=True)
    matrix = lag_features(
        months, SITE_KEYS, _get_current_period_columns(months), "_lag1m"
    )
    matrix = trailing_features(
        matrix,
        SITE_KEYS,
        dict.fromkeys(SUM_COLUMNS, range(2, 7)),
        dict.fromkeys(TRAILING_MEAN_COLUMNS, (2, 3)),
    )
    matrix = winter_sums(
        matrix, SITE_KEYS, SUM_COLUMNS, WINTER_MONTHS, first_day="period_end"
    )
    return derive(
        add_status_columns(matrix, "_prevsummer"),
        month_no="month(period_end)",
        season=season_name("period_end", winter_start=12),
        growing_season=f"int({in_months('period_end', *GROWING_MONTHS)})",
    )


def monthly_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add historical predictors of water quality to `monthly_aggregates` and save as CSV.

    Adds a one-month lag of every column (`_lag1m`); sums of additive columns over the previous two
    to six months and October to March (`_wintersum`); temperature and river means over the previous
    two and three months; and lake means over the previous June to August (`_prevsummer`).
    `month_no`, `season` and `growing_season` are calendar features.
    """
    matrix = build_monthly_features(spark, data_dir)
    return OutputFolder(spark, out_dir).save("monthly_matrix", matrix, CSV)


def build_monthly_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the status columns of `monthly_aggregates` without computing unrelated aggregates."""
    columns = list(STATUS_SOURCE_COLUMNS.values())
    months = resample(
        daily_measurements(spark, data_dir, columns), SITE_KEYS, MONTHS, means=columns
    )
    return add_status_columns(months)


def quarterly_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate by site and calendar quarter, with status classes and one-quarter leads (`_lead`).

    A quarter is named after the season of its last month, so January to March is `spr`.
    """
    lead_mean_columns = (
        "air_temp",
        "q",
        "rel_res_time",
        "tp_catch",
        "tp_lake",
        "colour_lake",
    )
    mean_columns = (*lead_mean_columns, "chla_lake", "cyano", "pti", "biovolume")
    days = derive(daily_measurements(spark, data_dir), rel_res_time=residence_time("q"))
    quarters = resample(days, SITE_KEYS, QUARTERS, ["pptn"], mean_columns).selectExpr(
        *SITE_PERIOD_KEYS,
        f"{season_name('period_end', winter_start=12)} AS season",
        "pptn",
        *mean_columns,
    )
    return lead_features(
        add_status_columns(quarters), SITE_KEYS, ("pptn", *lead_mean_columns), "_lead"
    )
