"""Monthly features built from gridded rain and temperature over each lake's catchment."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tarn.functions.numbers import snap_to_zero
from tarn.operators.clean import clip_lower, slice_time
from tarn.operators.flags import add_quantile_flags, add_threshold_flags
from tarn.operators.frames import aggregate, derive
from tarn.plans.daily import DAY_FLAGS, RECORD_START, WIND_FLAGS, with_measurements
from tarn.plans.gridded import (
    RAIN,
    TEMPERATURE,
    filter_by_ids,
    lake_series,
    lake_weights,
)
from tarn.plans.lakes import SITE_KEYS, SITE_DAY_KEYS
from tarn.plans.monthly import (
    MEAN_COLUMNS,
    SITE_PERIOD_KEYS,
    STATUS_COLUMNS,
    SUM_COLUMNS,
    UPSTREAM_COLUMNS,
    aggregate_site_months,
    add_status_columns,
    join_upstream_columns,
)
from tarn.plans.stations import LAKE_KEYS
from tarn.session import checkpoint
from tarn.sources.store import CSV, OutputFolder
from tarn.sources.tables import read_table


def grids_to_monthly_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lakes: Sequence[int] = (),
    grid_dir: str | None = None,
) -> DataFrame:
    """Build `monthly_aggregates` using catchment rain and temperature instead of gauge readings.

    A site has a row for each day with grid data in its lake's catchment. `n_days` counts those
    days, and `min_coverage` is the minimum daily fraction of the catchment with data.

    The grids are stored once, in `grid_dir` if given or else in the output folder. Passing `lakes`
    reads only the blocks covering those lakes and the lakes that feed them; results for their sites
    match a full run. Writes daily and monthly CSVs and a report of stations without a basin.
    """
    out = OutputFolder(spark, out_dir)
    stations = read_table(spark, data_dir, "stations")
    selected_stations = filter_by_ids(stations, "lake_id", lakes)
    weights = lake_weights(out, data_dir)
    if lakes:
        upstream_stations = stations.join(
            selected_stations.selectExpr("upstream_site_id AS site_id"),
            SITE_KEYS,
            "left_semi",
        )
        weights = weights.join(
            selected_stations.unionByName(upstream_stations), LAKE_KEYS, "left_semi"
        )

    def filter_selected_sites(df: DataFrame) -> DataFrame:
        return df.join(selected_stations, SITE_KEYS, "left_semi") if lakes else df

    weather = _site_weather(lake_series(out, data_dir, weights, grid_dir), stations)
    daily_df = checkpoint(with_measurements(spark, data_dir, weather))
    flagged_df = add_threshold_flags(
        add_quantile_flags(daily_df, SITE_KEYS, WIND_FLAGS), DAY_FLAGS
    )
    out.write("catchment_days", filter_selected_sites(flagged_df), CSV)

    monthly_df = aggregate_site_months(
        daily_df, n_days="count(*)", min_coverage="min(coverage)"
    )
    monthly_df = derive(
        add_status_columns(join_upstream_columns(monthly_df, stations)),
        n_days="coalesce(n_days, 0)",
        **{name: snap_to_zero(name) for name in ("pptn", "air_temp")},
    )
    columns = (
        *SITE_PERIOD_KEYS,
        *SUM_COLUMNS,
        *MEAN_COLUMNS,
        *UPSTREAM_COLUMNS,
        *STATUS_COLUMNS,
        "n_days",
        "min_coverage",
    )
    return out.save(
        "catchment_months", filter_selected_sites(monthly_df).select(*columns), CSV
    )


def _site_weather(series: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the lake's `pptn`, `air_temp` and their minimum `coverage` for each site and day."""
    daily_df = aggregate(
        slice_time(series, RECORD_START),
        [*LAKE_KEYS, "obs_date"],
        pptn=f"max(if(var_name = '{RAIN}', covered_value, NULL))",
        air_temp=f"max(if(var_name = '{TEMPERATURE}', covered_value, NULL))",
        coverage="min(coverage)",
    )
    site_daily_df = clip_lower(daily_df, ["pptn"], 0.0).join(stations, LAKE_KEYS)
    return site_daily_df.select(*SITE_DAY_KEYS, "pptn", "air_temp", "coverage")
