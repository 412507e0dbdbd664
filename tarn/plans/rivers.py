"""The phosphorus load that each river carries into its lake."""

from pyspark.sql import DataFrame, SparkSession

from tarn.functions.calendars import MONTHS, in_months, winter_year
from tarn.functions.hydrology import nutrient_flux
from tarn.functions.windows import over_clause
from tarn.operators.align import align_to_spine, daily_means, copartition_series
from tarn.operators.clean import mask_unobserved, slice_time
from tarn.operators.frames import aggregate, derive
from tarn.operators.history import (
    fill_limited,
    interpolate_linear,
    lag_features,
    trailing_features,
)
from tarn.operators.resample import resample
from tarn.plans.daily import RECORD_START
from tarn.plans.lakes import SITE_KEYS, SITE_DAY_KEYS
from tarn.plans.monthly import SITE_PERIOD_KEYS, WINTER_MONTHS, build_monthly_features
from tarn.session import checkpoint
from tarn.sources.store import CSV, OutputFolder
from tarn.sources.tables import read_table

MAX_SAMPLE_AGE_DAYS = 31
MIN_WINTER_MONTHS = 4


def river_tp_flux(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute phosphorus flux in kg/day: discharge times interpolated grab-sample concentration."""

    def read_series(table: str, column: str) -> DataFrame:
        recent = slice_time(read_table(spark, data_dir, table), RECORD_START)
        return recent.select(*SITE_DAY_KEYS, column)

    sources = [read_series("discharge_daily", "q"), read_series("river_samples", "tp")]
    discharge, samples = copartition_series(sources, SITE_KEYS)
    daily_tp = daily_means(samples, SITE_KEYS, ["tp"])
    concentration = interpolate_linear(daily_tp, SITE_KEYS, "tp", MAX_SAMPLE_AGE_DAYS)
    aligned = align_to_spine(discharge, [concentration], SITE_DAY_KEYS)
    return derive(aligned, tp_flux=nutrient_flux("q", "tp_interp"))


def _compute_monthly_flux(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum `tp_flux` by month, leaving it NULL unless the month has both discharge and a sample."""
    months = resample(
        river_tp_flux(spark, data_dir), SITE_KEYS, MONTHS, ["tp_flux"], ["q", "tp"]
    )
    return mask_unobserved(months, "tp_flux", ["q", "tp"]).drop("q", "tp")


def winter_tp_flux(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the phosphorus load from October to March, keyed by the year in which the winter ends.

    A month counts as observed if it has both discharge and a sample. A missing month is filled
    from an adjacent month, and the total is NULL for winters with fewer than four months.
    """
    return _compute_winter_flux(_compute_monthly_flux(spark, data_dir))


def _compute_winter_flux(months: DataFrame) -> DataFrame:
    months = derive(
        months,
        observed="tp_flux IS NOT NULL",
        winter_year=winter_year("period_end", WINTER_MONTHS[0]),
        record_start=f"trunc(min(period_end) {over_clause(SITE_KEYS)}, 'month')",
    )
    winters = months.filter(in_months("period_end", *WINTER_MONTHS)).filter(
        f"make_date(winter_year - 1, {WINTER_MONTHS[0]}, 1) >= record_start"
    )
    return aggregate(
        fill_limited(winters, SITE_KEYS, ["tp_flux"], forward=1, backward=1),
        [*SITE_KEYS, "winter_year"],
        n_observed="count_if(observed)",
        n_months="count(tp_flux)",
        flux_kg=f"if(count(tp_flux) >= {MIN_WINTER_MONTHS}, sum(tp_flux), NULL)",
    )


def monthly_flux_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build river phosphorus features: the monthly load, its lag, and trailing and winter sums.

    Saves the extended monthly matrix as CSV and returns the keys and the new columns. Only the
    winter sum fills gaps, as in `winter_tp_flux`.
    """
    flux = checkpoint(_compute_monthly_flux(spark, data_dir))
    matrix = build_monthly_features(spark, data_dir)
    features = lag_features(
        matrix.join(flux, SITE_PERIOD_KEYS, "left"), SITE_KEYS, ["tp_flux"], "_lag1m"
    )
    features = trailing_features(features, SITE_KEYS, {"tp_flux": range(2, 7)}, {})
    winter_totals = _compute_winter_flux(flux).selectExpr(
        *SITE_KEYS, "winter_year", "flux_kg AS tp_flux_wintersum"
    )
    with_winter_year = derive(features, winter_year="year(period_end)")
    extended = with_winter_year.join(
        winter_totals, [*SITE_KEYS, "winter_year"], "left"
    ).drop("winter_year")
    saved = OutputFolder(spark, out_dir).save("monthly_matrix_with_flux", extended, CSV)
    return saved.select(*SITE_PERIOD_KEYS, *saved.columns[len(matrix.columns) :])
