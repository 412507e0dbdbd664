"""Combine lake chemistry and ecology from multiple providers into a clean daily series per site."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tarn.operators.align import Segment, daily_means, merge_outer, splice_series
from tarn.operators.clean import mask_outliers, mask_period, slice_time
from tarn.operators.frames import aggregate, derive
from tarn.operators.profile import observed_date_range
from tarn.sources.store import CSV, OutputFolder
from tarn.sources.tables import read_table

SITE_KEYS = ["site_id"]
SITE_DAY_KEYS = ["site_id", "obs_date"]
CHEMISTRY_COLUMNS = ("chla", "tp", "ss_min", "ss", "toc", "tdp")
ECOLOGY_COLUMNS = ("pti", "biovolume", "cyano")

COLOUR_EXPRS_BY_PROVIDER = {
    "agency": "if(provider = 'waterworks', NULL, colour)",
    "waterworks": "if(provider = 'waterworks', colour, NULL)",
}
# The period in which the waterworks' weekly colour record is better than the agency's.
WATERWORKS_SEGMENT = Segment("waterworks", date(1999, 1, 1), date(2012, 12, 31))
COLOUR_UNRELIABLE_UNTIL = date(1982, 8, 1)
COLOUR_COMPARISON_START = date(1998, 1, 1)
# Suspended solids above this threshold (mg/l) are treated as sampling outliers.
SOLIDS_THRESHOLD = 25.0


def add_spliced_colour(daily: DataFrame) -> DataFrame:
    """Add the spliced `colour` and its source. Expects a colour column named for each provider."""
    spliced = splice_series(daily, SITE_KEYS, "colour", "agency", [WATERWORKS_SEGMENT])
    return mask_period(spliced, ["colour"], COLOUR_UNRELIABLE_UNTIL)


def select_lake_readings(samples: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Select the site and date keys, a colour column named for each provider, and `columns`."""
    return derive(samples, **COLOUR_EXPRS_BY_PROVIDER).select(
        *SITE_DAY_KEYS, *COLOUR_EXPRS_BY_PROVIDER, *columns
    )


def aggregate_spliced_daily(readings: DataFrame) -> DataFrame:
    """Average `select_lake_readings` output by day and add the spliced `colour` and its source."""
    value_columns = [
        column for column in readings.columns if column not in SITE_DAY_KEYS
    ]
    return add_spliced_colour(daily_means(readings, SITE_KEYS, value_columns))


def aggregate_lake_daily(samples: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Average `columns` by day across providers and add the spliced `colour` and its source."""
    return aggregate_spliced_daily(select_lake_readings(samples, columns))


def colour_splice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one colour series per site: waterworks data for 1999-2012 if any, else agency data."""
    daily = aggregate_lake_daily(read_table(spark, data_dir, "lake_samples")).filter(
        "colour IS NOT NULL"
    )
    return daily.selectExpr(*SITE_DAY_KEYS, "colour", "colour_source AS provider")


def _load_colour_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    samples = slice_time(
        read_table(spark, data_dir, "lake_samples"), COLOUR_COMPARISON_START
    )
    colour_exprs = {
        f"{provider}_colour": expr
        for provider, expr in COLOUR_EXPRS_BY_PROVIDER.items()
    }
    return daily_means(samples, SITE_KEYS, colour_exprs).dropna(
        subset=list(colour_exprs)
    )


def paired_colour(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the days on which both providers measured colour as CSV for comparison."""
    return OutputFolder(spark, out_dir).save(
        "paired_colour", _load_colour_pairs(spark, data_dir), CSV
    )


def colour_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the bias of waterworks against agency colour per site, to validate the splice."""
    difference_expr = "(waterworks_colour - agency_colour)"
    return aggregate(
        _load_colour_pairs(spark, data_dir),
        SITE_KEYS,
        n_pairs="count(*)",
        mean_difference=f"avg({difference_expr})",
        rms_difference=f"sqrt(avg({difference_expr} * {difference_expr}))",
        ratio="try_divide(sum(waterworks_colour), sum(agency_colour))",
    )


def clean_lake_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chemistry and plankton per sampled day, with suspended solids outliers set to null."""
    samples = read_table(spark, data_dir, "lake_samples")
    chemistry = aggregate_lake_daily(
        mask_outliers(samples, ["ss", "ss_min"], SOLIDS_THRESHOLD), CHEMISTRY_COLUMNS
    )
    ecology = daily_means(
        read_table(spark, data_dir, "ecology_samples"), SITE_KEYS, ECOLOGY_COLUMNS
    )
    merged = merge_outer([chemistry, ecology], SITE_DAY_KEYS)
    return merged.select(*SITE_DAY_KEYS, "colour", *CHEMISTRY_COLUMNS, *ECOLOGY_COLUMNS)


def valid_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range and number of observed days per site, provider and variable."""
    keys = ["site_id", "provider"]
    columns = ("colour", *CHEMISTRY_COLUMNS)
    daily = daily_means(read_table(spark, data_dir, "lake_samples"), keys, columns)
    return observed_date_range(daily, keys, columns)
