"""Monthly and seasonal weather per site, updated incrementally as gauge readings arrive."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tarn.functions.calendars import LAKE_SEASONS
from tarn.operators.align import daily_means
from tarn.operators.frames import broadcast_if_small, derive
from tarn.operators.resample import period_totals
from tarn.plans.daily import DAY_FLAGS, WEATHER_COLUMNS, clean_weather
from tarn.plans.lakes import SITE_KEYS, SITE_DAY_KEYS
from tarn.plans.monthly import SITE_PERIOD_KEYS
from tarn.session import checkpoint_with_counts
from tarn.sources.store import OutputFolder
from tarn.sources.tables import read_table, compute_tables_signature
from tarn.sources.yearly_tables import (
    KeyedTable,
    get_month_ranges,
    build_date_range_filter,
)
from tarn.streaming.feed import MAX_BATCH_BYTES, run_batches, stream_table
from tarn.streaming.months import merge_readings

DAILY_MEANS = {name: WEATHER_COLUMNS[name] for name in ("pptn", "air_temp")}
MONTHLY_AGGREGATES = {
    "n_days": "count(*)",
    "pptn": "coalesce(sum(pptn), 0)",
    "air_temp": "avg(air_temp)",
    **{name: f"sum({rule.flag()})" for name, rule in DAY_FLAGS.items()},
}


def stream_monthly_weather(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Incrementally compute monthly precipitation, temperature and day counts per site."""
    out = OutputFolder(spark, out_dir)
    table = KeyedTable(out, "monthly_weather", SITE_PERIOD_KEYS, "period_end")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        merge_readings(
            table,
            batch,
            get_month_ranges(batch),
            DAILY_MEANS,
            MONTHLY_AGGREGATES,
            f"batch {batch_id}",
        )

    readings = clean_weather(stream_table(out, data_dir, "weather_daily", batch_bytes))
    readings = readings.select(*SITE_DAY_KEYS, *DAILY_MEANS.values())
    return run_batches(readings, out, "monthly_weather", process_batch, table).drop(
        "days"
    )


def _aggregate_seasons(readings: DataFrame, refreshed: bool) -> DataFrame:
    daily = daily_means(clean_weather(readings), SITE_KEYS, DAILY_MEANS)
    seasonal = period_totals(
        daily, SITE_KEYS, LAKE_SEASONS, others=MONTHLY_AGGREGATES
    ).drop("pptn_intense")
    return derive(seasonal, refreshed=str(refreshed))


def refresh_seasonal_weather(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    since: date = date(2018, 1, 1),
) -> DataFrame:
    """Refresh the seasonal weather table with readings received on or after `since`.

    If the table does not exist, it is first backfilled from earlier readings. Only seasons with
    new readings are recomputed, using all their readings, and marked `refreshed`.
    """
    table = KeyedTable(
        OutputFolder(spark, out_dir), "seasonal_weather", SITE_PERIOD_KEYS, "period_end"
    )
    readings = read_table(spark, data_dir, "weather_daily")
    is_new = f"received_at >= TIMESTAMP_NTZ'{since.isoformat()}'"
    if not table.exists():
        table.upsert(
            _aggregate_seasons(readings.filter(f"NOT {is_new}"), refreshed=False)
        )

    load_id = f"{since} {compute_tables_signature(spark, data_dir, 'weather_daily')}"
    if not table.has_load(load_id):
        table.upsert(
            _aggregate_seasons(
                _filter_to_affected_seasons(readings, is_new), refreshed=True
            ),
            load_id,
        )
    return table.read()


def _filter_to_affected_seasons(readings: DataFrame, is_new: str) -> DataFrame:
    """Return all readings for each site and season with new data, without scanning other months."""
    with_period = derive(readings, period_end=LAKE_SEASONS.period_end("obs_date"))
    affected = with_period.filter(is_new).select(*SITE_PERIOD_KEYS).distinct()
    affected, n_affected = checkpoint_with_counts(affected, "true")
    months = affected.selectExpr(
        "*", f"explode(sequence(0, {LAKE_SEASONS.months - 1})) AS back"
    )
    candidates = with_period.filter(
        build_date_range_filter(
            get_month_ranges(months, "add_months(period_end, -back)")
        )
    )
    return candidates.join(
        broadcast_if_small(affected, n_affected), SITE_PERIOD_KEYS, "left_semi"
    )
