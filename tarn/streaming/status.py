"""Monthly water status per site, updated incrementally as laboratory results arrive."""

from pyspark.sql import DataFrame, SparkSession

from tarn.functions.classes import classify_status
from tarn.plans.lakes import SITE_DAY_KEYS
from tarn.plans.monthly import SITE_PERIOD_KEYS
from tarn.sources.store import OutputFolder
from tarn.sources.yearly_tables import AppendTable, KeyedTable, get_month_ranges
from tarn.streaming.feed import MAX_BATCH_BYTES, run_batches, stream_table
from tarn.streaming.months import merge_readings

STATUS_VARIABLES = ("tp", "chla")
MONTHLY_AGGREGATES = {
    "n_samples": "sum(n_readings)",
    **{name: f"avg({name})" for name in STATUS_VARIABLES},
    **{
        f"status_{name}": classify_status(f"avg({name})", name)
        for name in STATUS_VARIABLES
    },
}


def stream_lake_status(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Incrementally compute monthly phosphorus and chlorophyll means and status classes per site.

    Samples are deduplicated against a separate table of processed samples, so duplicates are
    detected no matter how late they arrive.
    """
    out = OutputFolder(spark, out_dir)
    processed_samples = AppendTable(out, "counted_samples", "obs_date")
    table = KeyedTable(out, "lake_status", SITE_PERIOD_KEYS, "period_end")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        load_id = f"batch {batch_id}"
        new_samples = batch.distinct()
        date_ranges = get_month_ranges(batch)
        if processed_samples.exists():
            new_samples = new_samples.join(
                processed_samples.read(date_ranges), "sample_id", "left_anti"
            )
        samples = processed_samples.append(new_samples, load_id)
        merge_readings(
            table,
            samples,
            date_ranges,
            {name: name for name in STATUS_VARIABLES},
            MONTHLY_AGGREGATES,
            load_id,
        )

    samples = stream_table(out, data_dir, "lake_samples", batch_bytes)
    samples = samples.select("sample_id", *SITE_DAY_KEYS, *STATUS_VARIABLES)
    return run_batches(samples, out, "lake_status", process_batch, table).drop("days")
