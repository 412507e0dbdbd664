"""Area-weighted weather per surveyed basin, updated as new or revised grid slices arrive."""

from pyspark.sql import DataFrame, SparkSession

from tarn.operators.frames import aggregate, derive
from tarn.operators.spatial import grids
from tarn.operators.spatial.grids import GRID_DAY_KEYS, SLICE_KEYS
from tarn.plans.gridded import convert_to_celsius, filter_rain_and_temperature
from tarn.plans.outlines import BASIN_KEYS, overlap_weights
from tarn.sources.store import OutputFolder
from tarn.sources.tables import compute_tables_signature
from tarn.sources.yearly_tables import AppendTable, KeyedTable, get_month_ranges
from tarn.streaming.feed import MAX_BATCH_BYTES, run_batches, stream_table

BASIN_DAY_KEYS = [*BASIN_KEYS, *GRID_DAY_KEYS]
SLICE_VERSION_KEYS = [*SLICE_KEYS, "slice_id"]


def _compute_basin_contributions(
    batch: DataFrame, weights: DataFrame, batch_id: int
) -> DataFrame:
    """Compute the weighted totals per slice and basin for a batch.

    Each slice also gets a marker row with a NULL `basin_id`, so that an empty slice still
    supersedes earlier versions.
    """
    shapes = grids.tile_shapes(grids.with_extent(batch))
    values = grids.newest_values(batch, grids.with_tiles(weights, shapes))
    totals = grids.weighted_totals(values, [*SLICE_VERSION_KEYS, *BASIN_KEYS])
    markers = aggregate(batch, SLICE_KEYS, slice_id="max(slice_id)")
    return derive(
        totals.unionByName(markers, allowMissingColumns=True), batch_no=f"{batch_id}L"
    )


def _compute_changed_totals(history: DataFrame, batch_id: int) -> DataFrame:
    """Recompute totals for the basin days changed by this batch, or NULL if no values remain."""
    active_batch_expr = "max_by(batch_no, struct(slice_id, -batch_no))"
    active_batches = aggregate(
        history.filter("basin_id IS NULL"), SLICE_KEYS, counting=active_batch_expr
    )
    totals = aggregate(
        history.filter("basin_id IS NOT NULL").join(active_batches, SLICE_KEYS),
        BASIN_DAY_KEYS,
        changed=f"bool_or(counting = {batch_id})",
        **{
            c: f"sum(if(batch_no = counting, {c}, NULL))"
            for c in ("amount", "area", "cells")
        },
    )
    return totals.filter("changed")


def stream_basin_weather(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Incrementally compute the same series as `surveyed_basin_weather`.

    Only each slice's totals per basin are stored, not the raw grids. A newer slice version replaces
    those totals, and basin days with no remaining values are deleted. The totals are valid only for
    the basin outlines used in the first run, so the stream fails if the outlines change.
    """
    out = OutputFolder(spark, out_dir)
    out.pin(
        "basin_vertices", compute_tables_signature(spark, data_dir, "basin_vertices")
    )
    weights = out.stage("stream_weights", lambda: overlap_weights(spark, data_dir))
    contributions = AppendTable(out, "slice_contributions", "obs_date")
    table = KeyedTable(out, "basin_weather", BASIN_DAY_KEYS, "obs_date")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        load_id = f"batch {batch_id}"
        contributions.append(
            _compute_basin_contributions(batch, weights, batch_id), load_id
        )
        totals = _compute_changed_totals(
            contributions.read(get_month_ranges(batch)), batch_id
        )
        series = convert_to_celsius(
            grids.area_weighted_means(totals, weights, BASIN_KEYS)
        )
        table.upsert(series, load_id, remove_if="coverage IS NULL")

    slices = filter_rain_and_temperature(
        stream_table(out, data_dir, "grid_slices", batch_bytes)
    )
    return run_batches(slices, out, "basin_weather", process_batch, table)
