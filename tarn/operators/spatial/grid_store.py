"""Weather grids partitioned by space and time, so a basin query reads only its area and period.

Slices arrive daily, with each file covering the whole map. The store holds the same rows as plain
Parquet, deduplicated to the latest versions: one table per decade, partitioned into square blocks
and sorted by tile. A decade is rewritten only if its source files have changed, so adding a day
leaves earlier decades untouched.

Reads open only the decades in the requested period. Partition pruning on the blocks of the
requested cells skips all other files, however scattered the cells are. Predicate pushdown on a few
bounding rectangles skips the Parquet pages of other tiles.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tarn.functions.numbers import cell_index
from tarn.functions.windows import over_clause
from tarn.operators.clean import slice_time
from tarn.operators.frames import aggregate, derive, can_broadcast, union_all
from tarn.operators.spatial import grids
from tarn.operators.spatial.grids import (
    GRID_DAY_KEYS,
    SLICE_KEYS,
    TILE_KEYS,
    TILE_BUCKET_KEYS,
)
from tarn.sources.store import OutputFolder

BLOCK_KEYS = ["block_x", "block_y"]
# With this many cells per block side, one decade of one variable is a file of about 100 MB.
BLOCK_CELLS, DECADE = 64, 10
# Above this many requested blocks (roughly a continent), filtering is not worthwhile.
MAX_BLOCKS = 4096
MAX_RECTANGLES = 32

_FILE_KEYS = ["var_name", *BLOCK_KEYS]
_BLOCK_NO = "shiftleft(bigint(block_x), 32) + block_y"


class Rectangle(NamedTuple):
    """An inclusive bounding box that selects tiles by their south-west cell."""

    west: int
    south: int
    east: int
    north: int

    def joined(self, other: "Rectangle") -> "Rectangle":
        return Rectangle(*map(min, self[:2], other[:2]), *map(max, self[2:], other[2:]))

    @property
    def holds_tile(self) -> str:
        x_predicate = f"ix0 BETWEEN {self.west} AND {self.east}"
        return f"({x_predicate} AND iy0 BETWEEN {self.south} AND {self.north})"


def coalesce_rectangles(rectangles: Sequence[Rectangle]) -> Sequence[Rectangle]:
    """Merge rectangles on successively coarser grids until at most `MAX_RECTANGLES` remain."""
    size = BLOCK_CELLS
    while len(rectangles) > MAX_RECTANGLES:
        size, merged = 2 * size, {}
        for rectangle in rectangles:
            grid_key = rectangle.west // size, rectangle.south // size
            merged[grid_key] = rectangle.joined(merged.get(grid_key, rectangle))
        rectangles = list(merged.values())
    return rectangles


class GridStore:
    """The stored `slices` and tile `shapes` for a date range, refreshed incrementally in `out`.

    `source` holds the slices as read from the files that the signature of `out` represents. The
    date range is inclusive, and decades outside it are neither written nor listed.
    """

    def __init__(
        self,
        out: OutputFolder,
        source: DataFrame,
        first_day: date = date.min,
        last_day: date = date.max,
    ):
        decades = [
            _store_decade(out.depending_on(digest), source, int(start))
            for start, digest in out.note(
                "grid_files", partial(_file_digests_by_decade, source)
            ).items()
            if first_day.year - DECADE < int(start) <= last_day.year
        ]
        tables, layouts = zip(
            *decades or [[_deduplicate_and_cluster(source.limit(0))] * 2]
        )
        self.slices = slice_time(union_all(tables), first_day, last_day)
        self.shapes = grids.tile_shapes(union_all(layouts))

    def cell_values(self, cells: DataFrame) -> DataFrame:
        """Look up the `cell_value` per variable and day for each row of `cells` (cell and tile).

        `cells` is scanned twice and should be materialized. If it is small, no slice is shuffled.
        """
        bbox_exprs = {
            "west": "min(ix0)",
            "south": "min(iy0)",
            "east": "max(ix0)",
            "north": "max(iy0)",
        }
        blocks = aggregate(
            _with_block(cells), [f"{_BLOCK_NO} AS number"], n="count(*)", **bbox_exprs
        )
        blocks, slices = blocks.take(MAX_BLOCKS + 1), self.slices
        if should_prune := len(blocks) <= MAX_BLOCKS:
            rectangles = coalesce_rectangles(
                [Rectangle(*block[-len(bbox_exprs) :]) for block in blocks]
            )
            slices = slices.filter(
                expr(_BLOCK_NO).isin([block.number for block in blocks])
            )
            slices = slices.filter(
                " OR ".join(r.holds_tile for r in rectangles) or "false"
            )
        slices = slices.select(*SLICE_KEYS, "cell_values")
        if should_prune and can_broadcast(sum(block.n for block in blocks)):
            return grids.extract_cell_values(slices.join(broadcast(cells), TILE_KEYS))
        salted_slices, salted_cells = grids.salt_by_day(slices, cells)
        return grids.extract_cell_values(
            salted_slices.join(salted_cells, TILE_BUCKET_KEYS)
        )

    def area_weighted_series(
        self, weights: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Compute `area_weighted_means` for materialized weights (keys, `ix`, `iy`, `area_m2`)."""
        values = self.cell_values(grids.with_tiles(weights, self.shapes))
        totals = grids.weighted_totals(values, [*keys, *GRID_DAY_KEYS])
        return grids.area_weighted_means(totals, weights, keys)


def _with_block(df: DataFrame) -> DataFrame:
    return derive(
        df,
        **{
            block_key: cell_index(tile_key, BLOCK_CELLS)
            for block_key, tile_key in zip(BLOCK_KEYS, TILE_KEYS)
        },
    )


def _file_digests_by_decade(source: DataFrame) -> dict[str, str]:
    """Map each decade's start year to a digest of its source files, without reading cell values."""
    file_hash = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"
    start = f"{DECADE} * {cell_index('year(obs_date)', DECADE)}"
    slices = source.selectExpr(
        f"{start} AS start", f"CAST({file_hash} AS decimal(38, 0)) AS file"
    )
    digests = aggregate(slices, ["start"], digest="sum(file)").collect()
    return {str(start): str(digest) for start, digest in sorted(digests)}


def _store_decade(
    out: OutputFolder, source: DataFrame, start: int
) -> tuple[DataFrame, DataFrame]:
    """Stage and return the slices and tile shapes for the decade beginning in year `start`."""
    date_range = f"make_date({start}, 1, 1) AND make_date({start + DECADE - 1}, 12, 31)"
    build_slices = partial(
        _deduplicate_and_cluster, source.filter(f"obs_date BETWEEN {date_range}")
    )
    slices = out.stage(f"grid_tiles/{start}s", build_slices, partition_by=_FILE_KEYS)
    return slices, out.stage(
        f"tile_layout/{start}s", partial(grids.tile_shapes, slices)
    )


def _deduplicate_and_cluster(slices: DataFrame) -> DataFrame:
    """Keep each slice's latest version. Deduplication and file layout share one shuffle and sort."""
    partitioned = _with_block(
        slices.select(*SLICE_KEYS, "slice_id", "cell_values")
    ).repartition(*_FILE_KEYS)
    next_slice_id = f"lead(slice_id) {over_clause([*_FILE_KEYS, *TILE_KEYS, 'obs_date'], 'slice_id')}"
    return grids.with_extent(
        derive(partitioned, _next=next_slice_id).filter("_next IS NULL").drop("_next")
    )
