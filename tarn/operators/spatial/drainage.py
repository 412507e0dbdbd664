"""Drainage basin delineation from a D8 flow-direction raster."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from tarn.functions.numbers import cell_index, literal
from tarn.operators.frames import aggregate, broadcast_if_small, derive
from tarn.operators.spatial.paths import follow_paths
from tarn.operators.spatial.rivers import OUTLET_KEYS, Rivers
from tarn.session import checkpoint_with_counts

# East and north offsets for direction codes 1 to 8, anticlockwise from east.
D8_X_OFFSETS = (1, 1, 0, -1, -1, -1, 0, 1)
D8_Y_OFFSETS = (0, 1, 1, 1, 0, -1, -1, -1)


@dataclass(frozen=True)
class Basins:
    """Possibly nested basins, represented as unions of disjoint sub-basins.

    A sub-basin contains the cells that share the same first downstream outlet. Pre-aggregating by
    sub-basin avoids processing a cell once for every basin that contains it.
    """

    keys: Sequence[str]
    cell_size: int
    # `ix`, `iy`, the first outlet or terminal cell downstream (`OUTLET_KEYS`), and `steps` to it.
    sub_basins: DataFrame
    # Each basin's keys and `OUTLET_KEYS`, plus the keys packed into a `basin` struct.
    outlets: DataFrame
    rivers: Rivers

    @cached_property
    def _parts(self) -> DataFrame:
        membership, n_rows = checkpoint_with_counts(
            self.rivers.upstream(self.outlets, self.keys), "true"
        )
        return broadcast_if_small(membership, n_rows)

    def assemble(self, sub_basin_df: DataFrame) -> DataFrame:
        """Join each sub-basin row to every basin that contains the sub-basin."""
        return sub_basin_df.join(self._parts, OUTLET_KEYS)

    def gather(
        self,
        sub_basin_df: DataFrame,
        group_by: Sequence[str],
        having: str = "true",
        **agg_exprs: str,
    ) -> DataFrame:
        """Aggregate sub-basin rows by basin and `group_by`, as in `Rivers.accumulate`."""
        totals = self.rivers.accumulate(sub_basin_df, group_by, having, **agg_exprs)
        outlets = broadcast_if_small(self.outlets, self.rivers.max_outlets)
        return aggregate(
            totals.join(outlets, OUTLET_KEYS), [*self.keys, *group_by], **agg_exprs
        ).filter(having)

    def cells(self) -> DataFrame:
        """Return every cell of every basin, with its flow path length to the outlet, `n_steps`."""
        return self.assemble(self.sub_basins).selectExpr(
            *self.keys, "ix", "iy", "steps + steps_on AS n_steps"
        )

    def extents(self) -> DataFrame:
        """Return each basin's `n_cells`, `area_km2` and bounding box."""
        size = self.cell_size
        bbox_exprs = {
            "x0": "min(x0)",
            "y0": "min(y0)",
            "x1": "max(x1)",
            "y1": "max(y1)",
        }
        agg_exprs = {"n_cells": "sum(n_cells)", **bbox_exprs}
        cells = derive(
            self.sub_basins, n_cells="1L", x0="ix", y0="iy", x1="ix", y1="iy"
        )
        return self.gather(
            aggregate(cells, OUTLET_KEYS, **agg_exprs), [], **agg_exprs
        ).selectExpr(
            *self.keys,
            "n_cells",
            f"{self._area_km2} AS area_km2",
            f"x0 * {size}D AS min_x",
            f"y0 * {size}D AS min_y",
            f"(x1 + 1D) * {size} AS max_x",
            f"(y1 + 1D) * {size} AS max_y",
        )

    @property
    def _area_km2(self) -> str:
        return f"n_cells * {literal(self.cell_size**2 / 1e6)}"

    def merged(self, basin_groups: DataFrame, keys: Sequence[str]) -> "MergedBasins":
        """Merge the basins that share the same `keys` in `basin_groups` (one row per basin)."""
        outlets = self.outlets.join(basin_groups, list(self.keys)).select(
            *keys, *OUTLET_KEYS, "basin"
        )
        return MergedBasins(keys, self.cell_size, self.sub_basins, outlets, self.rivers)

    def grid_weights(self, grid_size: int) -> DataFrame:
        """Return each basin's `area_m2` in each cell of a coarser, aligned grid."""
        ratio, remainder = divmod(grid_size, self.cell_size)
        if remainder:
            raise ValueError(
                f"cells of {self.cell_size} m do not fill cells of {grid_size} m"
            )
        coarse = derive(
            self.sub_basins, ix=cell_index("ix", ratio), iy=cell_index("iy", ratio)
        )
        counts = aggregate(coarse, [*OUTLET_KEYS, "ix", "iy"], cells="count(*)")
        area = f"sum(cells) * {self.cell_size**2}D"
        return aggregate(self.assemble(counts), [*self.keys, "ix", "iy"], area_m2=area)


class MergedBasins(Basins):
    """Unions of basins, in which one outlet may lie upstream of another with the same keys."""

    def gather(
        self,
        sub_basin_df: DataFrame,
        group_by: Sequence[str],
        having: str = "true",
        **agg_exprs: str,
    ) -> DataFrame:
        return aggregate(
            self.assemble(sub_basin_df), [*self.keys, *group_by], **agg_exprs
        ).filter(having)

    def areas(self) -> DataFrame:
        """Return each union's `n_cells`, `n_shared_cells` (in multiple basins) and `area_km2`."""
        counts = self.gather(
            aggregate(self.sub_basins, OUTLET_KEYS, cells="count(*)"),
            [],
            n_cells="sum(cells)",
            n_shared_cells="sum(if(first_basin < last_basin, cells, 0))",
        )
        return derive(counts, area_km2=self._area_km2)


def _direction_offset(offsets: Sequence[int]) -> str:
    return f"if(direction BETWEEN 1 AND 8, get({literal(offsets)}, direction - 1), 0)"


def _trace_flow(flow: DataFrame, outlet_cells: DataFrame, tile_size: int) -> DataFrame:
    """Trace each cell (`x`, `y`) downstream to the first outlet or terminal cell.

    Paths stop at outlets, so each outlet gets a second row, with `hops` 1, for its outflow. That
    row's node is placed in a virtual column between the raster's columns.
    """
    directions = flow.selectExpr(
        "bigint(ix) AS x", "bigint(iy) AS y", "nvl(direction, 0) AS direction"
    )
    cells = aggregate(
        directions.unionByName(outlet_cells, allowMissingColumns=True),
        ["x", "y"],
        is_outlet="bool_or(direction IS NULL)",
        direction="max(direction)",
    ).filter("direction IS NOT NULL")
    nodes = cells.selectExpr("*", "explode(sequence(0, int(is_outlet))) AS hops")
    outflow_flag = "int(hops = 1 OR NOT is_outlet)"
    edges = nodes.selectExpr(
        "is_outlet",
        "hops",
        "2 * x + hops AS x",
        "y",
        f"2 * (x + {outflow_flag} * {_direction_offset(D8_X_OFFSETS)}) AS to_x",
        f"y + {outflow_flag} * {_direction_offset(D8_Y_OFFSETS)} AS to_y",
        "1 AS steps",
    )
    return derive(
        follow_paths(edges, [], tile_size), x="(x - hops) div 2", to_x="to_x div 2"
    )


def delineate(
    flow: DataFrame,
    outlets: DataFrame,
    keys: Sequence[str],
    cell_size: int,
    tile_size: int = 512,
) -> Basins:
    """Delineate the basin of each outlet (keys, `x`, `y`) on a raster of (`ix`, `iy`, `direction`).

    Flow stops at an unknown direction or a missing cell, may contain cycles, and continues through
    other outlets. Outlets outside the raster have no basin.
    """
    outlet_cells = outlets.selectExpr(
        *keys, *(f"floor({c} / {cell_size}) AS {c}" for c in "xy")
    )
    paths = _trace_flow(flow, outlet_cells.select("x", "y"), tile_size)
    outlet_paths = paths.filter("is_outlet").withColumnsRenamed(
        dict(zip("xy", OUTLET_KEYS))
    )
    basin_outlets = outlet_cells.toDF(*keys, *OUTLET_KEYS).selectExpr(
        "*", f"struct({', '.join(keys)}) AS basin"
    )
    valid_outlets, n_outlets = checkpoint_with_counts(
        basin_outlets.join(outlet_paths, OUTLET_KEYS, "left_semi"), "true"
    )
    outflows = outlet_paths.filter("hops = 1").select(
        *OUTLET_KEYS, "to_x", "to_y", "steps"
    )
    sub_basins = paths.filter("hops = 0").selectExpr(
        "int(x) AS ix", "int(y) AS iy", "to_x AS outlet_x", "to_y AS outlet_y", "steps"
    )
    return Basins(
        keys, cell_size, sub_basins, valid_outlets, Rivers.link(outflows, n_outlets)
    )
