"""Downstream reachability between outlets, without materializing the transitive closure.

Uses binary lifting: each outlet is linked to the 1st, 2nd, 4th, 8th... outlet downstream. Any
distance is a sum of these jumps, so one pass per jump length propagates values along entire rivers,
with one row per outlet in each pass.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tarn.operators.frames import aggregate, broadcast_if_small, derive
from tarn.session import checkpoint_with_counts

OUTLET_KEYS = ["outlet_x", "outlet_y"]
DOWNSTREAM_KEYS = ["to_x", "to_y"]


@dataclass(frozen=True)
class Rivers:
    """A river network of at most `max_outlets` outlets, with no links by default."""

    max_outlets: int
    # One table per jump length: `OUTLET_KEYS`, `DOWNSTREAM_KEYS` and the `steps` between them.
    jumps: Sequence[DataFrame] = ()
    # Outlets (`OUTLET_KEYS`) that drain into a cycle (`loop`); `on_loop` flags the cycle's members.
    loops: DataFrame | None = None

    @classmethod
    def link(cls, outflows: DataFrame, max_outlets: int) -> "Rivers":
        """Build the network from one row per outlet, with `steps` to the next outlet or path end."""

        def key_by_source(links: DataFrame, *columns: str) -> DataFrame:
            lookup = links.selectExpr("outlet_x AS to_x", "outlet_y AS to_y", *columns)
            return broadcast_if_small(lookup, max_outlets)

        links = outflows.filter("outlet_x != to_x OR outlet_y != to_y")
        links = links.join(key_by_source(outflows), DOWNSTREAM_KEYS, "left_semi")
        links, jumps, prev_n_links = derive(links, least="struct(to_x, to_y)"), [], None
        while True:
            links, n_links = checkpoint_with_counts(links, "true")
            if not n_links:
                return cls(max_outlets, jumps)
            # Only links into cycles remain indefinitely. By now each spans its entire cycle.
            if n_links == prev_n_links and 2 ** len(jumps) >= n_links:
                cycle_links = links.join(
                    key_by_source(links, "least AS loop"), DOWNSTREAM_KEYS
                )
                endpoints_expr = "stack(2, outlet_x, outlet_y, false, to_x, to_y, true)"
                endpoints = cycle_links.selectExpr(
                    f"{endpoints_expr} AS (outlet_x, outlet_y, on_loop)", "loop"
                )
                loops = aggregate(
                    endpoints, [*OUTLET_KEYS, "loop"], on_loop="bool_or(on_loop)"
                )
                return cls(max_outlets, jumps, loops)
            jumps.append(links)
            prev_n_links = n_links
            next_links = key_by_source(
                links, "struct(to_x, to_y, steps, least) AS next"
            )
            links = links.join(next_links, DOWNSTREAM_KEYS).selectExpr(
                *OUTLET_KEYS,
                "next.to_x",
                "next.to_y",
                "steps + next.steps AS steps",
                "least(least, next.least) AS least",
            )

    def accumulate(
        self,
        per_outlet: DataFrame,
        group_keys: Sequence[str],
        predicate: str = "true",
        **agg_exprs: str,
    ) -> DataFrame:
        """Aggregate each outlet's rows with those of all upstream outlets, per `group_keys`.

        `agg_exprs` must support re-aggregating their own results. Rows that fail `predicate` are
        dropped immediately, so it must only reject rows that no other outlet can contribute to.
        """
        local_values = totals = per_outlet.filter(predicate)
        self_and_downstream = (
            "stack(2, outlet_x, outlet_y, to_x, to_y) AS (outlet_x, outlet_y)"
        )
        for jump in self.jumps:
            propagated = totals.join(
                broadcast_if_small(jump, self.max_outlets), OUTLET_KEYS, "left"
            )
            propagated = propagated.selectExpr(
                self_and_downstream, *group_keys, *agg_exprs
            ).dropna(subset=OUTLET_KEYS)
            totals = aggregate(
                propagated, [*OUTLET_KEYS, *group_keys], **agg_exprs
            ).filter(predicate)
        if self.loops is None:
            return totals
        # Outlets on a cycle were overcounted. Recompute them from all outlets that drain into it.
        cycle_members = self.loops.filter("on_loop").drop("on_loop")
        cycle_totals = aggregate(
            local_values.join(self.loops, OUTLET_KEYS),
            ["loop", *group_keys],
            **agg_exprs,
        ).filter(predicate)
        acyclic_totals = totals.join(cycle_members, OUTLET_KEYS, "left_anti")
        return acyclic_totals.unionByName(
            cycle_totals.join(cycle_members, "loop").drop("loop")
        )

    def upstream(self, outlets: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return each key's `outlets` and all outlets upstream of them, deduplicated.

        `steps_on` is the downstream distance to the key's nearest outlet. `first_basin` and
        `last_basin` are the minimum and maximum `basin` among the key's outlets on the flow path.
        """
        reached = derive(
            outlets, steps_on="0L", first_basin="basin", last_basin="basin"
        )
        agg_exprs = {
            "steps_on": "min(steps_on)",
            "first_basin": "min(first_basin)",
            "last_basin": "max(last_basin)",
        }
        self_and_upstream = """stack(2, to_x, to_y, steps_on, outlet_x, outlet_y, steps_on + steps)
            AS (outlet_x, outlet_y, steps_on)"""
        for jump in self.jumps:
            targets = reached.withColumnsRenamed(
                dict(zip(OUTLET_KEYS, DOWNSTREAM_KEYS))
            )
            expanded = targets.join(
                broadcast_if_small(jump, self.max_outlets), DOWNSTREAM_KEYS, "left"
            )
            expanded = expanded.selectExpr(
                *keys, self_and_upstream, "first_basin", "last_basin"
            )
            reached = aggregate(
                expanded.dropna(subset=OUTLET_KEYS), [*keys, *OUTLET_KEYS], **agg_exprs
            )
        return reached.select(*keys, *OUTLET_KEYS, *agg_exprs)
