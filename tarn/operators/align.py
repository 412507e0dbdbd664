"""Align sparse time series from multiple sources on common dates."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame

from tarn.functions.numbers import literal
from tarn.functions.windows import over_clause
from tarn.operators.frames import aggregate, broadcast_if_small, derive, union_all
from tarn.session import checkpoint_with_counts

READINGS_PER_TASK = 500_000


def daily_means(
    readings: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] | Mapping[str, str],
    time: str = "obs_date",
) -> DataFrame:
    """Average each column per key and day. `columns` may map output names to SQL expressions."""
    exprs = (
        columns
        if isinstance(columns, Mapping)
        else {column: column for column in columns}
    )
    means = {name: f"avg({expr})" for name, expr in exprs.items()}
    return aggregate(readings, [*keys, time], **means)


def copartition_series(
    sources: Sequence[DataFrame], keys: Sequence[str], time: str = "obs_date"
) -> list[DataFrame]:
    """Co-partition `sources` by `keys` so that later per-key operations avoid a shuffle.

    The partition count scales with the input to keep partition size bounded. Skewed keys, with over
    two readings per day of their date range, are pre-aggregated in parallel with `daily_means`, so
    a key's load on one task is bounded however many gauges it has. All columns other than `keys`
    and `time` must therefore be numeric.
    """
    dates = union_all(
        source.selectExpr(f"{source_idx} AS _source", *keys, time)
        for source_idx, source in enumerate(sources)
    )
    n_days_expr = f"coalesce(datediff(max({time}), min({time})), 0) + 1"
    key_stats = aggregate(
        dates, ["_source", *keys], n_rows="count(*)", n_days=n_days_expr
    )
    skew_conditions = [
        f"crowded AND _source = {source_idx}" for source_idx in range(len(sources))
    ]
    key_stats, *skew_counts = checkpoint_with_counts(
        derive(key_stats, crowded="n_rows > 2 * n_days"), *skew_conditions
    )
    (n_rows,) = key_stats.selectExpr(
        "coalesce(sum(if(crowded, n_days, n_rows)), 0)"
    ).first()
    parallelism = key_stats.sparkSession.sparkContext.defaultParallelism
    n_partitions = parallelism * (n_rows // (parallelism * READINGS_PER_TASK) + 1)

    def repartition_source(
        readings: DataFrame, condition: str, n_skewed: int
    ) -> DataFrame:
        if n_skewed:
            skewed_keys = broadcast_if_small(
                key_stats.filter(condition).select(*keys), n_skewed
            )
            skewed, unskewed = (
                readings.join(skewed_keys, list(keys), how) for how in ("semi", "anti")
            )
            columns = [
                column for column in readings.columns if column not in (*keys, time)
            ]
            readings = daily_means(skewed, keys, columns, time).unionByName(unskewed)
        return readings.repartition(n_partitions, *keys)

    return list(map(repartition_source, sources, skew_conditions, skew_counts))


def align_to_spine(
    spine: DataFrame, sources: Iterable[DataFrame], on: Sequence[str]
) -> DataFrame:
    """Return the `daily_means` of `spine` and all sources for the keys and dates in `spine`.

    `on` lists the key columns followed by the date column. Unlike a join, a union and aggregation
    needs no sort. It also needs no shuffle if the inputs come from `copartition_series`.
    """
    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    readings = reduce(union_by_name, sources, derive(spine, _on_spine="1D"))
    *keys, time = on
    daily = daily_means(
        readings, keys, [c for c in readings.columns if c not in on], time
    )
    return daily.filter("_on_spine IS NOT NULL").drop("_on_spine")


def merge_outer(sources: Iterable[DataFrame], on: Sequence[str]) -> DataFrame:
    """Combine `sources` with a full outer join on the `on` columns."""
    return reduce(lambda left, right: left.join(right, list(on), "full"), sources)


@dataclass(frozen=True)
class Segment:
    """An inclusive date range in which the series in column `source` takes precedence."""

    source: str
    start: date
    end: date


def splice_series(
    daily: DataFrame,
    keys: Sequence[str],
    name: str,
    default: str,
    segments: Sequence[Segment],
    time: str = "obs_date",
) -> DataFrame:
    """Splice source columns by date into column `name`, recording the source in `<name>_source`.

    A segment applies only to keys with at least one non-null value in its source. Gaps within a
    segment are not filled from another source, since providers' methods differ.
    """
    source_cases = " ".join(
        f"WHEN count({s.source}) {over_clause(keys)} > 0 "
        f"AND {time} BETWEEN {literal(s.start)} AND {literal(s.end)} THEN {literal(s.source)}"
        for s in segments
    )
    with_source = derive(
        daily, **{f"{name}_source": f"CASE {source_cases} ELSE {literal(default)} END"}
    )
    value_cases = " ".join(
        f"WHEN {literal(s.source)} THEN {s.source}" for s in segments
    )
    return derive(
        with_source, **{name: f"CASE {name}_source {value_cases} ELSE {default} END"}
    )
