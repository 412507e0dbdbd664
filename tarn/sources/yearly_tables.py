"""Incrementally loaded tables whose write cost scales with the load rather than the full history.

Each table is plain Parquet, partitioned by the year of a date column. A single Spark job merges a
load with the affected partitions and rewrites them, leaving the others untouched. Files are never
overwritten, so the latest manifest maps each partition to its current version.
"""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from tarn.functions.numbers import literal
from tarn.operators.frames import aggregate, broadcast_if_small, derive, can_broadcast
from tarn.session import checkpoint, checkpoint_with_counts, configured
from tarn.sources.store import PARQUET, OutputFolder

# Inclusive start and end dates of a range of whole months within one year.
DateRange = tuple[date, date]

# The cost of a small load spanning many years depends on file count, not size, so use all cores.
SMALL_PARTITION_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"}


def get_month_ranges(df: DataFrame, date_expr: str = "obs_date") -> list[DateRange]:
    """Return the range of `date_expr` for each year in `df`, expanded to whole months."""
    bounds = {
        "first": f"trunc(min({date_expr}), 'month')",
        "last": f"last_day(max({date_expr}))",
    }
    return [
        (row.first, row.last)
        for row in aggregate(df, [f"year({date_expr})"], **bounds).collect()
    ]


def build_date_range_filter(
    date_ranges: Iterable[DateRange], date_col: str = "obs_date"
) -> str:
    """Build a SQL predicate for `date_col` in any of `date_ranges`, enabling Parquet file skipping."""
    predicates = (
        f"{date_col} BETWEEN {literal(start)} AND {literal(end)}"
        for start, end in date_ranges
    )
    return " OR ".join(predicates) or "false"


class _YearlyTable:
    """Table `name` in `out`, partitioned by the year of `date_col`, or by load if it is None."""

    def __init__(self, out: OutputFolder, name: str, date_col: str | None = None):
        self.day = date_col
        self._folder = out.folder(name)

    def exists(self) -> bool:
        return self._folder.latest is not None

    @property
    def last_load(self) -> str | None:
        return self._folder.latest.label if self.exists() else None

    def has_load(self, load_id: str) -> bool:
        """Return whether `load_id` is the latest load, the only one a restarted job can replay."""
        return self.last_load == load_id

    def read(self, date_ranges: Sequence[DateRange] | None = None) -> DataFrame:
        """Read the table, optionally filtered to `date_ranges`."""
        if date_ranges is None:
            return self._partitions(self._versions)
        years = (str(start.year) for start, _ in date_ranges)
        return self._partitions(years).filter(
            build_date_range_filter(date_ranges, self.day)
        )

    @property
    def _versions(self) -> dict[str, int]:
        return self._folder.latest.state if self.exists() else {}

    def _partitions(self, partitions: Iterable[str]) -> DataFrame:
        existing = sorted(self._versions.keys() & set(partitions))
        paths = [
            f"{self._folder.version_path(self._versions[p])}/part={p}" for p in existing
        ]
        return self._folder.read(paths)

    def _rows_per_year(self, df: DataFrame) -> dict[str, int]:
        return dict(
            aggregate(df, [f"string(year({self.day}))"], n="count(*)").collect()
        )

    def _replace(self, partitions: Iterable[str], df: DataFrame, load_id: str) -> None:
        """Commit a new version that replaces `partitions` with `df`."""
        version = self._folder.next_number
        unchanged = {
            part: self._versions[part]
            for part in self._versions.keys() - set(partitions)
        }

        def write_partitions(path: str) -> dict:
            partitioned = derive(
                df, part=f"year({self.day})" if self.day else str(version)
            )
            with configured(df.sparkSession, SMALL_PARTITION_CONF):
                partitioned.hint("rebalance", "part").write.parquet(
                    path, partitionBy="part"
                )
            names = (
                name
                for name in self._folder.files.names(path)
                if name.startswith("part=")
            )
            return unchanged | {name.removeprefix("part="): version for name in names}

        self._folder.commit(write_partitions, load_id, PARQUET, df.schema)


class AppendTable(_YearlyTable):
    """An append-only table that tags each row with its `load_id`."""

    def append(self, df: DataFrame, load_id: str) -> DataFrame:
        """Append a load unless it is a replay of the latest one, and return its stored rows."""
        if not self.has_load(load_id):
            df = derive(df, load_id=literal(load_id))
            year_counts = {}
            if self.day and self.exists():
                df = checkpoint(df)
                year_counts = self._rows_per_year(df)
                df = self._partitions(year_counts).unionByName(df)
            self._replace(year_counts, df, load_id)
        return self.last_rows()

    def last_rows(self) -> DataFrame:
        """Return the rows of the latest load."""
        return (
            self._folder.read()
            .filter(f"load_id = {literal(self.last_load)}")
            .drop("load_id")
        )


class KeyedTable(_YearlyTable):
    """A table with one row per key. `keys` must include `date_col`."""

    def __init__(
        self, out: OutputFolder, name: str, keys: Sequence[str], date_col: str
    ):
        super().__init__(out, name, date_col)
        self.keys = list(keys)

    def upsert(
        self, updates: DataFrame, load_id: str = "", remove_if: str = "false"
    ) -> None:
        """Upsert `updates`, which must be unique by key, unless this replays the latest load.

        Rows matching `remove_if` delete their keys from the table instead.
        """
        if load_id and self.has_load(load_id):
            return
        if not self.exists():
            self._replace([], updates.filter(f"NOT ({remove_if})"), load_id)
            return
        updates = checkpoint(updates)
        year_counts = self._rows_per_year(updates)
        existing = self._partitions(year_counts)
        n_rows = sum(year_counts.values())
        if can_broadcast(n_rows):
            changed_keys = broadcast_if_small(updates.select(*self.keys), n_rows)
        else:
            changed_keys = self._shared_keys(existing, updates)
        unchanged = existing.join(changed_keys, self.keys, "left_anti")
        self._replace(
            year_counts,
            updates.filter(f"NOT ({remove_if})").unionByName(unchanged),
            load_id,
        )

    def lookup(self, keys_df: DataFrame, date_ranges: Sequence[DateRange]) -> DataFrame:
        """Return the rows matching `keys_df`, whose dates must all fall within `date_ranges`."""
        existing = self.read(date_ranges)
        return existing.join(
            self._shared_keys(existing, keys_df), self.keys, "left_semi"
        )

    def _shared_keys(self, existing: DataFrame, incoming: DataFrame) -> DataFrame:
        """Return the keys present in both DataFrames, shuffling only the key columns.

        A large load is mostly new keys, so the intersection can often be broadcast even when the
        load's full key set cannot.
        """
        matched_keys = existing.select(*self.keys).join(
            incoming, self.keys, "left_semi"
        )
        return broadcast_if_small(*checkpoint_with_counts(matched_keys, "true"))
