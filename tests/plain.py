"""Per-site pandas reference for the feature matrices. Shares no code with the library."""

from functools import cache

import numpy as np
import pandas as pd

from tests.support import read_input

LAKE_COLUMNS = ["colour_lake", "chla_lake", "tp_lake", "pti", "biovolume", "cyano"]
MEASUREMENT_COLUMNS = [
    "pptn",
    "air_temp",
    "wind_speed",
    "pet",
    "q",
    "tp_catch",
    *LAKE_COLUMNS,
]
WIND_FLAG_COLUMNS = [
    "wind_under_q20",
    "wind_under_q40",
    "wind_over_q60",
    "wind_over_q80",
]
FLAG_COLUMNS = ["rain_day", "pptn_intense", "temp_subzero", *WIND_FLAG_COLUMNS]
ALL_WIND_FLAG_COLUMNS = [f"wind_under_q{p}" for p in range(10, 51, 10)] + [
    f"wind_over_q{p}" for p in range(50, 91, 10)
]
MONTHLY_SUM_COLUMNS = [
    "pptn",
    "pet",
    "rain_day",
    "pptn_intense",
    *ALL_WIND_FLAG_COLUMNS,
]
STATUS_THRESHOLDS = {
    "status_tp": ("tp_lake", 20, 39),
    "status_chla": ("chla_lake", 10.5, 20),
    "status_cyano": ("cyano", 1, 2),
}

SiteFrames = dict[int, pd.DataFrame]


def concat_sites(sites: SiteFrames, time: str = "period_end") -> pd.DataFrame:
    """Concatenate per-site frames, adding `site_id` and the index as a date column named `time`."""
    df = pd.concat(sites, names=["site_id", time]).reset_index()
    return df.assign(**{time: df[time].dt.date})


def compute_daily_means(rows: pd.DataFrame, columns: list[str]) -> pd.DataFrame:
    return rows.groupby([rows.site_id, pd.to_datetime(rows.obs_date)])[columns].mean()


def split_by_site(rows: pd.DataFrame) -> SiteFrames:
    return {
        site: site_df.droplevel(0).sort_index()
        for site, site_df in rows.groupby(level=0)
    }


def classify_values(
    values: pd.Series, bounds: list[float], labels: list[str]
) -> pd.Series:
    binned = pd.cut(
        values.round(9), [-np.inf, *bounds, np.inf], right=False, labels=labels
    )
    return binned.astype(object)


def add_status_columns(periods: pd.DataFrame, suffix: str = "") -> pd.DataFrame:
    return periods.assign(
        **{
            name
            + suffix: classify_values(
                periods[column + suffix], thresholds, ["HG", "M", "PB"]
            )
            for name, (column, *thresholds) in STATUS_THRESHOLDS.items()
        }
    )


def load_daily_colour(data_dir: str) -> pd.DataFrame:
    """Return both providers' colour, the selected `provider` and its `colour` per site and day."""
    samples = read_input(data_dir, "lake_samples")
    is_waterworks = samples.provider == "waterworks"
    colour = samples.colour
    by_provider = samples.assign(
        agency=colour.mask(is_waterworks), waterworks=colour.where(is_waterworks)
    )
    daily_df = compute_daily_means(by_provider, ["agency", "waterworks"])
    dates = daily_df.index.get_level_values(1)
    has_waterworks = daily_df.waterworks.groupby(level=0).transform("count") > 0
    use_waterworks = has_waterworks & (dates.year >= 1999) & (dates.year <= 2012)
    colour = daily_df.waterworks.where(use_waterworks, daily_df.agency).where(
        dates > "1982-08-01"
    )
    return daily_df.assign(
        colour=colour, provider=np.where(use_waterworks, "waterworks", "agency")
    )


@cache
def days(data_dir: str, since: str = "1980") -> SiteFrames:
    """Build each site's daily matrix, including the wind flags used by the monthly matrix."""

    def load_daily_means(table, **columns):
        df = read_input(data_dir, table)
        df = df.assign(rr=df.rr.clip(lower=0)) if "rr" in df else df
        return compute_daily_means(df, list(columns.values())).set_axis(
            list(columns), axis=1
        )

    matrix = load_daily_means(
        "weather_daily", pptn="rr", air_temp="tg", wind_speed="wind", pet="pet"
    )
    for measurements in (
        load_daily_means("discharge_daily", q="q"),
        load_daily_means("river_samples", tp_catch="tp"),
        load_daily_colour(data_dir).colour.rename("colour_lake"),
        load_daily_means("lake_samples", chla_lake="chla", tp_lake="tp"),
        load_daily_means(
            "ecology_samples", pti="pti", biovolume="biovolume", cyano="cyano"
        ),
    ):
        matrix = matrix.join(measurements)
    sites = split_by_site(matrix[matrix.index.get_level_values(1) >= since])
    for site, df in sites.items():
        rain = df.pptn.round(9)
        wind = df.wind_speed.round(9)
        flags = dict(
            zip(FLAG_COLUMNS, (rain > 0, rain > 8.2, df.air_temp.round(9) < 0))
        )
        for name in ALL_WIND_FLAG_COLUMNS:
            threshold = np.round(df.wind_speed.quantile(int(name[-2:]) / 100), 9)
            flags[name] = wind < threshold if "under" in name else wind > threshold
        sites[site] = df.join(pd.DataFrame(flags).astype(int))
    return sites


def resample_periods(
    rows: pd.DataFrame, rule: str, sums: list[str], means: list[str]
) -> pd.DataFrame:
    periods = rows.assign(rel_res_time=1 / rows.q.replace(0, np.nan)).resample(rule)
    return periods[sums].sum().join(periods[means].mean())


def yearly(values: pd.DataFrame, index: pd.DatetimeIndex, suffix: str) -> pd.DataFrame:
    """Repeat each year's values for all of that year's periods in `index`."""
    return values.reindex(index.year).set_axis(index).add_suffix(suffix)


def compute_winter_sums(
    periods: pd.DataFrame, first: int, last: int, start: pd.Timestamp
) -> pd.DataFrame:
    winter_df = periods[(periods.index.month >= first) | (periods.index.month <= last)]
    sums = winter_df.groupby(
        winter_df.index.year + (winter_df.index.month >= first)
    ).sum(min_count=1)
    covers_winter_start = [
        (year - 1, first) >= (start.year, start.month) for year in sums.index
    ]
    return yearly(sums.loc[covers_winter_start], periods.index, "_wintersum")


def compute_previous_summer_means(
    rows: pd.DataFrame, months: range, index: pd.DatetimeIndex
) -> pd.DataFrame:
    summer_df = rows[rows.index.month.isin(months)]
    return yearly(
        summer_df.groupby(summer_df.index.year + 1).mean(), index, "_prevsummer"
    )


@cache
def seasons(data_dir: str) -> SiteFrames:
    sum_columns = ["pptn", "pet", "q", *FLAG_COLUMNS]
    sites = {}
    for site, daily_df in days(data_dir).items():
        seasonal_df = resample_periods(
            daily_df,
            "QE-JAN",
            sum_columns,
            [name for name in MEASUREMENT_COLUMNS if name not in sum_columns],
        )
        seasonal_df["q"] = (86400 * seasonal_df.q).replace(0, np.nan)
        lag_features = [
            seasonal_df.shift().add_suffix("_lag1"),
            compute_winter_sums(seasonal_df[sum_columns], 11, 4, daily_df.index[0]),
            compute_previous_summer_means(
                seasonal_df[[*LAKE_COLUMNS[:3], "cyano"]],
                range(5, 11),
                seasonal_df.index,
            ),
        ]
        season_names = seasonal_df.index.month.map(
            {1: "wint", 4: "spr", 7: "summ", 10: "aut"}
        )
        sites[site] = seasonal_df.join(lag_features).assign(season=season_names)
    return sites


def _join_upstream_columns(
    data_dir: str, sites: SiteFrames, **columns: str
) -> SiteFrames:
    stations = read_input(data_dir, "stations")
    upstream_by_site = dict(zip(stations.site_id, stations.upstream_site_id))
    return {
        site: df.assign(
            **{
                alias: sites.get(upstream_by_site.get(site), {}).get(source, np.nan)
                for alias, source in columns.items()
            }
        )
        for site, df in sites.items()
    }


@cache
def months(data_dir: str) -> SiteFrames:
    mean_columns = [
        "air_temp",
        "wind_speed",
        "q",
        "rel_res_time",
        "tp_catch",
        *LAKE_COLUMNS,
    ]
    sites = {
        site: add_status_columns(
            resample_periods(daily_df, "ME", MONTHLY_SUM_COLUMNS, mean_columns)
        )
        for site, daily_df in days(data_dir).items()
    }
    upstream_columns = {
        f"{name}_up": f"{name}_lake" for name in ("tp", "chla", "colour")
    }
    return _join_upstream_columns(data_dir, sites, **upstream_columns)


@cache
def monthly_matrix(data_dir: str) -> SiteFrames:
    sites = {}
    for site, monthly_df in months(data_dir).items():
        lagged_df, month = monthly_df.shift(), monthly_df.index.month
        rolling_mean_inputs = lagged_df[["tp_catch", "air_temp", "q", "rel_res_time"]]
        lake_samples = days(data_dir)[site][["tp_lake", "chla_lake", "cyano"]]
        lag_features = [
            lagged_df.add_suffix("_lag1m"),
            *(
                lagged_df[MONTHLY_SUM_COLUMNS]
                .rolling(n)
                .sum()
                .add_suffix(f"_lag{n}m_sum")
                for n in range(2, 7)
            ),
            *(
                rolling_mean_inputs.rolling(n).mean().add_suffix(f"_lag{n}m_av")
                for n in (2, 3)
            ),
            compute_winter_sums(
                monthly_df[MONTHLY_SUM_COLUMNS], 10, 3, monthly_df.index[0]
            ),
            add_status_columns(
                compute_previous_summer_means(
                    lake_samples, range(6, 9), monthly_df.index
                ),
                "_prevsummer",
            ),
        ]
        sites[site] = monthly_df.join(lag_features).assign(
            month_no=month,
            season=np.take(["wint", "spr", "summ", "aut"], month % 12 // 3),
            growing_season=month.isin(range(4, 10)).astype(int),
        )
    upstream_columns = {
        f"{name}_up_prevsummer": f"{name}_lake_prevsummer" for name in ("tp", "chla")
    }
    return _join_upstream_columns(data_dir, sites, **upstream_columns)


def _targets(
    sites: SiteFrames, excluded_prefixes: dict[str, str]
) -> dict[tuple[str, int], pd.DataFrame]:
    matrices = {}
    for target, prefixes in excluded_prefixes.items():
        for site, df in sites.items():
            drop_prefixes = ("biovolume", "pti", "status_", *prefixes.split())
            target_df = df.loc[
                df[target].notna(), ~df.columns.str.startswith(drop_prefixes)
            ]
            matrices |= {(target, site): target_df} if len(target_df) else {}
    return matrices


def monthly_targets(data_dir: str) -> dict[tuple[str, int], pd.DataFrame]:
    excluded_prefixes = {
        "tp_lake": "chla_lake colour_lake cyano chla_up colour_up",
        "chla_lake": "cyano rel_res_time",
        "cyano": "rel_res_time",
        "colour_lake": "chla_lake cyano chla_up",
    }
    return _targets(monthly_matrix(data_dir), excluded_prefixes)


def seasonal_targets(data_dir: str) -> dict[tuple[str, int], pd.DataFrame]:
    excluded_prefixes = {
        "cyano": "",
        "chla_lake": "cyano",
        "tp_lake": "cyano chla_lake colour_lake",
        "colour_lake": "season cyano chla_lake tp_lake tp_catch",
    }
    matrices = _targets(seasons(data_dir), excluded_prefixes)
    for key, df in matrices.items():
        temp_class_column = {"temp_class": np.where(df.air_temp > 11, "warm", "cold")}
        df = df.drop(columns="temp_subzero")
        matrices[key] = df.assign(**temp_class_column) if "chla_lake" in key else df
    return matrices


def impute_monthly_gaps(rows: pd.DataFrame) -> pd.DataFrame:
    """One-hot encode a site's monthly target matrix and impute nulls with calendar-month medians."""
    prefixes = {"month_no": "month", "season": "season"}
    encoded = pd.get_dummies(
        rows, prefixes, columns=list(prefixes), drop_first=True, dtype=float
    )
    encoded = encoded.dropna(axis=1, how="all").astype(float)
    return encoded.fillna(encoded.groupby(rows.index.month).transform("median"))


def select_complete_months(rows: pd.DataFrame, n_sparsest: int) -> pd.DataFrame:
    imputed_df = impute_monthly_gaps(rows)
    null_counts = imputed_df.isna().sum().sort_index()
    sparsest_columns = (
        null_counts[null_counts > 0]
        .sort_values(ascending=False, kind="stable")
        .index[:n_sparsest]
    )
    return imputed_df.drop(columns=sparsest_columns).dropna()


@cache
def river_days(data_dir: str) -> SiteFrames:
    def load_daily_means_since_1980(table, column):
        means = compute_daily_means(read_input(data_dir, table), [column])
        return split_by_site(means[means.index.get_level_values(1) >= "1980"])

    sites = load_daily_means_since_1980("discharge_daily", "q")
    samples = load_daily_means_since_1980("river_samples", "tp")
    for site, df in sites.items():
        tp = samples[site].tp if site in samples else pd.Series(dtype=float)
        tp_interp = tp.reindex(pd.date_range("1980", "2020")).interpolate(limit=31)
        sites[site] = df.assign(
            tp=tp, tp_interp=tp_interp, tp_flux=df.q * tp_interp * 0.0864
        )
    return sites


def compute_monthly_river_flux(rows: pd.DataFrame) -> pd.Series:
    periods = rows.resample("ME")
    return periods.tp_flux.sum().where((periods[["q", "tp"]].count() > 0).all(axis=1))


def compute_winter_river_flux(rows: pd.DataFrame) -> pd.DataFrame:
    flux = compute_monthly_river_flux(rows)
    water_year = flux.index.year + (flux.index.month >= 10)
    start = flux.index[0]
    winter_mask = ~flux.index.month.isin(range(4, 10)) & (
        water_year > start.year + (start.month > 10)
    )
    filled_by_year = (
        flux[winter_mask].ffill(limit=1).bfill(limit=1).groupby(water_year[winter_mask])
    )
    n_observed = flux[winter_mask].groupby(water_year[winter_mask]).count()
    return pd.DataFrame(
        {
            "n_observed": n_observed,
            "n_months": filled_by_year.count(),
            "flux_kg": filled_by_year.sum(min_count=4),
        }
    )


@cache
def forecast_series(data_dir: str) -> SiteFrames:
    sites = {
        site: df.assign(y=df.chla_lake)[["pptn", "air_temp", "y"]].resample("ME").mean()
        for site, df in days(data_dir, since="1900").items()
    }
    return {
        site: df["1981":"2016"] for site, df in sites.items() if len(df["1981":"2016"])
    }
