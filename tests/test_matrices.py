"""Check lake, river and feature matrices against a pandas reference and hand-computed values."""

from datetime import date
from pathlib import Path

import pandas as pd
import pytest

from tarn.plans import lakes, seasonal
from tests import plain
from tests.support import (
    assert_rows,
    assert_same_rows,
    to_pandas,
    read_input,
    write_tables,
)


def flatten_daily_index(df):
    return plain.concat_sites(plain.split_by_site(df), "obs_date")


def read_saved_csv(out, name):
    """Read the CSV files of a saved result into one pandas DataFrame."""
    return pd.concat(map(pd.read_csv, Path(out.location(name)).rglob("*.csv")))


def test_two_summers_match_hand_computed_values(spark, tmp_path):
    def make_samples(column, values, *days):
        return [
            {"obs_date": date(*day), column: value} for day, value in zip(days, values)
        ]

    last_year = [(1995, 6, 1), (1995, 9, 28)]
    early = [(1996, 6, 13), (1996, 7, 1), (1996, 7, 22)]
    late = [(1996, 8, 12), (1996, 9, 2), (1996, 9, 23)]
    calendar = pd.date_range("1995", "1997").date
    rain = {
        date(1995, 12, 1): 304.558871,
        date(1996, 3, 1): 105.962053,
        date(1996, 5, 1): 9.0,
    }
    data_dir = write_tables(
        tmp_path,
        weather_daily=[{"obs_date": day, "rr": rain.get(day)} for day in calendar],
        lake_samples=[
            *make_samples("chla", [16.5, 32.6, 22.7], *early),
            *make_samples(
                "tp", [26.1, 32.8, 30.8, 33.4, 35.0, 26.9], *last_year, early[0], *late
            ),
            {"obs_date": date(2005, 7, 4), "colour": 32.1},
            {"obs_date": date(2005, 7, 4), "colour": 50.0, "provider": "waterworks"},
        ],
        ecology_samples=make_samples("cyano", [0.12, 1.83, 4.42], *early),
    )
    matrix = to_pandas(seasonal.seasonal_matrix(spark, data_dir)).set_index(
        "period_end"
    )
    summer = matrix.loc[date(1996, 7, 31)]
    autumn = matrix.loc[date(1996, 10, 31)]
    assert (summer.season, autumn.season) == ("summ", "aut") and pd.isna(
        summer.tp_lake_lag1
    )
    assert [summer.chla_lake, summer.cyano] == pytest.approx([23.933333, 2.123333])
    assert [autumn.tp_lake, autumn.tp_lake_lag1] == pytest.approx([31.766667, 30.8])
    for row in (summer, autumn):
        assert [row.tp_lake_prevsummer, row.pptn_wintersum] == pytest.approx(
            [29.45, 410.520924]
        )
    assert_rows(lakes.paired_colour(spark, data_dir), [(1, date(2005, 7, 4), 32.1, 50)])
    assert_rows(
        lakes.colour_agreement(spark, data_dir), [(1, 1, 17.9, 17.9, 50 / 32.1)]
    )


def test_spliced_and_paired_colour(awkward_result, awkward_dir):
    daily = plain.load_daily_colour(awkward_dir)
    assert_same_rows(
        awkward_result("colour_splice"),
        flatten_daily_index(daily[["colour", "provider"]].dropna()),
    )
    pairs = flatten_daily_index(
        daily[["agency", "waterworks"]].dropna().add_suffix("_colour")
    )
    assert_same_rows(
        awkward_result("paired_colour"), pairs[pairs.obs_date >= date(1998, 1, 1)]
    )


def test_clean_lake_series_and_valid_extent(awkward_result, awkward_dir):
    samples = read_input(awkward_dir, "lake_samples")
    columns = "chla tp ss_min ss toc tdp".split()
    cleaned = samples.assign(
        **samples[["ss", "ss_min"]].where(lambda solids: solids <= 25)
    )
    ecology = plain.compute_daily_means(
        read_input(awkward_dir, "ecology_samples"), plain.LAKE_COLUMNS[3:]
    )
    chemistry = plain.compute_daily_means(cleaned, columns).join(
        plain.load_daily_colour(awkward_dir).colour
    )
    merged = flatten_daily_index(chemistry.join(ecology, how="outer"))
    assert_same_rows(awkward_result("clean_lake_series"), merged)
    extents = [
        (*key, column, min(days, default=None), max(days, default=None), len(days))
        for key, group in samples.groupby(["site_id", "provider"])
        for column in ("colour", *columns)
        for days in [set(group.obs_date[group[column].notna()])]
    ]
    assert_rows(awkward_result("valid_extent"), extents)


def test_river_tp_flux_and_features(awkward_result, awkward_out, awkward_dir):
    daily = plain.river_days(awkward_dir)
    assert_same_rows(
        awkward_result("river_tp_flux"), plain.concat_sites(daily, "obs_date")
    )
    winter_flux = {
        site: plain.compute_winter_river_flux(df) for site, df in daily.items()
    }
    expected = pd.concat(winter_flux, names=["site_id", "winter_year"]).reset_index()
    assert_same_rows(awkward_result("winter_tp_flux"), expected)

    features = {}
    for site, monthly in plain.months(awkward_dir).items():
        flux = plain.compute_monthly_river_flux(daily[site]).reindex(monthly.index)
        sums = {
            f"tp_flux_lag{n}m_sum": flux.shift().rolling(n).sum() for n in range(2, 7)
        }
        winter_sums = winter_flux[site].flux_kg.reindex(flux.index.year).to_numpy()
        features[site] = flux.to_frame().assign(
            tp_flux_lag1m=flux.shift(), **sums, tp_flux_wintersum=winter_sums
        )
    assert_same_rows(
        awkward_result("monthly_flux_features"), plain.concat_sites(features)
    )
    matrix = plain.concat_sites(plain.monthly_matrix(awkward_dir)).merge(
        plain.concat_sites(features)
    )
    assert_same_rows(awkward_out.read("monthly_matrix_with_flux"), matrix)


def test_daily_and_seasonal_matrices_and_csv_exports(
    awkward_result, awkward_out, awkward_dir
):
    daily = plain.concat_sites(plain.days(awkward_dir), "obs_date")
    for name, date_column, expected in (
        (
            "daily_matrix",
            "obs_date",
            daily[
                ["site_id", "obs_date", *plain.MEASUREMENT_COLUMNS, *plain.FLAG_COLUMNS]
            ],
        ),
        (
            "seasonal_matrix",
            "period_end",
            plain.concat_sites(plain.seasons(awkward_dir)),
        ),
    ):
        assert_same_rows(awkward_result(name), expected)
        assert_same_rows(
            read_saved_csv(awkward_out, name), expected.astype({date_column: str})
        )


def test_monthly_matrices(awkward_result, awkward_dir):
    assert_same_rows(
        awkward_result("monthly_aggregates"),
        plain.concat_sites(plain.months(awkward_dir)),
    )
    matrix = plain.concat_sites(plain.monthly_matrix(awkward_dir))
    assert_same_rows(awkward_result("monthly_matrix"), matrix)


def test_quarterly_matrix(awkward_result, awkward_dir):
    lead_columns = [
        "pptn",
        "air_temp",
        "q",
        "rel_res_time",
        "tp_catch",
        "tp_lake",
        "colour_lake",
    ]
    by_site = {}
    for site, daily in plain.days(awkward_dir).items():
        quarterly = plain.add_status_columns(
            plain.resample_periods(
                daily, "QE", lead_columns[:1], [*lead_columns[1:5], *plain.LAKE_COLUMNS]
            )
        )
        seasons = quarterly.index.month.map({3: "spr", 6: "summ", 9: "aut", 12: "wint"})
        by_site[site] = quarterly.join(
            quarterly[lead_columns].shift(-1).add_suffix("_lead")
        ).assign(season=seasons)
    assert_same_rows(awkward_result("quarterly_matrix"), plain.concat_sites(by_site))


def test_summer_tables_and_annual_matrix(awkward_result, awkward_out, awkward_dir):
    df = plain.concat_sites(plain.seasons(awkward_dir)).query(
        "season in ('summ', 'aut')"
    )
    df = df.rename(columns=lambda name: name.replace("_lake", "").replace("summer", ""))
    lake_columns = ["tp", "chla", "colour", "cyano"]
    keys = ["site_id", "obs_year"]
    summers = df[["site_id", "season", "air_temp", *lake_columns]].assign(
        obs_year=pd.to_datetime(df.period_end).dt.year,
        **df[[f"{name}_prev" for name in lake_columns]],
        **df[[f"{name}_lag1" for name in lake_columns]][df.season == "aut"],
        rain=df.pptn,
        rain_lag1=df.pptn_lag1,
        rain_days_winter=df.rain_day_wintersum,
        calm_days=df.wind_under_q40,
        windy_days=df.wind_over_q60,
    )
    assert_same_rows(awkward_result("summer_tables"), summers)
    partition_dirs = Path(awkward_out.location("summer_tables")).glob("season=*")
    assert {path.name for path in partition_dirs} == {"season=summ", "season=aut"}

    early, late = (
        summers[summers.season == name].set_index(keys) for name in ("summ", "aut")
    )
    late = late.rename(columns={"air_temp": "temp"})[
        [*lake_columns, "temp", "windy_days", "calm_days"]
    ]
    parts = [
        early[[*lake_columns, "rain"]].add_suffix("_es"),
        early.filter(regex="_prev|_winter"),
    ]
    annual = pd.concat([*parts, late.add_suffix("_ls")], axis=1).reset_index()
    assert_same_rows(awkward_result("annual_matrix"), annual)


@pytest.mark.parametrize("grain", ["monthly", "seasonal"])
def test_target_matrices_and_null_counts(
    awkward_result, awkward_out, awkward_dir, grain
):
    matrices = getattr(plain, f"{grain}_targets")(awkward_dir)
    expected = [
        (*key, column, len(df), is_null.sum(), 100 * is_null.mean(), means.get(column))
        for key, df in matrices.items()
        for means in [df.mean(numeric_only=True)]
        for column, is_null in df.isna().items()
    ]
    assert_rows(awkward_result(f"{grain}_target_matrices"), expected)
    chlorophyll = {
        site: df for (target, site), df in matrices.items() if target == "chla_lake"
    }
    assert_same_rows(
        awkward_out.read(f"{grain}_chla_lake"), plain.concat_sites(chlorophyll)
    )


def reference_standardized_cells(df, target):
    for feature, values in df.drop(columns=target).items():
        stddev = values.std(ddof=0) if values.round(9).nunique() > 1 else float("inf")
        z_scores = (values - values.mean()) / stddev
        yield from zip(df.index.date, [feature] * len(df), df[target], values, z_scores)


def test_monthly_model_table(awkward_result, awkward_dir):
    expected = [
        (site, *cell)
        for (target, site), df in plain.monthly_targets(awkward_dir).items()
        if target == "tp_lake"
        for cell in reference_standardized_cells(
            plain.select_complete_months(df, 1), target
        )
    ]
    assert_rows(awkward_result("monthly_model_table"), expected)


def test_seasonal_model_table(awkward_result, awkward_dir):
    lag_columns = ["colour_lake_lag1", "chla_lake_lag1", "tp_lake_lag1", "cyano_lag1"]
    drop_overrides = {("chla_lake", "aut"): lag_columns[:1], ("cyano", "aut"): []}
    expected = []
    for (target, site), matrix in plain.seasonal_targets(awkward_dir).items():
        for season in ("summ", "aut") * (target in ("chla_lake", "cyano")):
            df = (
                matrix[matrix.season == season]
                .select_dtypes("number")
                .dropna(axis=1, how="all")
            )
            df = df.drop(
                columns=drop_overrides.get((target, season), lag_columns),
                errors="ignore",
            )
            cells = (
                reference_standardized_cells(df.fillna(df.median()), target)
                if len(df)
                else ()
            )
            expected += [(target, season, site, *cell) for cell in cells]
    assert_rows(awkward_result("seasonal_model_table"), expected)


def test_status_class_balance_and_mode_imputation(awkward_result, awkward_dir):
    imputed, class_counts = [], []
    for site, monthly in plain.months(awkward_dir).items():
        for name, statuses in monthly[list(plain.STATUS_THRESHOLDS)].items():
            counts = statuses.value_counts().items()
            class_counts += [
                (site, name, status, n, n / statuses.count()) for status, n in counts
            ]
            for day, observed in statuses.items():
                mode = statuses[statuses.index.month == day.month].mode().get(0)
                status = mode if pd.isna(observed) else observed
                code = {"PB": 0, "M": 1, "HG": 2}.get(status)
                imputed.append(
                    (
                        site,
                        day.date(),
                        name,
                        status,
                        code,
                        pd.isna(observed) and bool(mode),
                    )
                )
    assert_rows(awkward_result("impute_status_mode"), imputed)
    assert_rows(awkward_result("status_class_balance"), class_counts)
