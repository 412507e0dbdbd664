"""Tests for the exploratory summaries against pandas reference implementations."""

from collections import Counter
from itertools import combinations

import numpy as np

from tests import plain
from tests.support import assert_rows

PAIR_PLOT_COLUMNS = (
    """cyano chla_lake tp_lake colour_lake cyano_lag1 cyano_prevsummer wind_under_q40
    wind_speed air_temp pet_wintersum""".split()
)


def bins_of(values, n_bins):
    if values.round(9).nunique() == 1:
        return values * 0 + 1
    scaled = n_bins * (values - values.min()) / (values.max() - values.min())
    return (np.floor(scaled.round(9)) + 1).clip(upper=n_bins)


def reference_correlations(pdf, target):
    for name, values in pdf.select_dtypes("number").drop(columns=target).items():
        x = values.dropna()
        y = pdf[target][values.notna()]
        has_variance = min(x.round(9).nunique(), y.round(9).nunique()) > 1
        yield name, len(x), np.corrcoef(x, y)[0, 1] if has_variance else None


def test_weather_thresholds_and_histograms(awkward_result, awkward_dir):
    expected_thresholds, expected_bins = [], []
    for site, days in plain.days(awkward_dir).items():
        for name, percentiles in (("pptn", [90]), ("wind_speed", range(10, 91, 10))):
            if (values := days[name].dropna()).empty:
                continue
            for pct, threshold in zip(percentiles, np.percentile(values, percentiles)):
                sign_counts = Counter(np.sign(values.round(9) - threshold.round(9)))
                expected_thresholds.append(
                    (
                        site,
                        name,
                        pct,
                        threshold,
                        len(values),
                        sign_counts[-1],
                        sign_counts[1],
                    )
                )
            edges = np.linspace(values.min(), values.max(), 16)
            counts = Counter(bins_of(values, 15))
            expected_bins += [
                (site, name, i, edges[i - 1], edges[i], counts[i]) for i in range(1, 16)
            ]
    assert_rows(awkward_result("weather_thresholds"), expected_thresholds)
    assert_rows(awkward_result("weather_histograms"), expected_bins)


def test_missing_profile_ranks_columns_by_null_count(awkward_result, awkward_dir):
    expected = []
    for site, days in plain.days(awkward_dir).items():
        null_counts = sorted(
            days[plain.MEASUREMENT_COLUMNS].isna().sum().items(),
            key=lambda item: (-item[1], item[0]),
        )
        for rank, (name, n) in enumerate(null_counts, 1):
            expected.append((site, name, n, len(days) - n, n / len(days), rank))
    assert_rows(awkward_result("missing_profile"), expected)


def test_monthly_summary_statistics(awkward_result, awkward_dir):
    sites = plain.monthly_matrix(awkward_dir).items()
    expected = [
        (site, *row) for site, pdf in sites for row in pdf.describe().T.itertuples()
    ]
    assert_rows(awkward_result("describe_monthly"), expected)


def test_seasonal_box_plot_statistics(awkward_result, awkward_dir):
    plot_columns = set(plain.MEASUREMENT_COLUMNS + plain.FLAG_COLUMNS) - {
        "biovolume",
        "wind_over_q60",
        "temp_subzero",
    }
    long_pdf = plain.concat_sites(plain.seasons(awkward_dir)).melt(
        ["site_id", "season"], sorted(plot_columns)
    )
    expected = []
    for key, values in (
        long_pdf.dropna().groupby(["site_id", "season", "variable"]).value
    ):
        q1, median, q3 = values.quantile([0.25, 0.5, 0.75])
        fence_margin = 1.5 * (q3 - q1) + 1e-9 * abs(q3)
        inliers = values[values.between(q1 - fence_margin, q3 + fence_margin)]
        whiskers = min(inliers.min(), q1), max(inliers.max(), q3)
        n_outliers = len(values) - len(inliers)
        expected.append((*key, len(values), q1, median, q3, *whiskers, n_outliers))
    assert_rows(awkward_result("season_box_stats"), expected)


def test_pairwise_bin_counts(awkward_result, awkward_dir):
    expected = []
    for site, seasons in plain.seasons(awkward_dir).items():
        binned = seasons[PAIR_PLOT_COLUMNS].apply(bins_of, args=(10,))
        for pair in combinations(sorted(PAIR_PLOT_COLUMNS), 2):
            counts = binned[list(pair)].value_counts().items()
            expected += [(site, *pair, *cell, n) for cell, n in counts]
    assert_rows(awkward_result("season_pair_bins"), expected)


def test_monthly_correlations(awkward_result, awkward_dir):
    matrices = plain.monthly_targets(awkward_dir)
    winter_wind_col = "wind_over_q50_wintersum"
    for site, pdf in plain.monthly_matrix(awkward_dir).items():
        if pdf[winter_wind_col].count():
            selected_pdf = pdf.filter(regex=f"^(?!wind_)|{winter_wind_col}")
            matrices[winter_wind_col, site] = selected_pdf.dropna(
                subset=winter_wind_col
            )
    expected = [
        (*key, *r)
        for key, pdf in matrices.items()
        for r in reference_correlations(pdf, key[0])
    ]
    assert_rows(awkward_result("monthly_target_correlations"), expected)


def test_strongest_seasonal_correlations(awkward_result, awkward_dir):
    expected = []
    for (target, site), pdf in plain.seasonal_targets(awkward_dir).items():
        for name, months in {"all": range(13), "summ": [7], "aut": [10]}.items():
            correlations = reference_correlations(
                pdf[pdf.index.month.isin(months)], target
            )
            ranked = sorted(
                (-round(abs(row[2]), 6), row)
                for row in correlations
                if row[2] is not None
            )
            expected += [
                (target, site, name, i, *row)
                for i, (_, row) in enumerate(ranked[:10], 1)
            ]
    assert_rows(awkward_result("seasonal_top_correlations"), expected)
