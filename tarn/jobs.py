"""Job registry, keyed by CLI subcommand name."""

from tarn.plans import (
    backtests,
    boundaries,
    catalog,
    catchments,
    daily,
    deliveries,
    exploration,
    features,
    forecasts,
    gridded,
    ingest,
    lakes,
    monthly,
    networks,
    outlines,
    pooled,
    predictors,
    readings,
    rivers,
    seasonal,
    stations,
    structure,
    training,
    yearly,
)
from tarn.streaming import basins, inbox, status, weather

JOBS = {
    job.__name__: job
    for job in (
        ingest.ingest_observation_csv,
        ingest.ingest_ecology_workbooks,
        ingest.upsert_lake_observations,
        deliveries.deliveries_to_seasonal_matrix,
        lakes.colour_splice,
        lakes.paired_colour,
        lakes.colour_agreement,
        lakes.clean_lake_series,
        lakes.valid_extent,
        rivers.river_tp_flux,
        rivers.winter_tp_flux,
        rivers.monthly_flux_features,
        stations.station_outlets,
        stations.delineate_basins,
        stations.basin_outlines,
        stations.merge_lake_basins,
        stations.basin_layers,
        outlines.basin_areas,
        outlines.reproject_vertices,
        outlines.basin_boxes,
        outlines.basins_geojson,
        outlines.overlap_weights,
        outlines.weight_grid,
        catalog.catalog_links,
        catalog.catalog_data_links,
        gridded.grid_cell_table,
        gridded.store_weather_grid,
        gridded.surveyed_basin_weather,
        gridded.catchment_weather,
        gridded.basin_grid_extract,
        catchments.grids_to_monthly_features,
        daily.daily_matrix,
        monthly.monthly_aggregates,
        monthly.monthly_matrix,
        monthly.quarterly_matrix,
        seasonal.seasonal_matrix,
        seasonal.summer_tables,
        seasonal.annual_matrix,
        training.monthly_target_matrices,
        training.seasonal_target_matrices,
        training.impute_status_mode,
        training.monthly_model_table,
        training.seasonal_model_table,
        exploration.weather_thresholds,
        exploration.approx_weather_thresholds,
        exploration.weather_histograms,
        exploration.missing_profile,
        exploration.describe_monthly,
        exploration.season_box_stats,
        exploration.season_pair_bins,
        exploration.monthly_target_correlations,
        exploration.seasonal_top_correlations,
        exploration.status_class_balance,
        features.monthly_feature_importances,
        features.seasonal_feature_importances,
        features.oob_predictions,
        features.oob_error_curve,
        features.recursive_elimination,
        features.compare_feature_sets,
        features.seasonal_short_lists,
        predictors.monthly_lake_drivers,
        predictors.monthly_predictor_selection,
        yearly.discretize_fixed_bounds,
        yearly.discretize_terciles,
        yearly.pooled_colour_bounds,
        yearly.approx_survey_terciles,
        yearly.pooled_forest,
        boundaries.regression_trees,
        boundaries.apply_regression_trees,
        boundaries.tree_breakpoints,
        boundaries.site_breakpoints,
        boundaries.temperature_split_tree,
        pooled.pooled_survey_quantiles,
        pooled.pooled_regression_trees,
        pooled.pooled_tree_breakpoints,
        pooled.validate_pooled_trees,
        pooled.apply_pooled_trees,
        pooled.pooled_surrogate_splits,
        pooled.predict_years_with_gaps,
        pooled.pooled_oob_predictions,
        pooled.pooled_oob_error_curve,
        pooled.pooled_feature_importances,
        pooled.pooled_predictor_selection,
        pooled.pooled_lowess_chla,
        pooled.validate_pooled_lowess,
        pooled.pooled_lowess_bands,
        pooled.pooled_lake_trends,
        readings.describe_gauge_readings,
        readings.phosphorus_response_curves,
        networks.fit_discrete_network,
        networks.fit_smoothed_network,
        networks.fit_tercile_network,
        networks.observations_to_network,
        networks.fit_gaussian_network,
        networks.pooled_gaussian_network,
        networks.network_residuals,
        networks.network_residual_histograms,
        networks.predict_bloom_class,
        networks.infer_missing_classes,
        networks.conditional_probabilities,
        structure.score_networks,
        structure.cross_validate_network,
        structure.learn_structure_hill_climb,
        structure.learn_seasonal_network,
        structure.learned_network_inference,
        structure.markov_blankets,
        structure.learn_structure_constraints,
        structure.cross_validate_learned_network,
        forecasts.forecast_monthly_series,
        forecasts.forecast_daily_chla,
        forecasts.forecast_monthly_additive,
        forecasts.forecast_monthly_multiplicative,
        forecasts.forecast_with_temperature,
        forecasts.forecast_logistic,
        forecasts.trend_changepoints,
        forecasts.compare_trend_turns,
        forecasts.fit_log_linear,
        forecasts.residual_autocorrelation,
        forecasts.residual_density,
        forecasts.lowess_chla,
        backtests.forecast_folds,
        backtests.backtest_log_linear,
        backtests.horizon_metrics,
        backtests.mape_by_month,
        backtests.backtest_additive,
        backtests.compare_forecast_models,
        basins.stream_basin_weather,
        weather.stream_monthly_weather,
        weather.refresh_seasonal_weather,
        status.stream_lake_status,
        inbox.stream_inbox_audit,
    )
}
