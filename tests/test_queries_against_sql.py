"""Compare every named query expressible in SQL with its DuckDB reference result."""

import pytest

from meterline.plans import (
    charts,
    charts_sql,
    duration_models,
    duration_models_sql,
    fare_models,
    fare_models_sql,
    files,
    files_sql,
    preparation,
    preparation_sql,
    profiles,
    profiles_sql,
    samples,
    samples_sql,
    zones,
    zones_sql,
)
from tests.support import assert_matches_sql_for_datasets

REFERENCE_SQL_BY_QUERY = {
    files.read_month_files: files_sql.MONTH_TRIPS,
    files.file_sql_job: files_sql.RECONCILED_REVENUE,
    files.infer_file_schemas: files_sql.FILE_SCHEMAS,
    files.validate_trip_files: files_sql.FILE_VALIDATION_RESULTS,
    files.duration_exploration_job: files_sql.DURATION_CHARTS,
    files.fare_exploration_job: files_sql.FARE_CHARTS,
    preparation.trip_view_sql: preparation_sql.REVENUE_BY_VENDOR,
    preparation.cast_trip_columns: preparation_sql.TRIPS_IN_MODEL_TYPES,
    preparation.trip_time_features: preparation_sql.TIME_FEATURES,
    preparation.clean_duration_trips: preparation_sql.CLEAN_DURATION_TRIPS,
    preparation.clean_fare_trips: preparation_sql.CLEAN_FARE_TRIPS,
    preparation.cleaning_funnel: preparation_sql.CLEANING_FUNNEL,
    preparation.quarantine_rejected_trips: preparation_sql.REJECTED_TRIPS,
    preparation.preview_trips: preparation_sql.EARLIEST_TRIPS,
    preparation.combine_yellow_and_green: preparation_sql.FLEETS_BY_HOUR,
    profiles.null_counts: profiles_sql.MISSING_VALUES,
    profiles.describe_clean_trips: profiles_sql.COLUMN_SUMMARIES,
    profiles.column_quartiles: profiles_sql.COLUMN_QUARTILES,
    profiles.passenger_count_shares: profiles_sql.PASSENGER_SHARES,
    profiles.trips_by_hour: profiles_sql.TRIPS_BY_HOUR,
    profiles.fare_by_passengers: profiles_sql.FARE_BY_PASSENGERS,
    profiles.duration_by_weekday: profiles_sql.DURATION_BY_WEEKDAY,
    profiles.weekday_hour_profile: profiles_sql.WEEKDAY_HOUR_PROFILE,
    profiles.fare_correlation_matrix: profiles_sql.FARE_CORRELATIONS,
    profiles.raw_charge_correlations: profiles_sql.RAW_CHARGE_CORRELATIONS,
    profiles.fare_distance_trend: profiles_sql.FARE_DISTANCE_TREND,
    profiles.passenger_fare_premium: profiles_sql.PASSENGER_PREMIUMS,
    charts.duration_histogram: charts_sql.DURATION_HISTOGRAM,
    charts.feature_histograms: charts_sql.FEATURE_HISTOGRAMS,
    charts.fare_density_curve: charts_sql.FARE_DENSITY,
    charts.distance_duration_grid: charts_sql.DISTANCE_DURATION_GRID,
    charts.fare_distance_grid: charts_sql.FARE_DISTANCE_GRID,
    samples.sample_trips: samples_sql.SAMPLED_TRIPS,
    samples.weighted_split: samples_sql.WEIGHTED_SPLIT,
    samples.holdout_split: samples_sql.HOLDOUT_SPLITS,
    samples.sampled_hourly_profile: samples_sql.SAMPLED_HOURS,
    zones.assign_zones: zones_sql.RAW_TRIP_ZONES,
    zones.zone_footprints: zones_sql.ZONE_PICKUP_SUMMARY,
    zones.zone_pickup_map: zones_sql.PICKUP_MAP,
    zones.zone_pair_matrix: zones_sql.ZONE_PAIRS,
    zones.zone_fare_trends: zones_sql.ZONE_FARE_TRENDS,
    duration_models.duration_training_frame: duration_models_sql.TRAINING_FRAME,
    duration_models.scale_duration_features: duration_models_sql.SCALED_FEATURES,
    duration_models.duration_ridge_coefficients: duration_models_sql.RIDGE_COEFFICIENTS,
    duration_models.duration_ridge_predictions: duration_models_sql.RIDGE_PREDICTIONS,
    duration_models.duration_leak_check: duration_models_sql.FEATURE_SET_SCORES,
    duration_models.duration_penalty_search: duration_models_sql.PENALTY_SCORES,
    fare_models.fare_training_frame: fare_models_sql.TRAINING_FRAME,
    fare_models.standardize_fare_features: fare_models_sql.STANDARDIZED_FEATURES,
    fare_models.fare_least_squares_coefficients: fare_models_sql.LEAST_SQUARES_COEFFICIENTS,
    fare_models.fare_least_squares_predictions: fare_models_sql.LEAST_SQUARES_PREDICTIONS,
    fare_models.fare_least_squares_metrics: fare_models_sql.LEAST_SQUARES_SCORES,
    fare_models.fare_mean_baseline: fare_models_sql.MEAN_MODEL_SCORES,
    fare_models.fare_errors_by_segment: fare_models_sql.ERRORS_BY_SEGMENT,
    fare_models.largest_fare_errors: fare_models_sql.LARGEST_ERRORS,
    fare_models.fare_daily_backtest: fare_models_sql.DAILY_BACKTEST,
    fare_models.green_fare_scoring: fare_models_sql.GREEN_CAB_SCORES,
}


@pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)
def test_query_matches_reference_sql(spark, all_data, query):
    assert_matches_sql_for_datasets(
        spark, query, REFERENCE_SQL_BY_QUERY[query], all_data
    )
