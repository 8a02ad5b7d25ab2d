"""Test every query expressible in SQL against its reference SQL on sample, edge-case and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from demandgrid.queries import (
    counts,
    counts_sql,
    drift,
    drift_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    runs,
    runs_sql,
    serving,
    serving_sql,
    trips,
    trips_sql,
)
from tests.support import assert_same_rows, run_sql

SQL_BY_QUERY = {
    trips.scan_month_files: trips_sql.FILE_CONTENTS,
    trips.describe_trips: trips_sql.TRIP_COLUMN_SUMMARY,
    trips.calendar_features: trips_sql.PICKUP_CALENDAR,
    trips.clean_trips: trips_sql.VALID_TRIPS,
    trips.trip_rejection_counts: trips_sql.TRIP_OUTCOMES,
    trips.dense_hourly_demand: trips_sql.CONTINUOUS_PANEL,
    trips.preprocess_trips: trips_sql.SPLIT_PANEL,
    trips.merge_monthly_counts: trips_sql.COMBINED_HOURLY_COUNTS,
    features.panel_slices: features_sql.PANEL_SLICES,
    features.panel_gaps: features_sql.HISTORY_GAPS,
    features.build_feature_table: features_sql.FEATURE_TABLE,
    features.refresh_feature_table: features_sql.REFRESHED_FEATURES,
    features.warmup_features: features_sql.WARMUP_FEATURES,
    features.cyclic_feature_table: features_sql.CYCLIC_FEATURE_TABLE,
    features.gap_filled_features: features_sql.GAP_FILLED_FEATURES,
    features.zone_hour_profile: features_sql.ZONE_HOUR_PROFILE,
    features.training_matrix: features_sql.TRAINING_MATRIX,
    features.retraining_matrix: features_sql.RETRAINING_MATRIX,
    features.zone_category_codes: features_sql.ZONE_CODES,
    features.feature_contract_violations: features_sql.FEATURE_VIOLATIONS,
    features.training_serving_skew: features_sql.TRAINING_SERVING_SKEW,
    counts.publish_count_messages: counts_sql.PUBLISHED_MESSAGES,
    counts.decode_count_messages: counts_sql.DECODED_MESSAGES,
    counts.merge_count_history: counts_sql.MERGED_HISTORY,
    counts.seed_history_store: counts_sql.SEEDED_STORE,
    counts.expire_history: counts_sql.LIVE_ENTRIES,
    counts.message_delivery_audit: counts_sql.DELIVERY_AUDIT,
    counts.arrival_order_windows: counts_sql.ARRIVAL_WINDOWS,
    drift.drift_baseline: drift_sql.BASELINE,
    drift.baseline_snapshots: drift_sql.BASELINE_SNAPSHOTS,
    drift.citywide_hourly_stats: drift_sql.HOURLY_STATS,
    drift.weekly_drift_scores: drift_sql.WEEKLY_SCORES,
    drift.check_weekly_drift: drift_sql.WEEKLY_VERDICTS,
    drift.drift_settings_sweep: drift_sql.SETTINGS_SWEEP,
    drift.zone_drift_triggers: drift_sql.ZONE_TRIGGERS,
    drift.feature_drift_scores: drift_sql.FEATURE_SCORES,
    evaluation.naive_baseline_metrics: evaluation_sql.NAIVE_ERRORS,
    evaluation.naive_backtest: evaluation_sql.NAIVE_BACKTEST,
    evaluation.score_validation_rows: evaluation_sql.VALIDATION_PREDICTIONS,
    evaluation.zone_forecast_week: evaluation_sql.FIRST_VALIDATION_WEEK,
    evaluation.forecast_error_breakdown: evaluation_sql.ERROR_BREAKDOWN,
    evaluation.model_version_metrics: evaluation_sql.VERSION_ERRORS,
    evaluation.early_stopping_curve: evaluation_sql.EARLY_STOPPING_CURVES,
    evaluation.split_count_importance: evaluation_sql.SPLIT_COUNTS,
    evaluation.weekly_model_decay: evaluation_sql.WEEKLY_ERRORS,
    serving.validate_requests: serving_sql.VALIDATED_REQUESTS,
    serving.lookup_counts: serving_sql.EXACT_COUNTS,
    serving.request_features: serving_sql.REQUEST_FEATURES,
    serving.request_features_as_received: serving_sql.FEATURES_AS_RECEIVED,
    serving.serve_forecasts: serving_sql.LATEST_MODEL_FORECASTS,
    serving.served_forecast_accuracy: serving_sql.SERVED_ACCURACY,
    runs.log_training_run: runs_sql.LOGGED_VALUES,
    runs.run_history: runs_sql.RUN_HISTORY,
    runs.champion_rmse: runs_sql.CHAMPIONS,
    runs.promotion_gate: runs_sql.PROMOTION_AUDIT,
    runs.promotion_replay: runs_sql.CHAMPION_CHAINS,
    runs.register_pending_runs: runs_sql.COMPLETED_REGISTRY,
    runs.model_gain_report: runs_sql.MODEL_GAINS,
}


@pytest.fixture(scope="module")
def outcomes(spark, request):
    """Submit the selected comparisons to a thread pool up front, since one small query leaves most cores idle."""

    def run_query_and_reference(query, data_dir):
        return query(spark, data_dir).toArrow(), run_sql(SQL_BY_QUERY[query], data_dir)

    def submit_comparison(query, tables):
        return pool.submit(
            run_query_and_reference, query, request.getfixturevalue(tables)
        )

    pool = ThreadPoolExecutor(4)
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    yield {
        (case["query"], case["tables"]): submit_comparison(**case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_tables", "rough_tables", "empty_tables"])
@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(outcomes, query, tables):
    actual, expected = outcomes.pop((query, tables)).result()
    assert expected.num_rows > 0 or tables == "empty_tables"
    assert_same_rows(actual, expected)
