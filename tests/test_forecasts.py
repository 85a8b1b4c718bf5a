from datetime import timedelta
from statistics import median

import pytest
from pyspark.sql import functions as F

from tests.brute_force import area_under_roc
from tests.comparing import run_sql
from tests.folders import run_on_all_datasets
from tests.frames import create_df, rows
from tidyvault.plans.monitoring import forecasts, queries
from tidyvault.sources.parquet import read_table
from tidyvault.sources.schemas import BACKUP_LOG

TRAINING_CUTOFF = queries.FORECAST_STARTS
ATTEMPTS_FROM_CLAUSE = "FROM backup_log WHERE backup_type IN ('FULL', 'DIFFERENTIAL')"
SCORED_ATTEMPTS_SQL = f"SELECT log_id, status {ATTEMPTS_FROM_CLAUSE} AND started_at >= '{TRAINING_CUTOFF}'"
DURATIONS_SQL = (
    f"SELECT log_id, (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 {ATTEMPTS_FROM_CLAUSE} "
    "AND status = 'SUCCEEDED' AND finished_at > started_at"
)


@run_on_all_datasets
def test_every_holdout_attempt_gets_a_failure_probability(spark, data_dir):
    risks = rows(queries.backup_failure_risk(spark, data_dir))
    assert sorted(log_id for log_id, _ in risks) == sorted(
        dict(run_sql(data_dir, SCORED_ATTEMPTS_SQL))
    )
    assert all(0 <= risk <= 1 for _, risk in risks)


def test_failure_risk_meets_holdout_auc_threshold(spark, sample_data):
    risk_by_id = dict(rows(queries.backup_failure_risk(spark, sample_data)))
    outcomes = run_sql(sample_data, SCORED_ATTEMPTS_SQL)
    failed_scores, succeeded_scores = (
        [risk_by_id[log_id] for log_id, status in outcomes if status == target_status]
        for target_status in ("FAILED", "SUCCEEDED")
    )
    assert area_under_roc(failed_scores, succeeded_scores) >= 0.8


def test_failure_risk_has_no_target_leakage(spark, sample_data):
    log = read_table(spark, sample_data, BACKUP_LOG)
    [(log_id, _)] = run_sql(
        sample_data,
        f"{SCORED_ATTEMPTS_SQL} AND status = 'SUCCEEDED' ORDER BY 1 LIMIT 1",
    )
    is_selected = F.col("log_id") == log_id
    backdated_finish = F.col("started_at") - F.expr("INTERVAL 9 DAYS")
    modified_log = log.withColumns(
        {
            "status": F.when(is_selected, "FAILED").otherwise(F.col("status")),
            "finished_at": F.when(is_selected, backdated_finish).otherwise(
                F.col("finished_at")
            ),
        }
    )
    risks = [
        forecasts.predict_failure_risk(df, TRAINING_CUTOFF)
        .filter(is_selected)
        .first()[1]
        for df in (log, modified_log)
    ]
    assert risks[0] == pytest.approx(risks[1], rel=1e-4)


@run_on_all_datasets
def test_every_successful_holdout_backup_gets_a_predicted_duration(spark, data_dir):
    forecast = rows(queries.backup_duration_forecast(spark, data_dir))
    expected = run_sql(
        data_dir, f"{DURATIONS_SQL} AND started_at >= '{TRAINING_CUTOFF}'"
    )
    assert sorted(row[:2] for row in forecast) == sorted(expected)
    assert all(
        predicted > 0 and is_slow == (duration > 3 * predicted)
        for _, duration, predicted, is_slow in forecast
    )


def test_duration_forecast_beats_median_baseline(spark, sample_data):
    baseline = median(
        duration
        for _, duration in run_sql(
            sample_data, f"{DURATIONS_SQL} AND finished_at < '{TRAINING_CUTOFF}'"
        )
    )
    forecast = rows(queries.backup_duration_forecast(spark, sample_data))
    median_error = median(
        abs(duration - predicted) for _, duration, predicted, _ in forecast
    )
    assert median_error <= 0.4 * median(
        abs(duration - baseline) for _, duration, *_ in forecast
    )


def test_single_training_backup_is_enough_to_score_an_unseen_database(spark):
    def make_backup_row(log_id, database, day_offset):
        started_at = TRAINING_CUTOFF + timedelta(days=day_offset)
        finished_at = started_at + timedelta(minutes=1)
        return (
            log_id,
            database,
            "FULL",
            "/x",
            "SUCCEEDED",
            None,
            started_at,
            finished_at,
        )

    log = create_df(
        spark, BACKUP_LOG, [make_backup_row(1, "old", -1), make_backup_row(2, "new", 1)]
    )
    assert rows(forecasts.forecast_durations(log, TRAINING_CUTOFF)) == [
        (2, 60, pytest.approx(60), False)
    ]
    assert rows(forecasts.predict_failure_risk(log, TRAINING_CUTOFF)) == [(2, 0)]
