"""Each job against a plain-SQL statement of its result, run in DuckDB over
the same tables. Jobs over the interim table also run with lowered support
thresholds, so the small tables keep activities and the filling, windows and
targets are exercised."""

from __future__ import annotations

import pytest

from conftest import assert_matches_sql, data_dir, duck
from wearframe.config import Settings
from wearframe.plans import audit as pa
from wearframe.plans import evaluation as pe
from wearframe.plans import interim as pi

FOLDERS = ["sf0.001", "sf0.01", "odd"]
LOW = Settings(min_subjects=2, min_rows=100)
LOW_SQL = pi.interim_sql(LOW.min_subjects, LOW.min_rows)

RAW_JOBS = [
    (pa.rows_per_subject, pa.ROWS_PER_SUBJECT_SQL),
    (pa.hr_missingness_by_subject, pa.HR_MISSINGNESS_BY_SUBJECT_SQL),
    (pa.invalid_labels_by_subject, pa.INVALID_LABELS_BY_SUBJECT_SQL),
    (pa.column_missingness, pa.COLUMN_MISSINGNESS_SQL),
    (pa.hr_summary_stats, pa.HR_SUMMARY_STATS_SQL),
    (pa.activity_counts_by_subject, pa.ACTIVITY_COUNTS_BY_SUBJECT_SQL),
    (pa.activity_counts_overall, pa.ACTIVITY_COUNTS_OVERALL_SQL),
    (pa.activity_support, pa.ACTIVITY_SUPPORT_SQL),
    (pa.select_activities, pa.SELECT_ACTIVITIES_SQL),
    (pa.top_activities, pa.TOP_ACTIVITIES_SQL),
    (pi.resample_seconds, pi.RESAMPLE_SECONDS_SQL),
    (pi.resample_majority_label, pi.RESAMPLE_MAJORITY_LABEL_SQL),
    (pi.resample_with_temperatures, pi.RESAMPLE_WITH_TEMPERATURES_SQL),
    (pi.vector_magnitudes, pi.VECTOR_MAGNITUDES_SQL),
]

INTERIM_JOBS = [
    (pi.build_interim, pi.BUILD_INTERIM_SQL),
    (pi.surviving_subjects, pi.SURVIVING_SUBJECTS_SQL),
    (pi.interim_preview, pi.INTERIM_PREVIEW_SQL),
    (pi.lag_features, pi.LAG_FEATURES_SQL),
    (pi.lag_features_by_rows, pi.LAG_FEATURES_BY_ROWS_SQL),
    (pi.rolling_means, pi.ROLLING_MEANS_SQL),
    (pi.rolling_stds, pi.ROLLING_STDS_SQL),
    (pi.delta_from_rolling_mean, pi.DELTA_FROM_ROLLING_MEAN_SQL),
    (pi.hr_target_30s, pi.HR_TARGET_30S_SQL),
    (pi.future_mean_hr_target, pi.FUTURE_MEAN_HR_TARGET_SQL),
    (pi.backfill_short_gaps, pi.BACKFILL_SHORT_GAPS_SQL),
]


def _id(job):
    return job[0].__name__


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job", RAW_JOBS, ids=_id)
def test_raw_jobs(spark, folder, job):
    fn, sql = job
    assert_matches_sql(fn(spark, data_dir(folder)), duck(data_dir(folder)), sql)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job", INTERIM_JOBS, ids=_id)
def test_interim_jobs_default_thresholds(spark, folder, job):
    fn, sql = job
    assert_matches_sql(fn(spark, data_dir(folder)), duck(data_dir(folder)), sql)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job", INTERIM_JOBS, ids=_id)
def test_interim_jobs_low_thresholds(spark, folder, job):
    fn, sql = job
    df = fn(spark, data_dir(folder), settings=LOW)
    assert_matches_sql(df, duck(data_dir(folder)), sql.replace(pi.BUILD_INTERIM_SQL, LOW_SQL))


EVAL_JOBS = [
    (pe.regression_metrics, pe.REGRESSION_METRICS_SQL),
    (pe.regression_metrics_by_activity, pe.REGRESSION_METRICS_BY_ACTIVITY_SQL),
    (pe.classification_metrics, pe.CLASSIFICATION_METRICS_SQL),
    (pe.confusion_matrix, pe.CONFUSION_MATRIX_SQL),
    (pe.metrics_table, pe.METRICS_TABLE_SQL),
    (pe.compare_models, pe.COMPARE_MODELS_SQL),
    (pe.conformal_margin, pe.CONFORMAL_MARGIN_SQL),
    (pe.prediction_intervals, pe.PREDICTION_INTERVALS_SQL),
    (pe.interval_quality, pe.INTERVAL_QUALITY_SQL),
    (pe.forecast_residuals, pe.FORECAST_RESIDUALS_SQL),
    (pe.subject_sensitivity, pe.SUBJECT_SENSITIVITY_SQL),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job", EVAL_JOBS, ids=_id)
def test_evaluation_jobs(spark, folder, job):
    fn, sql = job
    assert_matches_sql(fn(spark, data_dir(folder)), duck(data_dir(folder)), sql)
