"""Jobs that score stored predictions: forecast and classification metrics,
confusion counts, conformal margins, intervals, residuals, per-subject error.

They read the ``forecasts`` and ``class_predictions`` tables of a data folder.
The ``*_SQL`` constants state each result in plain SQL over those tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearframe import config
from wearframe.operators import evaluation as ev
from wearframe.plans.common import report
from wearframe.sources import tables

FORECASTS_SQL = """
WITH f AS (SELECT DISTINCT subject_id, session, timestamp_s, activity_id, LOWER(TRIM(model)) AS model,
                  split, actual_hr_bpm, predicted_hr_bpm FROM forecasts),
s AS (SELECT *, predicted_hr_bpm - actual_hr_bpm AS e FROM f WHERE predicted_hr_bpm IS NOT NULL)
"""

CLASSES_SQL = """
WITH c0 AS (SELECT DISTINCT subject_id, session, timestamp_s, LOWER(TRIM(model)) AS model, split,
                   actual_activity_id, predicted_activity_id FROM class_predictions),
c AS (SELECT * FROM c0 WHERE predicted_activity_id IS NOT NULL)
"""


def scored_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.with_error(ev.clean_predictions(tables.forecasts(spark, data_dir), "predicted_hr_bpm"))


def class_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.clean_predictions(tables.class_predictions(spark, data_dir), "predicted_activity_id")


REGRESSION_METRICS_SQL = FORECASTS_SQL + """
SELECT model, split, COUNT(*)::BIGINT AS n, AVG(ABS(e)) AS mae, SQRT(AVG(e * e)) AS rmse,
       CASE WHEN VAR_POP(actual_hr_bpm) <> 0 THEN 1 - AVG(e * e) / VAR_POP(actual_hr_bpm) END AS r2
FROM s GROUP BY model, split
"""


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE, RMSE and R² per forecasting model and split."""
    return ev.regression_metrics(scored_forecasts(spark, data_dir))


REGRESSION_METRICS_BY_ACTIVITY_SQL = FORECASTS_SQL + """
SELECT model, split, activity_id, COUNT(*)::BIGINT AS n, AVG(ABS(e)) AS mae, SQRT(AVG(e * e)) AS rmse
FROM s GROUP BY model, split, activity_id
"""


def regression_metrics_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast error per model, split and current activity."""
    return ev.regression_metrics(scored_forecasts(spark, data_dir), ("model", "split", "activity_id"),
                                 with_r2=False)


CONFUSION_MATRIX_SQL = CLASSES_SQL + """
SELECT model, split, actual_activity_id, predicted_activity_id, COUNT(*)::BIGINT AS count
FROM c GROUP BY ALL
"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual against predicted activity counts per model and split."""
    return ev.confusion_matrix(class_rows(spark, data_dir))


CLASSIFICATION_METRICS_SQL = CLASSES_SQL + """
, classes AS (SELECT model, split, actual_activity_id AS cls FROM c
              UNION SELECT model, split, predicted_activity_id FROM c)
, f1 AS (SELECT k.model, k.split, k.cls,
                2.0 * COUNT(*) FILTER (WHERE c.actual_activity_id = k.cls AND c.predicted_activity_id = k.cls)
                / (COUNT(*) FILTER (WHERE c.actual_activity_id = k.cls)
                   + COUNT(*) FILTER (WHERE c.predicted_activity_id = k.cls)) AS f1
         FROM classes k JOIN c ON c.model = k.model AND c.split = k.split
         GROUP BY k.model, k.split, k.cls)
, acc AS (SELECT model, split, COUNT(*)::BIGINT AS n,
                 AVG(CASE WHEN actual_activity_id = predicted_activity_id THEN 1.0 ELSE 0.0 END) AS accuracy
          FROM c GROUP BY model, split)
SELECT acc.model, acc.split, acc.n, acc.accuracy, m.macro_f1
FROM acc JOIN (SELECT model, split, AVG(f1) AS macro_f1 FROM f1 GROUP BY model, split) m
  ON acc.model = m.model AND acc.split = m.split
"""


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and macro F1 per classification model and split."""
    return ev.classification_metrics(class_rows(spark, data_dir))


METRICS_TABLE_SQL = f"""
WITH r AS ({REGRESSION_METRICS_SQL}), k AS ({CLASSIFICATION_METRICS_SQL})
SELECT model, 'regression' AS task, split, 'mae' AS metric, mae AS value FROM r
UNION ALL SELECT model, 'regression', split, 'rmse', rmse FROM r
UNION ALL SELECT model, 'regression', split, 'r2', r2 FROM r
UNION ALL SELECT model, 'classification', split, 'accuracy', accuracy FROM k
UNION ALL SELECT model, 'classification', split, 'macro_f1', macro_f1 FROM k
"""


def _metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.metrics_table(regression_metrics(spark, data_dir), classification_metrics(spark, data_dir))


def metrics_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """All model metrics of both tasks in one long table, written as a report."""
    return report(spark, data_dir, "metrics_table", _metrics(spark, data_dir),
                  ["task", "model", "split", "metric"])


COMPARE_MODELS_SQL = f"""
WITH m AS ({METRICS_TABLE_SQL}),
reg AS (SELECT model, value FROM m WHERE split = 'validation' AND task = 'regression' AND metric = 'mae'
        AND value IS NOT NULL),
cls AS (SELECT model, value FROM m WHERE split = 'validation' AND task = 'classification'
        AND metric = 'macro_f1' AND value IS NOT NULL),
rb AS (SELECT model, value FROM reg ORDER BY value, model LIMIT 1),
rbb AS (SELECT model, value FROM reg WHERE model IN {config.REGRESSION_BASELINES} ORDER BY value, model LIMIT 1),
cb AS (SELECT model, value FROM cls ORDER BY value DESC, model LIMIT 1),
cbb AS (SELECT model, value FROM cls WHERE model IN ('majority') ORDER BY value DESC, model LIMIT 1)
SELECT 'regression' AS task, rb.model AS best_model, rb.value AS best_value, rbb.model AS best_baseline,
       rbb.value AS baseline_value, rbb.value - rb.value AS gain
FROM rb LEFT JOIN rbb ON TRUE
UNION ALL
SELECT 'classification', cb.model, cb.value, cbb.model, cbb.value, cb.value - cbb.value
FROM cb LEFT JOIN cbb ON TRUE
"""


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best validation model per task and its gain over the best baseline."""
    return ev.compare_models(_metrics(spark, data_dir))


def conformal_margin_sql(coverage: float = config.DEFAULTS.coverage) -> str:
    from fractions import Fraction
    frac = Fraction(repr(float(coverage)))
    return FORECASTS_SQL + f"""
, v AS (SELECT model, ABS(e) AS r FROM s WHERE split = 'validation')
, nk AS (SELECT model, COUNT(*)::BIGINT AS n,
                ((COUNT(*) + 1) * {frac.numerator} + {frac.denominator - 1}) // {frac.denominator} AS k
         FROM v GROUP BY model)
, ranked AS (SELECT model, r, ROW_NUMBER() OVER (PARTITION BY model ORDER BY r) AS i FROM v)
SELECT nk.model, nk.n, nk.k::BIGINT AS k,
       CASE WHEN nk.k > nk.n THEN 'Infinity'::DOUBLE ELSE ranked.r END AS margin
FROM nk LEFT JOIN ranked ON ranked.model = nk.model AND ranked.i = nk.k
"""


CONFORMAL_MARGIN_SQL = conformal_margin_sql()


def conformal_margin(spark: SparkSession, data_dir: str, coverage: float = config.DEFAULTS.coverage) -> DataFrame:
    """Split-conformal half-width per forecasting model from validation residuals."""
    return ev.conformal_margin(scored_forecasts(spark, data_dir), coverage)


PREDICTION_INTERVALS_SQL = f"""
WITH mg AS ({CONFORMAL_MARGIN_SQL}), {FORECASTS_SQL.strip()[5:]}
SELECT s.subject_id, s.session, s.timestamp_s, s.model, s.actual_hr_bpm, s.predicted_hr_bpm AS point,
       s.predicted_hr_bpm - mg.margin AS lower, s.predicted_hr_bpm + mg.margin AS upper
FROM s JOIN mg ON s.model = mg.model WHERE s.split = 'test'
"""


def _intervals(spark: SparkSession, data_dir: str, coverage: float) -> DataFrame:
    scored = scored_forecasts(spark, data_dir)
    return ev.prediction_intervals(scored, ev.conformal_margin(scored, coverage))


def prediction_intervals(spark: SparkSession, data_dir: str, coverage: float = config.DEFAULTS.coverage) -> DataFrame:
    """Lower bound, point and upper bound of every test forecast."""
    return _intervals(spark, data_dir, coverage).drop("activity_id")


INTERVAL_QUALITY_SQL = f"""
WITH mg AS ({CONFORMAL_MARGIN_SQL}), {FORECASTS_SQL.strip()[5:]}
, iv AS (SELECT s.model, s.activity_id, s.actual_hr_bpm, s.predicted_hr_bpm - mg.margin AS lower,
                s.predicted_hr_bpm + mg.margin AS upper
         FROM s JOIN mg ON s.model = mg.model WHERE s.split = 'test')
SELECT model, activity_id, COUNT(*)::BIGINT AS n,
       AVG(CASE WHEN lower <= actual_hr_bpm AND actual_hr_bpm <= upper THEN 1.0 ELSE 0.0 END) AS coverage,
       AVG(upper - lower) AS mean_width
FROM iv GROUP BY model, activity_id
UNION ALL
SELECT model, NULL, COUNT(*)::BIGINT,
       AVG(CASE WHEN lower <= actual_hr_bpm AND actual_hr_bpm <= upper THEN 1.0 ELSE 0.0 END),
       AVG(upper - lower)
FROM iv GROUP BY model
"""


def interval_quality(spark: SparkSession, data_dir: str, coverage: float = config.DEFAULTS.coverage) -> DataFrame:
    """Measured coverage and mean width of the test intervals."""
    return ev.interval_quality(_intervals(spark, data_dir, coverage))


FORECAST_RESIDUALS_SQL = FORECASTS_SQL + """
SELECT model, COUNT(*)::BIGINT AS n, AVG(e) AS mean_error, STDDEV_SAMP(e) AS std_error,
       QUANTILE_CONT(e, 0.05) AS p05, QUANTILE_CONT(e, 0.5) AS p50, QUANTILE_CONT(e, 0.95) AS p95,
       MAX(ABS(e)) AS max_abs_error
FROM s WHERE split = 'test' GROUP BY model
"""


def forecast_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test residual distribution per forecasting model."""
    return ev.forecast_residuals(scored_forecasts(spark, data_dir))


SUBJECT_SENSITIVITY_SQL = FORECASTS_SQL + CLASSES_SQL.replace("WITH", ",", 1) + """
, fa AS (SELECT model, subject_id, MAX(split) AS split, COUNT(*)::BIGINT AS forecast_n, AVG(ABS(e)) AS mae,
                SQRT(AVG(e * e)) AS rmse FROM s GROUP BY model, subject_id)
, ca AS (SELECT model, subject_id, MAX(split) AS split, COUNT(*)::BIGINT AS class_n,
                AVG(CASE WHEN actual_activity_id = predicted_activity_id THEN 1.0 ELSE 0.0 END) AS accuracy
         FROM c GROUP BY model, subject_id)
SELECT COALESCE(fa.model, ca.model) AS model, COALESCE(fa.subject_id, ca.subject_id) AS subject_id,
       COALESCE(fa.split, ca.split) AS split, fa.forecast_n, fa.mae, fa.rmse, ca.class_n, ca.accuracy
FROM fa FULL OUTER JOIN ca ON fa.model = ca.model AND fa.subject_id = ca.subject_id
"""


def subject_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast and classification error per model and individual subject."""
    return ev.subject_sensitivity(scored_forecasts(spark, data_dir), class_rows(spark, data_dir))
