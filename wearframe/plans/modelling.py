"""Modelling jobs on the supervised table: splits by person, class balance,
leakage checks, baselines, MLlib learners, feature diagnostics, tuning,
feature ablation and the whole experiment.

The model table (interim row, 49 derived features, both targets, complete
rows only) is built once per job and stored, then read back, so learners and
checks never recompute the windows. Learners fit on train subjects only and
save their fitted pipelines under the session's output folder. When the
model table has no train rows (for instance when no activity clears the
support thresholds), learners return no predictions instead of failing.
"""

from __future__ import annotations

import dataclasses
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wearframe import config
from wearframe.operators import evaluation as ev
from wearframe.operators import features, models, quality
from wearframe.plans import interim as pi
from wearframe.plans.common import stored_table
from wearframe.sources import sinks, tables

REGRESSION_COLUMNS = "subject_id bigint, session string, timestamp_s bigint, split string, hr_target_30s double, prediction double"
CLASSIFICATION_COLUMNS = "subject_id bigint, session string, timestamp_s bigint, split string, activity_target bigint, prediction bigint"


def model_table(spark: SparkSession, data_dir: str, settings: config.Settings = config.DEFAULTS) -> DataFrame:
    """Build and store the interim table and the model table; return the latter
    read back."""
    table = features.build_model_table(pi.build_interim(spark, data_dir, settings), settings)
    return stored_table(spark, data_dir, pi.variant("model_table", settings), table)


def study_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The supervised table of the study recordings: interim columns, 49 derived
    inputs, the heart rate 30 s later and the activity, complete rows only."""
    return model_table(spark, data_dir, config.STUDY)


def split_rows(spark: SparkSession, data_dir: str, settings: config.Settings = config.DEFAULTS) -> DataFrame:
    return models.with_splits(model_table(spark, data_dir, settings), tables.subjects(spark, data_dir))


# SQL statement of the model table -------------------------------------------------

def model_table_sql(settings: config.Settings = config.DEFAULTS) -> str:
    derived = []
    for s in config.SIGNALS:
        for k in settings.lags_s:
            derived.append(f"{pi._sql_value_at(s, -k)} AS {s}_lag_{k}")
        for n in settings.windows_s:
            derived.append(f"{pi._sql_full('AVG', s, 1 - n, 0)} AS {s}_rollmean_{n}")
            derived.append(f"{pi._sql_full('STDDEV_SAMP', s, 1 - n, 0)} AS {s}_rollstd_{n}")
        d = settings.delta_window_s
        derived.append(f"{s} - ({pi._sql_full('AVG', s, 1 - d, 0)}) AS {s}_delta_from_rollmean_{d}")
    names = [e.rsplit(" AS ", 1)[1] for e in derived]
    essential = [*config.SIGNALS, *names, config.REGRESSION_TARGET, config.CLASS_TARGET]
    return f"""
WITH interim AS ({pi.interim_sql(settings.min_subjects, settings.min_rows, settings.samples)}),
feat AS (SELECT {", ".join(config.INTERIM_COLUMNS)},
                {pi._sql_value_at('heart_rate_bpm', settings.horizon_s)} AS {config.REGRESSION_TARGET},
                activity_id AS {config.CLASS_TARGET},
                {", ".join(derived)}
         FROM interim)
SELECT * FROM feat WHERE {" AND ".join(f"{c} IS NOT NULL" for c in essential)}
"""


STUDY_MODEL_TABLE_SQL = model_table_sql(config.STUDY)


def with_model_sql(select: str, settings: config.Settings = config.DEFAULTS) -> str:
    """``select`` over views ``model`` (the model table) and ``rows`` (with
    each row's split)."""
    return f"""
WITH model AS ({model_table_sql(settings)}),
rows AS (SELECT model.*, COALESCE(LOWER(TRIM(s.split_group)), 'excluded') AS split
         FROM model LEFT JOIN subjects s USING (subject_id))
{select}"""


ASSIGN_SPLITS_SELECT = """
SELECT subject_id, ANY_VALUE(split) AS split, COUNT(*)::BIGINT AS rows FROM rows GROUP BY subject_id
"""
ASSIGN_SPLITS_SQL = with_model_sql(ASSIGN_SPLITS_SELECT)


def assign_splits(spark: SparkSession, data_dir: str, settings: config.Settings = config.DEFAULTS) -> DataFrame:
    """Each model-table subject's split (by person) and row count."""
    return models.assign_splits(model_table(spark, data_dir, settings), tables.subjects(spark, data_dir))


CLASS_BALANCE_SELECT = """
, c AS (SELECT split, activity_target, COUNT(*) AS row_count FROM rows GROUP BY split, activity_target
        UNION ALL
        SELECT 'all', activity_target, COUNT(*) FROM rows GROUP BY activity_target)
SELECT c.split, c.activity_target, l.activity_label, c.row_count::BIGINT AS row_count,
       c.row_count::DOUBLE / SUM(c.row_count) OVER (PARTITION BY c.split) AS share
FROM c LEFT JOIN activity_labels l ON l.activity_id = c.activity_target
"""
CLASS_BALANCE_SQL = with_model_sql(CLASS_BALANCE_SELECT)


def class_balance(spark: SparkSession, data_dir: str, settings: config.Settings = config.DEFAULTS) -> DataFrame:
    """Count and share of each activity class, per split and overall."""
    return models.class_balance(split_rows(spark, data_dir, settings), tables.activity_labels(spark, data_dir))


CHECK_SPLIT_LEAKAGE_SELECT = """
, per AS (SELECT subject_id, COUNT(DISTINCT split) AS splits, COUNT(DISTINCT session) AS sessions,
                 MAX(CASE WHEN split IN ('validation', 'test') THEN 1 ELSE 0 END) AS evaluated
          FROM rows GROUP BY subject_id),
v AS (SELECT COUNT(*) FILTER (WHERE splits > 1) AS a, COUNT(*) FILTER (WHERE evaluated = 1 AND sessions > 1) AS b FROM per)
SELECT 'subject_in_two_splits' AS "check", a = 0 AS passed, a::BIGINT AS violations FROM v
UNION ALL
SELECT 'mixed_sessions', b = 0, b::BIGINT FROM v
"""
CHECK_SPLIT_LEAKAGE_SQL = with_model_sql(CHECK_SPLIT_LEAKAGE_SELECT)


def check_split_leakage(spark: SparkSession, data_dir: str, settings: config.Settings = config.DEFAULTS) -> DataFrame:
    """No person in two splits; no evaluated person mixing sessions."""
    v = models.split_leakage(split_rows(spark, data_dir, settings))
    return quality.report_of(spark, {
        "subject_in_two_splits": v.select(F.col("subject_in_two_splits").alias("v")),
        "mixed_sessions": v.select(F.col("mixed_sessions").alias("v")),
    })


EVAL_ROWS = "FROM rows WHERE split IN ('validation', 'test')"
BASELINE_PERSISTENCE_SELECT = f"SELECT subject_id, session, timestamp_s, split, hr_target_30s, heart_rate_bpm AS prediction {EVAL_ROWS}"
BASELINE_ROLLING_MEAN_SELECT = (
    f"SELECT subject_id, session, timestamp_s, split, hr_target_30s, heart_rate_bpm_rollmean_10 AS prediction {EVAL_ROWS}")
BASELINE_MAJORITY_SELECT = f"""
, m AS (SELECT activity_target AS c FROM rows WHERE split = 'train' GROUP BY activity_target
        ORDER BY COUNT(*) DESC, activity_target LIMIT 1)
SELECT subject_id, session, timestamp_s, split, activity_target, (SELECT c FROM m) AS prediction {EVAL_ROWS}
"""
BASELINE_PERSISTENCE_SQL = with_model_sql(BASELINE_PERSISTENCE_SELECT)
BASELINE_ROLLING_MEAN_SQL = with_model_sql(BASELINE_ROLLING_MEAN_SELECT)
BASELINE_MAJORITY_SQL = with_model_sql(BASELINE_MAJORITY_SELECT)


def baseline_persistence(spark: SparkSession, data_dir: str, settings: config.Settings = config.DEFAULTS) -> DataFrame:
    """Forecast: heart rate 30 s ahead equals the current heart rate."""
    return models.persistence(split_rows(spark, data_dir, settings))


def baseline_rolling_mean(spark: SparkSession, data_dir: str, settings: config.Settings = config.DEFAULTS) -> DataFrame:
    """Forecast: heart rate 30 s ahead equals the trailing 10-second mean."""
    return models.rolling_mean(split_rows(spark, data_dir, settings))


def baseline_majority(spark: SparkSession, data_dir: str, settings: config.Settings = config.DEFAULTS) -> DataFrame:
    """Classifier: always the most common training activity."""
    return models.majority(split_rows(spark, data_dir, settings))


# Learners -------------------------------------------------------------------------

def model_path(spark: SparkSession, data_dir: str, name: str) -> str:
    return sinks.output_path(spark, data_dir, f"models/{name}")


def save_model(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def score_saved_regressor(path: str, rows: DataFrame) -> DataFrame:
    """Later scoring: load a saved forecaster and score ``rows`` (model-table
    rows with a ``split``)."""
    return models.predict_regression(PipelineModel.load(path), rows)


def score_saved_classifier(path: str, rows: DataFrame) -> DataFrame:
    """Later scoring: load a saved activity classifier and score ``rows``."""
    return models.predict_classes(PipelineModel.load(path), rows)


def fit_and_score_regressor(rows: DataFrame, name: str, path: str | None, settings: config.Settings,
                            features_list=config.MODEL_FEATURES, extra=(), **params) -> DataFrame:
    """Fit on train rows of ``rows`` and score its validation and test rows,
    carrying ``extra`` columns along; no train rows gives no predictions."""
    spark = rows.sparkSession
    train = rows.where(F.col("split") == "train")
    if train.isEmpty():
        if not extra:
            return spark.createDataFrame([], REGRESSION_COLUMNS)
        return models.eval_rows(rows).select(
            *models.KEYS, "split", config.REGRESSION_TARGET, F.lit(None).cast("double").alias("prediction"),
            *extra).limit(0)
    model = models.fit_regressor(train, name, features_list, seed=settings.seed, **params)
    if path:
        save_model(model, path)
    return models.predict_regression(model, models.eval_rows(rows), extra=extra)


def fit_and_score_classifier(rows: DataFrame, name: str, path: str | None, settings: config.Settings,
                             features_list=config.MODEL_FEATURES, **params) -> DataFrame:
    spark = rows.sparkSession
    train = rows.where(F.col("split") == "train")
    if train.isEmpty():
        return spark.createDataFrame([], CLASSIFICATION_COLUMNS)
    model = models.fit_classifier(train, name, features_list, seed=settings.seed, **params)
    if path:
        save_model(model, path)
    return models.predict_classes(model, models.eval_rows(rows))


def _regression_job(name: str, saved_as: str):
    def job(spark: SparkSession, data_dir: str, settings: config.Settings = config.DEFAULTS) -> DataFrame:
        rows = split_rows(spark, data_dir, settings)
        return fit_and_score_regressor(rows, name, model_path(spark, data_dir, saved_as), settings)
    return job


def _classification_job(name: str, saved_as: str):
    def job(spark: SparkSession, data_dir: str, settings: config.Settings = config.DEFAULTS) -> DataFrame:
        rows = split_rows(spark, data_dir, settings)
        return fit_and_score_classifier(rows, name, model_path(spark, data_dir, saved_as), settings)
    return job


def train_linear_regression(spark: SparkSession, data_dir: str, settings: config.Settings = config.STUDY) -> DataFrame:
    """Ridge-penalised linear heart-rate forecaster (the delta features are
    exact combinations of others, hence the small penalty)."""
    return _regression_job("linear", "linear_regression")(spark, data_dir, settings)


def train_boosted_regressor(spark: SparkSession, data_dir: str, settings: config.Settings = config.DEFAULTS) -> DataFrame:
    """Gradient-boosted trees forecaster, the default strong model."""
    return _regression_job("boosted_trees", "boosted_regressor")(spark, data_dir, settings)


def train_forest_regressor(spark: SparkSession, data_dir: str, settings: config.Settings = config.DEFAULTS) -> DataFrame:
    """Random forest forecaster, the alternative strong model."""
    return _regression_job("random_forest", "forest_regressor")(spark, data_dir, settings)


def train_logistic_regression(spark: SparkSession, data_dir: str, settings: config.Settings = config.DEFAULTS) -> DataFrame:
    """Multinomial logistic activity classifier with a small ridge penalty."""
    return _classification_job("logistic", "logistic_regression")(spark, data_dir, settings)


def train_shallow_tree(spark: SparkSession, data_dir: str, settings: config.Settings = config.DEFAULTS) -> DataFrame:
    """Depth-4 decision tree activity classifier."""
    return _classification_job("shallow_tree", "shallow_tree")(spark, data_dir, settings)


def train_forest_classifier(spark: SparkSession, data_dir: str, settings: config.Settings = config.DEFAULTS) -> DataFrame:
    """Random forest activity classifier, the default strong model."""
    return _classification_job("random_forest", "forest_classifier")(spark, data_dir, settings)


def train_boosted_classifier(spark: SparkSession, data_dir: str, settings: config.Settings = config.DEFAULTS) -> DataFrame:
    """Gradient-boosted trees over all classes (one-vs-rest)."""
    return _classification_job("boosted_trees", "boosted_classifier")(spark, data_dir, settings)


# Feature diagnostics ------------------------------------------------------------

def feature_correlations_select(k: int = 10) -> str:
    parts = [
        f"""SELECT '{f}' AS feature,
       CASE WHEN STDDEV_SAMP({f}) > 0 AND STDDEV_SAMP(hr_target_30s) > 0 THEN CORR({f}, hr_target_30s) END AS corr,
       COUNT(*)::BIGINT AS n
FROM rows WHERE {f} IS NOT NULL AND hr_target_30s IS NOT NULL"""
        for f in config.MODEL_FEATURES
    ]
    return f"""
, c AS ({" UNION ALL ".join(parts)})
SELECT * FROM (SELECT CAST(ROW_NUMBER() OVER (ORDER BY ABS(corr) DESC, feature) AS INT) AS rank, feature, corr, n
               FROM c WHERE corr IS NOT NULL) WHERE rank <= {k}
"""


FEATURE_CORRELATIONS_SQL = with_model_sql(feature_correlations_select())


def feature_correlations(spark: SparkSession, data_dir: str, k: int = 10,
                         settings: config.Settings = config.DEFAULTS) -> DataFrame:
    """The ``k`` features most correlated with the 30-second target."""
    return models.feature_correlations(split_rows(spark, data_dir, settings), k=k)


def target_learnability_select() -> str:
    parts = []
    for f in config.MODEL_FEATURES:
        parts.append(f"""SELECT '{f}' AS feature, activity_target AS c, COUNT({f}) AS n_c, AVG({f}) AS m_c,
       COALESCE(VAR_SAMP({f}), 0) AS v_c FROM rows WHERE split = 'train' AND {f} IS NOT NULL GROUP BY activity_target""")
    names = ", ".join(f"('{f}')" for f in config.MODEL_FEATURES)
    return f"""
, pc AS ({" UNION ALL ".join(parts)}),
g AS (SELECT feature, COUNT(*) AS classes, SUM(n_c) AS n, SUM(n_c * m_c) / SUM(n_c) AS m FROM pc GROUP BY feature),
a AS (SELECT g.feature, g.classes, g.n,
             SUM(pc.n_c * (pc.m_c - g.m) * (pc.m_c - g.m)) AS b, SUM((pc.n_c - 1) * pc.v_c) AS w
      FROM pc JOIN g USING (feature) GROUP BY g.feature, g.classes, g.n),
f(feature) AS (VALUES {names})
SELECT f.feature, COALESCE(a.classes, 0)::BIGINT AS classes, COALESCE(a.n, 0)::BIGINT AS n,
       CASE WHEN a.classes - 1 > 0 AND a.n - a.classes > 0 AND a.w / (a.n - a.classes) <> 0
            THEN (a.b / (a.classes - 1)) / (a.w / (a.n - a.classes)) END AS ratio
FROM f LEFT JOIN a USING (feature)
"""


TARGET_LEARNABILITY_SQL = with_model_sql(target_learnability_select())


def target_learnability(spark: SparkSession, data_dir: str, settings: config.Settings = config.DEFAULTS) -> DataFrame:
    """Per feature, between-class over within-class variance on train rows."""
    train = split_rows(spark, data_dir, settings).where(F.col("split") == "train")
    return models.variance_ratio(train)


# Tuning, the whole experiment and the feature ablation -----------------------------

REGRESSION_GRID = [
    {"maxDepth": d, "stepSize": s, "minInstancesPerNode": m}
    for d in (3, 5) for s in (0.05, 0.1) for m in (5, 20)
]
CLASSIFICATION_GRID = [
    {"numTrees": t, "maxDepth": d, "minInstancesPerNode": m}
    for t in (30, 60) for d in (6, 10) for m in (2, 10)
]
TUNING_COLUMNS = "task string, model string, setting string, metric string, value double, rank int, best boolean"


def tune_rows(rows: DataFrame, settings: config.Settings,
              regression_grid=REGRESSION_GRID, classification_grid=CLASSIFICATION_GRID) -> DataFrame:
    """Fit every setting of the strong models on train rows and score on
    validation rows: MAE for the forecaster (lower is better), macro F1 for
    the classifier (higher is better). Ranks settings per task."""
    spark = rows.sparkSession
    train = rows.where(F.col("split") == "train").cache()
    validation = rows.where(F.col("split") == "validation")

    def forecaster(params: dict) -> tuple:
        m = models.fit_regressor(train, "boosted_trees", seed=settings.seed, **params)
        p = models.predict_regression(m, validation).withColumn("e", F.col("prediction") - F.col("hr_target_30s"))
        mae = p.agg(F.avg(F.abs("e"))).first()[0]
        return "regression", "boosted_trees", _setting(params), "mae", mae

    def classifier(params: dict) -> tuple:
        m = models.fit_classifier(train, "random_forest", seed=settings.seed, **params)
        p = models.predict_classes(m, validation).withColumn("model", F.lit("random_forest"))
        f1 = ev.classification_metrics(p, by=("model",), actual=config.CLASS_TARGET, predicted="prediction")
        return "classification", "random_forest", _setting(params), "macro_f1", f1.select("macro_f1").first()[0]

    results = []
    if not train.isEmpty() and not validation.isEmpty():
        results = models.at_once(spark, [*(partial(forecaster, p) for p in regression_grid),
                                         *(partial(classifier, p) for p in classification_grid)])
    train.unpersist()
    out = spark.createDataFrame(results, "task string, model string, setting string, metric string, value double")
    order = F.when(F.col("metric") == "mae", F.col("value")).otherwise(-F.col("value"))
    ranked = out.withColumn("rank", F.row_number().over(Window.partitionBy("task").orderBy(order, "setting")))
    return ranked.withColumn("best", F.col("rank") == 1).select(*[c.split(" ")[0] for c in TUNING_COLUMNS.split(", ")])


def _setting(params: dict) -> str:
    return ",".join(f"{k}={v}" for k, v in sorted(params.items()))


def tune_on_validation(spark: SparkSession, data_dir: str, settings: config.Settings = config.DEFAULTS) -> DataFrame:
    """Small grid search for the strong forecaster and classifier, fit on
    train subjects and ranked on the validation subjects."""
    return tune_rows(split_rows(spark, data_dir, settings), settings)


FORECAST_COLUMNS = ("subject_id", "session", "timestamp_s", "activity_id", "model", "split",
                    "actual_hr_bpm", "predicted_hr_bpm")
CLASS_COLUMNS = ("subject_id", "session", "timestamp_s", "model", "split", "actual_activity_id",
                 "predicted_activity_id")


def _as_forecasts(pred: DataFrame, model: str) -> DataFrame:
    """Predictions that carry ``activity_id`` (the activity at the forecast
    origin) in the stored-forecast layout."""
    return pred.select(
        "subject_id", "session", "timestamp_s", "activity_id", F.lit(model).alias("model"), "split",
        F.col(config.REGRESSION_TARGET).alias("actual_hr_bpm"), F.col("prediction").alias("predicted_hr_bpm"))


def _as_classes(pred: DataFrame, model: str) -> DataFrame:
    return pred.select("subject_id", "session", "timestamp_s", F.lit(model).alias("model"), "split",
                       F.col(config.CLASS_TARGET).alias("actual_activity_id"),
                       F.col("prediction").alias("predicted_activity_id"))


def experiment(rows: DataFrame, out: str, settings: config.Settings = config.DEFAULTS) -> DataFrame:
    """Fit every baseline and learner on the train subjects of ``rows``
    (model-table rows with a ``split``), store all validation and test
    predictions, fitted models, metrics, conformal margins and test intervals
    under ``out``, and return the long metrics table (model, task, split,
    metric, value), interval coverage and width included."""
    spark = rows.sparkSession
    origin = ("activity_id",)
    forecasts = [_as_forecasts(models.persistence(rows, extra=origin), "persistence"),
                 _as_forecasts(models.rolling_mean(rows, extra=origin), "rolling_mean_10s")]
    classes = [_as_classes(models.majority(rows), "majority")]
    predictions = models.at_once(spark, [
        *(partial(fit_and_score_regressor, rows, name, f"{out}/models/regressor_{name}", settings, extra=origin)
          for name in models.REGRESSORS),
        *(partial(fit_and_score_classifier, rows, name, f"{out}/models/classifier_{name}", settings)
          for name in models.CLASSIFIERS)])
    forecasts += map(_as_forecasts, predictions[:len(models.REGRESSORS)], models.REGRESSORS)
    classes += map(_as_classes, predictions[len(models.REGRESSORS):], models.CLASSIFIERS)
    f_all, c_all = forecasts[0], classes[0]
    for f in forecasts[1:]:
        f_all = f_all.unionByName(f)
    for c in classes[1:]:
        c_all = c_all.unionByName(c)
    f_all.write.mode("overwrite").parquet(f"{out}/forecasts")
    c_all.write.mode("overwrite").parquet(f"{out}/class_predictions")
    stored_f = ev.with_error(spark.read.parquet(f"{out}/forecasts").where(F.col("predicted_hr_bpm").isNotNull()))
    stored_c = spark.read.parquet(f"{out}/class_predictions").where(F.col("predicted_activity_id").isNotNull())
    metrics = ev.metrics_table(ev.regression_metrics(stored_f), ev.classification_metrics(stored_c))
    margins = ev.conformal_margin(stored_f, settings.coverage)
    margins.write.mode("overwrite").parquet(f"{out}/conformal_margins")
    intervals = ev.prediction_intervals(stored_f, spark.read.parquet(f"{out}/conformal_margins"))
    intervals.write.mode("overwrite").parquet(f"{out}/prediction_intervals")
    quality_rows = ev.interval_quality(spark.read.parquet(f"{out}/prediction_intervals")).where(
        F.col("activity_id").isNull()).select(
        "model", F.lit("interval").alias("task"), F.lit("test").alias("split"), "coverage", "mean_width").unpivot(
        ["model", "task", "split"], ["coverage", "mean_width"], "metric", "value")
    table = metrics.unionByName(quality_rows)
    table.coalesce(1).write.mode("overwrite").parquet(f"{out}/metrics")
    return spark.read.parquet(f"{out}/metrics")


def run_experiment(spark: SparkSession, data_dir: str, settings: config.Settings = config.DEFAULTS) -> DataFrame:
    """The whole modelling job on the stored model table: split by person,
    baselines and learners, metrics, conformal intervals, saved models."""
    rows = split_rows(spark, data_dir, settings)
    return experiment(rows, sinks.output_path(spark, data_dir, "experiment"), settings)


# Axis signals added in the ablation: each unit's accelerometer, per-second means.
ABLATION_AXES = ("hand_acc_16g_x", "hand_acc_16g_y", "hand_acc_16g_z",
                 "ankle_acc_16g_x", "ankle_acc_16g_y", "ankle_acc_16g_z")
STAIRS = (12, 13)


def ablation(rows: DataFrame, extra_features, settings: config.Settings = config.DEFAULTS) -> DataFrame:
    """Same rows, split, learners and seed; magnitude features alone against
    magnitudes plus ``extra_features``. Reports forecast MAE and RMSE,
    accuracy, macro F1, stair-direction confusions (ascending taken for
    descending or back) and test interval coverage, per setup and split."""
    spark = rows.sparkSession
    setups = {"magnitudes": list(config.MODEL_FEATURES),
              "magnitudes_plus_axes": list(config.MODEL_FEATURES) + list(extra_features)}

    # Predictions are materialised so the metric plans stay small.
    def forecasts(cols: list[str]) -> DataFrame:
        return sinks.checkpoint(fit_and_score_regressor(rows, "boosted_trees", None, settings, cols,
                                                        extra=("activity_id",)))

    def classes(cols: list[str]) -> DataFrame:
        return sinks.checkpoint(fit_and_score_classifier(rows, "random_forest", None, settings, cols))

    predictions = models.at_once(spark, [partial(score, cols) for score in (forecasts, classes)
                                         for cols in setups.values()])
    out = []
    for setup, fpred, cpred in zip(setups, predictions[:len(setups)], predictions[len(setups):]):
        f = ev.with_error(_as_forecasts(fpred, setup))
        c = _as_classes(cpred, setup)
        reg = ev.regression_metrics(f).select("split", "mae", "rmse")
        cls = ev.classification_metrics(c).select("split", "accuracy", "macro_f1")
        a, p = F.col("actual_activity_id"), F.col("predicted_activity_id")
        stairs = c.groupBy("split").agg(
            F.count_if(a.isin(*STAIRS) & p.isin(*STAIRS) & (a != p)).cast("double").alias("stair_confusions"),
            F.count_if(a.isin(*STAIRS)).cast("double").alias("stair_rows"))
        margins = ev.conformal_margin(f, settings.coverage)
        cover = ev.interval_quality(ev.prediction_intervals(f, margins)).where(F.col("activity_id").isNull()).select(
            F.lit("test").alias("split"), "coverage", "mean_width")
        for frame, names in ((reg, ["mae", "rmse"]), (cls, ["accuracy", "macro_f1"]),
                             (stairs, ["stair_confusions", "stair_rows"]), (cover, ["coverage", "mean_width"])):
            out.append(frame.unpivot(["split"], names, "metric", "value").withColumn("setup", F.lit(setup)))
    result = out[0]
    for o in out[1:]:
        result = result.unionByName(o)
    rows_out = result.select("setup", "split", "metric", F.col("value").cast("double").alias("value")).collect()
    return spark.createDataFrame(rows_out, "setup string, split string, metric string, value double")


def feature_ablation(spark: SparkSession, data_dir: str, axes=ABLATION_AXES,
                     settings: config.Settings = config.DEFAULTS) -> DataFrame:
    """Magnitude-only features against magnitudes plus raw accelerometer
    axes, on the same rows (complete in both feature sets)."""
    wide = dataclasses.replace(settings, signals=tuple(settings.signals) + tuple(axes))
    extended = pi.interim_with_axes(spark, data_dir, axes, settings)
    table = features.build_model_table(extended, wide)
    extra = [c for c in table.columns if any(c == a or c.startswith(f"{a}_") for a in axes)]
    stored = stored_table(spark, data_dir, pi.variant("ablation_table", settings), table)
    rows = models.with_splits(stored, tables.subjects(spark, data_dir))
    return ablation(rows, extra, settings)
