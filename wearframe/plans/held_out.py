"""Jobs that use models on people they never saw: backtests over everybody,
scoring with a saved model, people outside all splits, calibrated forecasts, a
review of the labels, and how unfamiliar the new people's values are.

They work on the longer study recordings. The supervised rows are built and stored
once per job; each model then reads that table.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearframe import config
from wearframe.operators import evaluation as ev
from wearframe.operators import explore, features, models
from wearframe.operators.cross_fit import FOLD, out_of_fold, with_folds
from wearframe.operators.shift import distribution_shift
from wearframe.operators.summaries import Summary, correlation_matrix, linear_model, nothing, summaries, value_ranges
from wearframe.plans import interim as pi
from wearframe.plans import modelling as pm
from wearframe.plans.common import stored_table
from wearframe.sources import tables
from wearframe.sources.sinks import checkpoint

VARIABLES = (*config.MODEL_FEATURES, config.REGRESSION_TARGET)


def _errors(actual: str, current: str = "heart_rate_bpm") -> list:
    """Aggregates: rows, mean absolute and root mean squared error of
    ``prediction``, and the mean absolute error of the current value."""
    e = F.col("prediction") - F.col(actual)
    mae = F.avg(F.abs(e))
    # Rounding must not put the one below the other when all errors are equal.
    return [F.count("*").alias("n"), mae.alias("mae"), F.greatest(F.sqrt(F.avg(e * e)), mae).alias("rmse"),
            F.avg(F.abs(F.col(current) - F.col(actual))).alias("persistence_mae")]


# Backtest ---------------------------------------------------------------------------

def backtest(rows: DataFrame, targets: dict[str, int], folds: int = 5) -> DataFrame:
    """Forecast errors of every person at every horizon, always by a linear model
    fitted on other people. ``targets`` names the target column of each horizon;
    rows without that target don't count for it.

    One pass for each horizon sums up every fold. The summaries of the other folds,
    merged, are all that a fold's model needs. With nobody else to learn from, the
    forecast is the current heart rate."""
    spark, inputs, out = rows.sparkSession, list(config.MODEL_FEATURES), None
    rows = with_folds(rows, folds)
    for target, horizon in targets.items():
        known = rows.where(F.col(target).isNotNull())
        ranges = value_ranges(known, [*inputs, target])
        found = summaries(known, [*inputs, target], ranges, FOLD)
        fitted = []
        for fold in found:
            others = reduce(Summary.merged, (s for f, s in found.items() if f != fold), nothing(len(inputs) + 1))
            intercept, slopes = linear_model(others, ranges) if others.n else (0.0, np.eye(len(inputs))[0])
            fitted.append((fold, intercept, slopes.tolist()))
        fitted = spark.createDataFrame(fitted, f"{FOLD} long, intercept double, slopes array<double>")
        forecast = F.aggregate(F.zip_with(F.array(*inputs), "slopes", lambda x, b: x * b), F.col("intercept"), lambda a, b: a + b)
        scores = known.join(fitted, FOLD).withColumn("prediction", forecast).groupBy("subject_id").agg(*_errors(target))
        scores = scores.select(F.lit(horizon).cast("long").alias("horizon_s"), "subject_id", "n", "mae", "rmse", "persistence_mae")
        out = scores if out is None else out.unionByName(scores)
    return out


def backtest_by_subject(spark: SparkSession, data_dir: str, horizons: Sequence[int] = (10, 30, 60),
                        settings: config.Settings = config.STUDY) -> DataFrame:
    """How well each person's heart rate is forecast, several horizons ahead, by
    models that never saw them. People outside all splits are left out."""
    targets = {f"hr_target_{h}s": h for h in horizons}
    rows = models.with_splits(_stored_inputs(spark, data_dir, targets, settings), tables.subjects(spark, data_dir))
    return backtest(checkpoint(rows.where("split <> 'excluded'")), targets)


def _stored_inputs(spark: SparkSession, data_dir: str, targets: dict[str, int], settings: config.Settings) -> DataFrame:
    """All rows with complete model inputs, stored and read back: later plans
    would otherwise carry the expressions of every window."""
    rows = features.with_model_inputs(pi.build_interim(spark, data_dir, settings), targets, settings)
    return stored_table(spark, data_dir, pi.variant("model_inputs-" + "-".join(map(str, targets.values())), settings), rows)


# Saved and default models -------------------------------------------------------------

def forecast_with(path: str, rows: DataFrame) -> DataFrame:
    """Add ``prediction`` to rows that hold the model inputs, with the forecaster
    saved at ``path``. Nothing else is needed, and rows don't affect each other."""
    return PipelineModel.load(path).transform(rows).drop(models.FEATURES_COL)


def score_saved_model(spark: SparkSession, data_dir: str, learner: str = "boosted_trees",
                      settings: config.Settings = config.STUDY) -> DataFrame:
    """Fit and save the default forecaster, load it from storage, and score the
    validation and test rows with it, beside what it gave when it was fitted."""
    rows = pm.split_rows(spark, data_dir, settings)
    path = pm.model_path(spark, data_dir, pi.variant(f"regressor_{learner}", settings))
    fitted = pm.fit_and_score_regressor(rows, learner, path, settings, extra=config.MODEL_FEATURES)
    fitted = checkpoint(fitted.withColumnRenamed("prediction", "fit_prediction"))
    columns = [*models.KEYS, "split", config.REGRESSION_TARGET]
    if fitted.isEmpty():
        return fitted.select(*columns, F.col("fit_prediction").alias("prediction"), "fit_prediction")
    return forecast_with(path, fitted).select(*columns, "prediction", "fit_prediction")


def score_excluded(rows: DataFrame, seed: int = config.DEFAULTS.seed) -> DataFrame:
    """Errors of the default forecaster and classifier on each excluded person.
    Both are fitted on the train rows of ``rows``."""
    train, excluded = rows.where("split = 'train'"), rows.where("split = 'excluded'")
    if train.isEmpty():
        schema = ("subject_id long, n long, mae double, rmse double, persistence_mae double, "
                  "accuracy double, macro_f1 double")
        return rows.sparkSession.createDataFrame([], schema)
    forecast = models.fit_regressor(train, "boosted_trees", seed=seed).transform(excluded)
    errors = forecast.groupBy("subject_id").agg(*_errors(config.REGRESSION_TARGET))
    classes = models.predict_classes(models.fit_classifier(train, "random_forest", seed=seed), excluded)
    classes = ev.classification_metrics(classes, ["subject_id"], config.CLASS_TARGET, "prediction")
    return errors.join(classes.drop("n"), "subject_id").select(
        "subject_id", "n", "mae", "rmse", "persistence_mae", "accuracy", "macro_f1")


def score_excluded_subjects(spark: SparkSession, data_dir: str, settings: config.Settings = config.STUDY) -> DataFrame:
    """How the default models serve the people kept out of all splits."""
    return score_excluded(pm.split_rows(spark, data_dir, settings), settings.seed)


# Calibrated forecasts -------------------------------------------------------------------

def calibrated_forecasts(rows: DataFrame, coverage: float = config.DEFAULTS.coverage,
                         seed: int = config.DEFAULTS.seed) -> DataFrame:
    """Forecasts with an interval for all rows but the train ones, also where the
    target is NULL. One margin holds for all: it covers the given share of the
    validation rows whose outcome is known."""
    target = config.REGRESSION_TARGET
    train = rows.where((F.col("split") == "train") & F.col(target).isNotNull())
    columns = [*models.KEYS, "split", target, "prediction"]
    if train.isEmpty():
        none = rows.limit(0).withColumn("prediction", F.lit(None).cast("double")).select(*columns)
        return none.select(*columns[:-1], *[F.col("prediction").alias(c) for c in ("lower", "prediction", "upper")])
    model = models.fit_regressor(train, "boosted_trees", seed=seed)
    forecast = checkpoint(model.transform(rows.where("split <> 'train'")).select(*columns))
    known = forecast.where(F.col(target).isNotNull()).withColumns(
        {"model": F.lit("boosted_trees"), "e": F.col("prediction") - F.col(target)})
    found = ev.conformal_margin(known, coverage).first()
    margin = F.lit(found["margin"] if found else float("inf"))
    return forecast.select(*columns[:-1], (F.col("prediction") - margin).alias("lower"), "prediction",
                           (F.col("prediction") + margin).alias("upper"))


def forecast_with_intervals(spark: SparkSession, data_dir: str, settings: config.Settings = config.STUDY) -> DataFrame:
    """From raw samples to calibrated forecasts 30 seconds ahead for people the
    model never saw."""
    targets = {config.REGRESSION_TARGET: settings.horizon_s}
    rows = models.with_splits(_stored_inputs(spark, data_dir, targets, settings), tables.subjects(spark, data_dir))
    return calibrated_forecasts(rows, settings.coverage, settings.seed)


# Labels and inputs ------------------------------------------------------------------------

def review_labels(rows: DataFrame, folds: int = 3, seed: int = config.DEFAULTS.seed) -> DataFrame:
    """For every stretch of consecutive seconds with one label: the activity that
    a classifier fitted on other people sees in most of its seconds (ties to the
    lowest id), and the share of seconds where it agrees with the label."""
    target, columns = config.CLASS_TARGET, [*models.KEYS, config.CLASS_TARGET]
    seen = out_of_fold(
        with_folds(rows, folds), lambda train: models.fit_classifier(train, "random_forest", seed=seed, numTrees=20),
        lambda model, held: model.transform(held).select(*columns, F.col("_predicted_text").cast("long").alias("prediction")),
        lambda held: held.select(*columns, F.lit(None).cast("long").alias("prediction")))
    stretch = ["subject_id", "session", "run_start", target]
    votes = explore.run_starts(checkpoint(seen), label=target).groupBy(*stretch, "prediction").agg(
        F.count("*").alias("votes"), F.max("timestamp_s").alias("end_s"))
    most = F.max(F.when(F.col("prediction").isNotNull(), F.struct("votes", (-F.col("prediction")).alias("id"))))
    agreed = F.sum(F.when(F.col("prediction") == F.col(target), F.col("votes")).otherwise(0))
    found = votes.groupBy(*stretch).agg(F.max("end_s").alias("end_s"), F.sum("votes").alias("seconds"),
                                        most.alias("most"), agreed.alias("agreed"))
    return found.select(
        "subject_id", "session", F.col("run_start").alias("start_s"), "end_s", "seconds", F.col(target).alias("activity_id"),
        (-F.col("most.id")).alias("suggested_activity_id"),
        F.when(F.col("most").isNotNull(), F.col("agreed") / F.col("seconds")).alias("agreement"))


def review_activity_labels(spark: SparkSession, data_dir: str, settings: config.Settings = config.STUDY) -> DataFrame:
    """Find messy labels: what each labelled stretch looks like to a classifier
    that never saw its person."""
    return review_labels(pm.model_table(spark, data_dir, settings), seed=settings.seed)


def held_out_shift(spark: SparkSession, data_dir: str, settings: config.Settings = config.STUDY) -> DataFrame:
    """How far each input of the held-out people lies from the training data."""
    return distribution_shift(pm.split_rows(spark, data_dir, settings), VARIABLES)


def feature_correlation_matrix(spark: SparkSession, data_dir: str, settings: config.Settings = config.STUDY) -> DataFrame:
    """Correlation of every model input with every other and with the target."""
    return correlation_matrix(pm.model_table(spark, data_dir, settings), VARIABLES)
