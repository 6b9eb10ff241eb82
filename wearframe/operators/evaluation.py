"""Scoring stored predictions: regression and classification metrics,
confusion counts, split-conformal margins, intervals and their quality.

Inputs are prediction tables with a ``model`` and ``split`` column. Model
names compare after trimming and lower-casing; exact repeated rows count once;
rows without a prediction are left out (``clean_predictions``).
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearframe import config
from wearframe.functions.columns import normalized_model
from wearframe.operators import order_stats


def clean_predictions(df: DataFrame, prediction: str) -> DataFrame:
    return (
        df.withColumn("model", normalized_model("model"))
        .dropDuplicates()
        .where(F.col(prediction).isNotNull())
    )


def with_error(forecasts: DataFrame, actual: str = "actual_hr_bpm", predicted: str = "predicted_hr_bpm") -> DataFrame:
    return forecasts.withColumn("e", F.col(predicted) - F.col(actual))


def regression_metrics(scored: DataFrame, by=("model", "split"), actual: str = "actual_hr_bpm",
                       with_r2: bool = True) -> DataFrame:
    """n, MAE, RMSE and R² = 1 - mean e² / population variance of the actual
    (NULL when that variance is 0). ``scored`` carries the error ``e``."""
    e = F.col("e")
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
    ]
    if with_r2:
        aggs += [F.avg(e * e).alias("_mse"), F.var_pop(actual).alias("_var")]
    out = scored.groupBy(*by).agg(*aggs)
    if with_r2:
        r2 = F.when(F.col("_var") != 0, 1 - F.col("_mse") / F.col("_var"))
        out = out.withColumn("r2", r2).drop("_mse", "_var")
    return out


def confusion_matrix(preds: DataFrame, by=("model", "split"), actual: str = "actual_activity_id",
                     predicted: str = "predicted_activity_id") -> DataFrame:
    return preds.groupBy(*by, actual, predicted).agg(F.count(F.lit(1)).alias("count"))


def classification_metrics(preds: DataFrame, by=("model", "split"), actual: str = "actual_activity_id",
                           predicted: str = "predicted_activity_id") -> DataFrame:
    """n, accuracy and macro F1: the unweighted mean over every class seen as
    an actual or a predicted id in the group of 2TP / (2TP + FP + FN). Built
    from the confusion counts, which are small."""
    by = list(by)
    conf = confusion_matrix(preds, by, actual, predicted)
    hit = F.when(F.col(actual) == F.col(predicted), F.col("count")).otherwise(0)
    sides = conf.select(
        *by, F.explode(F.array(
            F.struct(F.col(actual).alias("cls"), F.col("count").alias("as_actual"),
                     F.lit(0).cast("long").alias("as_pred"), hit.alias("tp")),
            F.struct(F.col(predicted).alias("cls"), F.lit(0).cast("long").alias("as_actual"),
                     F.col("count").alias("as_pred"), F.lit(0).cast("long").alias("tp")),
        )).alias("s"),
    ).select(*by, "s.*")
    per_class = sides.groupBy(*by, "cls").agg(
        F.sum("tp").alias("tp"), F.sum("as_actual").alias("na"), F.sum("as_pred").alias("np"),
    ).withColumn("f1", F.try_divide(2.0 * F.col("tp"), (F.col("na") + F.col("np")).cast("double")))
    macro = per_class.groupBy(*by).agg(F.avg("f1").alias("macro_f1"))
    overall = conf.groupBy(*by).agg(
        F.sum("count").cast("long").alias("n"),
        F.sum(hit).cast("long").alias("_hits"),
    ).withColumn("accuracy", F.col("_hits") / F.col("n")).drop("_hits")
    return overall.join(macro, by).select(*by, "n", "accuracy", "macro_f1")


def metrics_table(regression: DataFrame, classification: DataFrame) -> DataFrame:
    """One long table: (model, task, split, metric, value), NULLs kept."""
    reg = regression.select("model", F.lit("regression").alias("task"), "split", "mae", "rmse", "r2").unpivot(
        ["model", "task", "split"], ["mae", "rmse", "r2"], "metric", "value")
    cls = classification.select("model", F.lit("classification").alias("task"), "split", "accuracy",
                                "macro_f1").unpivot(
        ["model", "task", "split"], ["accuracy", "macro_f1"], "metric", "value")
    return reg.unionByName(cls)


def compare_models(metrics: DataFrame) -> DataFrame:
    """Best model per task on validation and its gain over the best baseline.
    Regression ranks by MAE (lower is better), classification by macro F1
    (higher is better); ties go to the smaller model name."""
    val = metrics.where(F.col("split") == "validation")
    reg = val.where((F.col("task") == "regression") & (F.col("metric") == "mae"))
    cls = val.where((F.col("task") == "classification") & (F.col("metric") == "macro_f1"))
    reg_base = reg.where(F.col("model").isin(*config.REGRESSION_BASELINES))
    cls_base = cls.where(F.col("model").isin(*config.CLASSIFICATION_BASELINES))

    def best(df: DataFrame, lower_is_better: bool, prefix: str) -> DataFrame:
        key = F.struct((F.col("value") if lower_is_better else -F.col("value")).alias("k"),
                       F.col("model").alias("m"), F.col("value").alias("v"))
        return df.where(F.col("value").isNotNull()).groupBy("task").agg(F.min(key).alias("_b")).select(
            "task", F.col("_b.m").alias(f"{prefix}_model"), F.col("_b.v").alias(f"{prefix}_value"))

    reg_best = best(reg, True, "best").join(best(reg_base, True, "base"), "task", "left").withColumn(
        "gain", F.col("base_value") - F.col("best_value"))
    cls_best = best(cls, False, "best").join(best(cls_base, False, "base"), "task", "left").withColumn(
        "gain", F.col("best_value") - F.col("base_value"))
    return reg_best.unionByName(cls_best).select(
        "task", "best_model", "best_value", F.col("base_model").alias("best_baseline"),
        F.col("base_value").alias("baseline_value"), "gain",
    )


def conformal_rank(n, coverage: float):
    """k = ceil((n + 1) * coverage) in exact integer arithmetic (coverage is
    taken as the decimal it is written as)."""
    frac = Fraction(repr(float(coverage)))
    num, den = frac.numerator, frac.denominator
    return F.floor(((n + 1) * F.lit(num) + F.lit(den - 1)) / F.lit(den)).cast("long")


def conformal_margin(scored: DataFrame, coverage: float = config.DEFAULTS.coverage,
                     by=("model",)) -> DataFrame:
    """Per model over its validation rows: n, k and the k-th smallest absolute
    residual (+Infinity when k > n). Exact, without ranking all residuals."""
    res = scored.where(F.col("split") == "validation").withColumn("r", F.abs(F.col("e")))
    target = order_stats.Target("margin", lambda n: conformal_rank(n, coverage))
    stats = order_stats.order_statistics(res, list(by), "r", [target])
    k = conformal_rank(F.col("n"), coverage)
    return stats.select(
        *by, "n", k.alias("k"),
        F.when(k > F.col("n"), F.lit(float("inf"))).otherwise(F.col("margin")).alias("margin"),
    )


def prediction_intervals(scored: DataFrame, margins: DataFrame) -> DataFrame:
    """Test rows of models with a margin: point ± margin (bounds inclusive).
    The margin table has one row per model."""
    test = scored.where(F.col("split") == "test")
    return test.join(margins.select("model", "margin"), "model").select(
        "subject_id", "session", "timestamp_s", "model", "actual_hr_bpm",
        F.col("predicted_hr_bpm").alias("point"),
        (F.col("predicted_hr_bpm") - F.col("margin")).alias("lower"),
        (F.col("predicted_hr_bpm") + F.col("margin")).alias("upper"),
        "activity_id",
    )


def interval_quality(intervals: DataFrame) -> DataFrame:
    """Coverage and mean width per (model, activity) and per model overall
    (activity NULL)."""
    inside = ((F.col("lower") <= F.col("actual_hr_bpm")) & (F.col("actual_hr_bpm") <= F.col("upper"))).cast("double")
    aggs = [F.count(F.lit(1)).alias("n"), F.avg(inside).alias("coverage"),
            F.avg(F.col("upper") - F.col("lower")).alias("mean_width")]
    per_activity = intervals.groupBy("model", "activity_id").agg(*aggs)
    overall = intervals.groupBy("model").agg(*aggs).select(
        "model", F.lit(None).cast("long").alias("activity_id"), "n", "coverage", "mean_width")
    return per_activity.unionByName(overall)


def forecast_residuals(scored: DataFrame) -> DataFrame:
    """Test residual distribution per model with exact interpolated
    percentiles."""
    test = scored.where(F.col("split") == "test")
    moments = test.groupBy("model").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("e").alias("mean_error"),
        F.stddev_samp("e").alias("std_error"),
        F.max(F.abs(F.col("e"))).alias("max_abs_error"),
    )
    q = order_stats.interpolated_quantiles(test, ["model"], "e", {"p05": 0.05, "p50": 0.5, "p95": 0.95})
    return moments.join(q.drop("n"), "model").select(
        "model", "n", "mean_error", "std_error", "p05", "p50", "p95", "max_abs_error")


def subject_sensitivity(scored: DataFrame, classes: DataFrame) -> DataFrame:
    """Forecast and classification error per (model, subject)."""
    f = scored.groupBy("model", "subject_id").agg(
        F.max("split").alias("f_split"),
        F.count(F.lit(1)).alias("forecast_n"),
        F.avg(F.abs(F.col("e"))).alias("mae"),
        F.sqrt(F.avg(F.col("e") * F.col("e"))).alias("rmse"),
    )
    hit = (F.col("actual_activity_id") == F.col("predicted_activity_id")).cast("double")
    c = classes.groupBy("model", "subject_id").agg(
        F.max("split").alias("c_split"),
        F.count(F.lit(1)).alias("class_n"),
        F.avg(hit).alias("accuracy"),
    )
    both = f.join(c, ["model", "subject_id"], "full")
    return both.select(
        "model", "subject_id", F.coalesce("f_split", "c_split").alias("split"),
        "forecast_n", "mae", "rmse", "class_n", "accuracy",
    )
