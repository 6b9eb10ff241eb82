"""Subject-held-out splits, baselines and MLlib models on the model table.

Every learner is an MLlib estimator fit on train rows only, inside a
``Pipeline`` whose first stage assembles the feature vector from an explicit
column list (never keys, labels or targets). Class ids are sparse: they are
indexed on train rows and predictions are mapped back to the original ids,
so every predicted class is one seen in training.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    OneVsRest,
    RandomForestClassifier,
)
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wearframe import config
from wearframe.functions.columns import normalized_text, ratio

KEYS = ("subject_id", "session", "timestamp_s")
EVAL_SPLITS = ("validation", "test")
FEATURES_COL = "features"
LABEL_COL = "label"
#: Training rows are dealt into parts of about this many before a fit.
FIT_PART_ROWS = 100_000
#: Models fitted at the same time. A tree learner runs one short Spark job after
#: another, so a single fit leaves most of a cluster idle.
FITS_AT_ONCE = 12

T = TypeVar("T")


# Splits ----------------------------------------------------------------------

def subject_splits(subjects: DataFrame) -> DataFrame:
    """subject_id -> split, from ``split_group`` (case and white space ignored)."""
    return subjects.select("subject_id", normalized_text("split_group").alias("split"))


def assign_splits(model_table: DataFrame, subjects: DataFrame) -> DataFrame:
    """One row per model-table subject: its split (``excluded`` when the
    subject is unknown) and its number of rows."""
    rows = model_table.groupBy("subject_id").agg(F.count(F.lit(1)).alias("rows"))
    joined = rows.join(subject_splits(subjects), "subject_id", "left")
    return joined.select("subject_id", F.coalesce("split", F.lit("excluded")).alias("split"), "rows")


def with_splits(model_table: DataFrame, subjects: DataFrame) -> DataFrame:
    """The model table with each row's split: a join to the per-person split
    table, so rows of one person always share a split."""
    splits = subject_splits(subjects)
    return model_table.join(splits, "subject_id", "left").withColumn(
        "split", F.coalesce("split", F.lit("excluded")))


def split_leakage(split_rows: DataFrame) -> DataFrame:
    """Per check, one-row frames ``v``: subjects in more than one split, and
    validation or test subjects with rows from more than one session."""
    per_subject = split_rows.groupBy("subject_id").agg(
        F.count_distinct("split").alias("splits"),
        F.count_distinct("session").alias("sessions"),
        F.max(F.col("split").isin(list(EVAL_SPLITS)).cast("int")).alias("evaluated"),
    )
    return per_subject.agg(
        F.count_if(F.col("splits") > 1).alias("subject_in_two_splits"),
        F.count_if((F.col("evaluated") == 1) & (F.col("sessions") > 1)).alias("mixed_sessions"),
    )


def class_balance(split_rows: DataFrame, labels: DataFrame, target: str = config.CLASS_TARGET) -> DataFrame:
    """Count and share of each class per split and over all rows (``all``)."""
    per_split = split_rows.groupBy("split", target).agg(F.count(F.lit(1)).alias("row_count"))
    overall = per_split.groupBy(target).agg(F.sum("row_count").alias("row_count")).withColumn("split", F.lit("all"))
    both = per_split.unionByName(overall)
    totals = both.groupBy("split").agg(F.sum("row_count").alias("_total"))
    named = labels.select(F.col("activity_id").alias(target), "activity_label")
    return both.join(totals, "split").join(named, target, "left").select(
        "split", F.col(target).cast("long").alias(target), "activity_label",
        F.col("row_count").cast("long").alias("row_count"), ratio("row_count", "_total").alias("share"))


# Baselines -------------------------------------------------------------------

def eval_rows(split_rows: DataFrame) -> DataFrame:
    return split_rows.where(F.col("split").isin(list(EVAL_SPLITS)))


def persistence(split_rows: DataFrame, target: str = config.REGRESSION_TARGET,
                extra: Sequence[str] = ()) -> DataFrame:
    """The heart rate 30 s ahead equals the current heart rate. ``extra``
    columns of the rows are carried along."""
    return eval_rows(split_rows).select(*KEYS, "split", target, F.col("heart_rate_bpm").alias("prediction"), *extra)


def rolling_mean(split_rows: DataFrame, target: str = config.REGRESSION_TARGET,
                 extra: Sequence[str] = ()) -> DataFrame:
    """The heart rate 30 s ahead equals the trailing 10-second mean."""
    return eval_rows(split_rows).select(*KEYS, "split", target,
                                        F.col("heart_rate_bpm_rollmean_10").alias("prediction"), *extra)


def majority_class(train: DataFrame, target: str = config.CLASS_TARGET):
    """Scalar subquery: the class held by most train rows, ties to the
    lowest id (largest count first, then the smallest id)."""
    counts = train.groupBy(target).agg(F.count(F.lit(1)).alias("n"))
    best = counts.agg(F.max(F.struct("n", (-F.col(target)).alias("neg"))).alias("b"))
    return best.select((-F.col("b.neg")).alias("c")).scalar()


def majority(split_rows: DataFrame, target: str = config.CLASS_TARGET) -> DataFrame:
    train = split_rows.where(F.col("split") == "train")
    return eval_rows(split_rows).select(*KEYS, "split", target,
                                        majority_class(train, target).cast("long").alias("prediction"))


# Learners --------------------------------------------------------------------

REGRESSORS = ("linear", "boosted_trees", "random_forest")
CLASSIFIERS = ("logistic", "shallow_tree", "random_forest", "boosted_trees")

# Default settings of each learner (MLlib's own defaults are small).
REGRESSOR_PARAMS = {
    "linear": {"regParam": 1e-3, "elasticNetParam": 0.0, "maxIter": 100},
    "boosted_trees": {"maxIter": 40, "maxDepth": 4, "stepSize": 0.1, "minInstancesPerNode": 5},
    "random_forest": {"numTrees": 60, "maxDepth": 10, "minInstancesPerNode": 5},
}
CLASSIFIER_PARAMS = {
    "logistic": {"regParam": 1e-3, "elasticNetParam": 0.0, "maxIter": 100},
    "shallow_tree": {"maxDepth": 4, "minInstancesPerNode": 5},
    "random_forest": {"numTrees": 60, "maxDepth": 10, "minInstancesPerNode": 2},
    "boosted_trees": {"maxIter": 30, "maxDepth": 4, "stepSize": 0.1},
}


def regressor(name: str, target: str, seed: int, **params):
    p = {**REGRESSOR_PARAMS[name], **params}
    common = {"featuresCol": FEATURES_COL, "labelCol": target, "predictionCol": "prediction"}
    if name == "linear":
        return LinearRegression(**common, **p)
    if name == "boosted_trees":
        return GBTRegressor(**common, seed=seed, **p)
    if name == "random_forest":
        return RandomForestRegressor(**common, seed=seed, **p)
    raise ValueError(f"unknown regressor {name!r}")


def classifier(name: str, seed: int, **params):
    p = {**CLASSIFIER_PARAMS[name], **params}
    common = {"featuresCol": FEATURES_COL, "labelCol": LABEL_COL, "predictionCol": "_class_index"}
    if name == "logistic":
        return LogisticRegression(**common, family="multinomial", **p)
    if name == "shallow_tree":
        return DecisionTreeClassifier(**common, seed=seed, **p)
    if name == "random_forest":
        return RandomForestClassifier(**common, seed=seed, **p)
    if name == "boosted_trees":
        # Gradient-boosted trees are binary in MLlib: one model per class.
        return OneVsRest(classifier=GBTClassifier(seed=seed, **p), parallelism=FITS_AT_ONCE, **common)
    raise ValueError(f"unknown classifier {name!r}")


def assembler(features: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol=FEATURES_COL, handleInvalid="error")


def in_fixed_order(train: DataFrame) -> DataFrame:
    """Deal rows by key and sort them within each part. Tree learners sample
    by partition and position, so equal tables then give equal models however
    their files are cut."""
    parts = train.count() // FIT_PART_ROWS + 1
    return train.repartition(parts, *KEYS).sortWithinPartitions(*KEYS, *sorted(set(train.columns) - set(KEYS)))


def at_once(spark: SparkSession, fits: Sequence[Callable[[], T]]) -> list[T]:
    """Results of independent fits, in their order, a few of them running at a time."""
    with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
        return list(pool.map(lambda fit: fit(), [inheritable_thread_target(spark)(fit) for fit in fits]))


def fit_regressor(train: DataFrame, name: str, features: Sequence[str] = config.MODEL_FEATURES,
                  target: str = config.REGRESSION_TARGET, seed: int = config.DEFAULTS.seed,
                  **params) -> PipelineModel:
    rows = in_fixed_order(train).select(*features, F.col(target).cast("double").alias(target))
    return Pipeline(stages=[assembler(features), regressor(name, target, seed, **params)]).fit(rows)


def fit_classifier(train: DataFrame, name: str, features: Sequence[str] = config.MODEL_FEATURES,
                   target: str = config.CLASS_TARGET, seed: int = config.DEFAULTS.seed,
                   **params) -> PipelineModel:
    """Index the train classes, fit, and append the stage that maps class
    indices back to the original ids (as strings; ``score`` casts)."""
    rows = in_fixed_order(train).select(*features, F.col(target).cast("string").alias("_target_text"))
    indexer = StringIndexer(inputCol="_target_text", outputCol=LABEL_COL, stringOrderType="alphabetAsc").fit(rows)
    back = IndexToString(inputCol="_class_index", outputCol="_predicted_text", labels=indexer.labels)
    fitted = Pipeline(stages=[assembler(features), classifier(name, seed, **params)]).fit(indexer.transform(rows))
    return PipelineModel(stages=[*fitted.stages, back])


def predict_regression(model: PipelineModel, rows: DataFrame, target: str = config.REGRESSION_TARGET,
                       extra: Sequence[str] = ()) -> DataFrame:
    scored = model.transform(rows)
    return scored.select(*KEYS, "split", target, F.col("prediction").cast("double").alias("prediction"), *extra)


def predict_classes(model: PipelineModel, rows: DataFrame, target: str = config.CLASS_TARGET) -> DataFrame:
    scored = model.transform(rows)
    return scored.select(*KEYS, "split", F.col(target).cast("long").alias(target),
                         F.col("_predicted_text").cast("long").alias("prediction"))


# Feature diagnostics ----------------------------------------------------------

def feature_correlations(rows: DataFrame, features: Sequence[str] = config.MODEL_FEATURES,
                         target: str = config.REGRESSION_TARGET, k: int = 10) -> DataFrame:
    """Pearson correlation of each feature with ``target`` over complete
    pairs (NULL when either side is constant); the ``k`` largest by absolute
    value, ties by name. One aggregation pass computes every feature."""
    y = F.col(target).cast("double")
    aggs = []
    for f in features:
        x = F.col(f).cast("double")
        both = x.isNotNull() & y.isNotNull()
        xs, ys = F.when(both, x), F.when(both, y)
        defined = (F.stddev_samp(xs) > 0) & (F.stddev_samp(ys) > 0)
        aggs.append(F.struct(
            F.lit(f).alias("feature"),
            F.when(defined, F.corr(xs, ys)).alias("corr"),
            F.count_if(both).alias("n"),
        ))
    wide = rows.agg(F.array(*aggs).alias("_all"))
    long = wide.select(F.explode("_all").alias("c")).select("c.*").where(F.col("corr").isNotNull())
    top = long.orderBy(F.desc(F.abs("corr")), "feature").limit(k)
    w = Window.orderBy(F.desc(F.abs("corr")), "feature")
    return top.select(F.row_number().over(w).alias("rank"), "feature", "corr", "n")


def variance_ratio(train: DataFrame, features: Sequence[str] = config.MODEL_FEATURES,
                   target: str = config.CLASS_TARGET) -> DataFrame:
    """Per feature: classes, values and the ratio of between-class to
    within-class variance (one-way ANOVA F statistic).

    One grouped pass per class gives each feature's count, sum and sample
    variance; the per-feature sums then run over that small table."""
    aggs = []
    for f in features:
        x = F.col(f).cast("double")
        aggs += [F.count(x).alias(f"{f}__n"), F.sum(x).alias(f"{f}__s"), F.var_samp(x).alias(f"{f}__v")]
    per_class = train.groupBy(target).agg(*aggs)
    stack = F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"{f}__n").alias("n_c"), F.col(f"{f}__s").alias("s_c"),
                 F.col(f"{f}__v").alias("v_c"))
        for f in features
    ])).alias("r")
    long = per_class.select(target, stack).select(target, "r.*").where(F.col("n_c") > 0)
    totals = long.groupBy("feature").agg(
        F.count(F.lit(1)).alias("classes"), F.sum("n_c").alias("n"), F.sum("s_c").alias("_s"))
    parts = long.join(totals, "feature").withColumn("_m", F.col("_s") / F.col("n")).groupBy(
        "feature", "classes", "n").agg(
        F.sum(F.col("n_c") * F.pow(F.col("s_c") / F.col("n_c") - F.col("_m"), 2)).alias("_between"),
        F.sum((F.col("n_c") - 1) * F.coalesce("v_c", F.lit(0.0))).alias("_within"),
    )
    c, n = F.col("classes"), F.col("n")
    between = F.when(c - 1 > 0, F.col("_between") / (c - 1))
    within = F.when(n - c > 0, F.col("_within") / (n - c))
    value = F.when(within != 0, between / within)
    all_features = train.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    return all_features.join(parts, "feature", "left").select(
        "feature", F.coalesce("classes", F.lit(0)).cast("long").alias("classes"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n"), value.alias("ratio"))
