"""Modelling jobs on a small one-second table that the test builds: eight
people, activities in one-minute blocks, heart rate that follows effort.

Checks: the model table against its SQL statement, splits and balance
against SQL, baselines exact, learners fit on train people only, give
finite predictions of seen classes, rerun to the same result, and beat the
naive baselines on held-out people."""

from __future__ import annotations

import itertools
import math
import os
import tempfile
import threading

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows
from wearframe import config
from wearframe.operators import features, models
from wearframe.plans import modelling as pm

EFFORT = {1: 0.0, 2: 0.5, 3: 1.0, 4: 2.0, 12: 3.0, 13: 2.5}
SPLITS = {1: "train", 2: "train", 3: " Train", 4: "train", 5: "train", 6: "validation", 7: "test", 8: "test"}


def _interim_frame(seed: int = 7, seconds: int = 420) -> pd.DataFrame:
    """Made-up recordings: activity blocks cycle, heart rate drifts toward an
    effort level, magnitudes carry the effort plus noise. Odd rows: a hole of
    a few seconds, a stretch with missing heart rate, an unknown activity."""
    rng = np.random.default_rng(seed)
    acts = list(EFFORT)
    rows = []
    for sid in range(1, 9):
        hr = 70.0 + rng.normal(0, 3)
        offset = int(rng.integers(0, len(acts)))
        for t in range(seconds):
            if 100 <= t < 104:
                continue  # a hole in the grid
            a = acts[(t // 60 + offset) % len(acts)]
            if sid == 2 and 200 <= t < 203:
                a = 24  # an id without a label
            effort = EFFORT.get(a, 1.0)
            hr += 0.08 * (70 + 25 * effort - hr) + rng.normal(0, 0.5)
            mags = [9.8 + effort * k + rng.normal(0, 0.3) for k in (1.0, 0.6, 1.4)]
            gyros = [0.2 + effort * k + rng.normal(0, 0.1) for k in (0.5, 0.2, 0.8)]
            heart = None if (sid == 3 and 300 <= t < 302) else round(hr, 3)
            rows.append((sid, "protocol", t, a, None, heart, *mags, *gyros))
    return pd.DataFrame(rows, columns=list(config.INTERIM_COLUMNS))


@pytest.fixture(scope="module")
def interim_pdf():
    return _interim_frame()


@pytest.fixture(scope="module")
def subjects(spark):
    return spark.createDataFrame([(s, g) for s, g in SPLITS.items()] + [(99, "train")],
                                 "subject_id long, split_group string")


@pytest.fixture(scope="module")
def model_rows(spark, interim_pdf, subjects):
    schema = ", ".join(f"{n} {t}" for n, t in config.INTERIM_SCHEMA)
    interim = spark.createDataFrame(interim_pdf, schema)
    # Stored and read back before the split join, as the jobs do.
    table = _stored(spark, features.build_model_table(interim, config.Settings(block_s=120)))
    return models.with_splits(table, subjects).cache()


def _stored(spark, df):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "table")
    df.write.parquet(path)
    return spark.read.parquet(path)


def _duck(interim_pdf):
    con = duckdb.connect()
    con.register("interim_df", interim_pdf)
    con.execute("CREATE TABLE interim AS SELECT * FROM interim_df")
    con.execute("CREATE TABLE subjects AS SELECT * FROM (VALUES " + ", ".join(
        f"({s}, '{g}')" for s, g in list(SPLITS.items()) + [(99, "train")]) + ") t(subject_id, split_group)")
    return con


def _over_interim(sql: str) -> str:
    """Point a model-table statement at a stored ``interim`` table."""
    start = sql.index("WITH interim AS (")
    depth, i = 0, start + len("WITH interim AS ")
    while True:
        if sql[i] == "(":
            depth += 1
        elif sql[i] == ")":
            depth -= 1
            if depth == 0:
                break
        i += 1
    rest = sql[i + 1:].lstrip().lstrip(",")
    return "WITH " + rest


def _model_sql(select: str) -> str:
    inner = _over_interim(pm.model_table_sql())
    return f"""
WITH model AS ({inner}),
rows AS (SELECT model.*, COALESCE(LOWER(TRIM(s.split_group)), 'excluded') AS split
         FROM model LEFT JOIN subjects s USING (subject_id))
{select}"""


def _check(df, con, sql, tol=1e-9):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    assert df.columns == names, (df.columns, names)
    assert_same_rows([tuple(r) for r in df.collect()], res.fetchall(), tol)


def test_model_table_matches_sql(spark, interim_pdf, model_rows):
    con = _duck(interim_pdf)
    table = model_rows.drop("split")
    assert table.count() > 1000
    _check(table, con, _over_interim(pm.model_table_sql()), tol=1e-7)


@pytest.mark.parametrize("select", [
    pm.CLASS_BALANCE_SELECT, pm.CHECK_SPLIT_LEAKAGE_SELECT, pm.BASELINE_PERSISTENCE_SELECT,
    pm.BASELINE_ROLLING_MEAN_SELECT, pm.BASELINE_MAJORITY_SELECT,
    pm.feature_correlations_select(), pm.target_learnability_select(),
], ids=["class_balance", "split_leakage", "persistence", "rolling_mean", "majority", "correlations", "learnability"])
def test_jobs_match_sql(spark, interim_pdf, model_rows, subjects, select):
    con = _duck(interim_pdf)
    labels = spark.createDataFrame([(a, f"activity {a}") for a in EFFORT], "activity_id long, activity_label string")
    con.execute("CREATE TABLE activity_labels AS SELECT * FROM (VALUES " + ", ".join(
        f"({a}, 'activity {a}')" for a in EFFORT) + ") t(activity_id, activity_label)")
    from wearframe.operators import quality
    jobs = {
        pm.CLASS_BALANCE_SELECT: lambda: models.class_balance(model_rows, labels),
        pm.CHECK_SPLIT_LEAKAGE_SELECT: lambda: quality.report_of(spark, {
            "subject_in_two_splits": models.split_leakage(model_rows).select(F.col("subject_in_two_splits").alias("v")),
            "mixed_sessions": models.split_leakage(model_rows).select(F.col("mixed_sessions").alias("v"))}),
        pm.BASELINE_PERSISTENCE_SELECT: lambda: models.persistence(model_rows),
        pm.BASELINE_ROLLING_MEAN_SELECT: lambda: models.rolling_mean(model_rows),
        pm.BASELINE_MAJORITY_SELECT: lambda: models.majority(model_rows),
    }
    if select in jobs:
        df = jobs[select]()
    elif "CORR(" in select:
        df = models.feature_correlations(model_rows)
    else:
        df = models.variance_ratio(model_rows.where(F.col("split") == "train"))
    _check(df, con, _model_sql(select), tol=1e-7)


def test_assign_splits(spark, model_rows, subjects):
    got = {r.subject_id: (r.split, r.rows) for r in models.assign_splits(model_rows.drop("split"), subjects).collect()}
    assert {s: v[0] for s, v in got.items()} == {s: g.strip().lower() for s, g in SPLITS.items()}
    assert sum(v[1] for v in got.values()) == model_rows.count()


def _mae(pred):
    return pred.agg(F.avg(F.abs(F.col("prediction") - F.col("hr_target_30s")))).first()[0]


def _acc(pred):
    return pred.agg(F.avg((F.col("prediction") == F.col("activity_target")).cast("double"))).first()[0]


@pytest.mark.parametrize("name", models.REGRESSORS)
def test_regressors_beat_persistence_on_held_out_people(spark, model_rows, name):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), name)
    pred = pm.fit_and_score_regressor(model_rows, name, path, config.DEFAULTS)
    expected_rows = model_rows.where(F.col("split").isin("validation", "test")).count()
    assert pred.count() == expected_rows
    values = [r.prediction for r in pred.collect()]
    assert all(v is not None and math.isfinite(v) for v in values)
    assert _mae(pred) < _mae(models.persistence(model_rows))
    again = pm.fit_and_score_regressor(model_rows, name, None, config.DEFAULTS)
    assert_same_rows([tuple(r) for r in again.collect()], [tuple(r) for r in pred.collect()])
    rescored = pm.score_saved_regressor(path, models.eval_rows(model_rows))
    assert_same_rows([tuple(r) for r in rescored.collect()], [tuple(r) for r in pred.collect()])


@pytest.mark.parametrize("name", models.CLASSIFIERS)
def test_classifiers_beat_majority_on_held_out_people(spark, model_rows, name):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), name)
    pred = pm.fit_and_score_classifier(model_rows, name, path, config.DEFAULTS)
    train_classes = {r[0] for r in model_rows.where(F.col("split") == "train").select("activity_target").distinct().collect()}
    got = pred.collect()
    assert len(got) == model_rows.where(F.col("split").isin("validation", "test")).count()
    assert {r.prediction for r in got} <= train_classes
    assert _acc(pred) > _acc(models.majority(model_rows)) + 0.2
    rescored = pm.score_saved_classifier(path, models.eval_rows(model_rows))
    assert_same_rows([tuple(r) for r in rescored.collect()], [tuple(r) for r in got])


def test_learners_without_train_rows_return_nothing(spark, model_rows):
    rows = model_rows.where(F.col("split") != "train")
    assert pm.fit_and_score_regressor(rows, "linear", None, config.DEFAULTS).count() == 0
    assert pm.fit_and_score_classifier(rows, "logistic", None, config.DEFAULTS).count() == 0


def test_experiment_writes_metrics_and_intervals(spark, model_rows):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "experiment")
    metrics = pm.experiment(model_rows, out)
    got = {(r.model, r.task, r.split, r.metric): r.value for r in metrics.collect()}
    for m in ("persistence", "rolling_mean_10s", *models.REGRESSORS):
        assert ("regression" in {k[1] for k in got if k[0] == m})
        assert got[(m, "interval", "test", "coverage")] is not None
    for m in ("majority", *models.CLASSIFIERS):
        assert (m, "classification", "test", "macro_f1") in got
    assert os.path.isdir(os.path.join(out, "models", "regressor_boosted_trees"))


def test_tuning_ranks_each_task(spark, model_rows):
    out = pm.tune_rows(model_rows, config.DEFAULTS, pm.REGRESSION_GRID[:2], pm.CLASSIFICATION_GRID[:2]).collect()
    assert len(out) == 4
    assert sorted(r.task for r in out if r.best) == ["classification", "regression"]


def test_ablation_uses_same_rows(spark, interim_pdf, subjects):
    pdf = interim_pdf.copy()
    rng = np.random.default_rng(3)
    pdf["ankle_acc_16g_x"] = pdf["ankle_acc_16g_mag"] * 0.5 + rng.normal(0, 0.1, len(pdf))
    schema = ", ".join(f"{n} {t}" for n, t in config.INTERIM_SCHEMA) + ", ankle_acc_16g_x double"
    interim = spark.createDataFrame(pdf, schema)
    wide = config.Settings(block_s=120, signals=config.SIGNALS + ("ankle_acc_16g_x",))
    table = _stored(spark, features.build_model_table(interim, wide))
    extra = [c for c in table.columns if c.startswith("ankle_acc_16g_x")]
    assert len(extra) == 8
    rows = models.with_splits(table, subjects)
    out = {(r.setup, r.split, r.metric): r.value for r in pm.ablation(rows, extra).collect()}
    assert out[("magnitudes", "test", "stair_rows")] == out[("magnitudes_plus_axes", "test", "stair_rows")]
    assert out[("magnitudes", "test", "mae")] is not None


class _Together(Exception):
    """Two fits were under way at the same time."""


def _second_fit_awaited():
    """A fit that waits for another one to start and then ends the job."""
    starts, second = itertools.count(1), threading.Event()

    def fit(*args, **kwargs):
        if next(starts) > 1:
            second.set()
        raise _Together if second.wait(30) else AssertionError("fits run one after another")
    return fit


@pytest.mark.parametrize("job", [
    lambda rows: pm.tune_rows(rows, config.DEFAULTS),
    lambda rows: pm.experiment(rows, os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "experiment")),
    lambda rows: pm.ablation(rows, []),
], ids=["tuning", "experiment", "ablation"])
def test_independent_fits_run_at_the_same_time(model_rows, monkeypatch, job):
    fit = _second_fit_awaited()
    monkeypatch.setattr(models, "fit_regressor", fit)
    monkeypatch.setattr(models, "fit_classifier", fit)
    with pytest.raises(_Together):
        job(model_rows)


def test_boosted_classes_are_fitted_at_the_same_time(model_rows, monkeypatch):
    monkeypatch.setattr(models.GBTClassifier, "fit", _second_fit_awaited())
    with pytest.raises(_Together):
        pm.fit_and_score_classifier(model_rows, "boosted_trees", None, config.DEFAULTS)
