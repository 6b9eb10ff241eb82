"""Jobs on people a model never saw, over a small made-up one-second table."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from test_models import _interim_frame, _stored, model_rows, subjects, interim_pdf  # fixtures
from wearframe import config
from wearframe.operators import cross_fit, features, models, shift, summaries
from wearframe.plans import held_out
from wearframe.plans import modelling as pm

__all__ = ["model_rows", "subjects", "interim_pdf"]


def test_no_model_sees_the_people_it_predicts(spark):
    rows = spark.createDataFrame([(s, t) for s in range(7) for t in range(3)], "subject_id long, t long")
    seen = []

    def fit(train):
        return {r.subject_id for r in train.select("subject_id").distinct().collect()}

    def predict(known, held):
        own = {r.subject_id for r in held.select("subject_id").distinct().collect()}
        seen.append((known, own))
        return held.drop("fold")

    out = cross_fit.out_of_fold(cross_fit.with_folds(rows, 3), fit, predict, lambda held: held.limit(0))
    assert out.count() == 21 and len(seen) == 3
    assert all(not known & own and known | own == set(range(7)) for known, own in seen)
    alone = cross_fit.with_folds(rows.where("subject_id = 1"), 3)
    assert cross_fit.out_of_fold(alone, fit, predict, lambda held: held.drop("fold")).count() == 3


def test_backtest_equals_ridge_fits_without_the_person(spark, interim_pdf):
    schema = ", ".join(f"{n} {t}" for n, t in config.INTERIM_SCHEMA)
    targets = {"hr_target_10s": 10, "hr_target_60s": 60}
    rows = _stored(spark, features.with_model_inputs(_stored(spark, spark.createDataFrame(interim_pdf, schema)), targets))
    got = {(r.horizon_s, r.subject_id): r for r in held_out.backtest(rows, targets, folds=8).collect()}
    table = rows.toPandas()
    assert len(got) == 16
    for target, horizon in targets.items():
        known = table[table[target].notna()]
        for person in (1, 5):
            train, own = known[known.subject_id != person], known[known.subject_id == person]
            x, y = train[list(config.MODEL_FEATURES)].to_numpy(), train[target].to_numpy()
            z = (x - x.mean(0)) / x.std(0)
            slopes = np.linalg.solve(z.T @ z / len(z) + 1e-3 * np.eye(z.shape[1]), z.T @ (y - y.mean()) / len(z))
            e = (own[list(config.MODEL_FEATURES)].to_numpy() - x.mean(0)) / x.std(0) @ slopes + y.mean() - own[target]
            r = got[horizon, person]
            assert (r.n, r.mae, r.rmse) == (len(own), pytest.approx(abs(e).mean(), rel=1e-6), pytest.approx((e**2).mean()**0.5, rel=1e-6))
            assert r.persistence_mae == pytest.approx(abs(own.heart_rate_bpm - own[target]).mean())
    one = held_out.backtest(rows.where("subject_id = 4"), {"hr_target_10s": 10}).first()
    assert one.mae == pytest.approx(one.persistence_mae) and one.rmse >= one.mae


def test_correlations_of_awkward_columns(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(500, 4))
    columns = np.column_stack([x[:, 0], 1e9 + x[:, 0] + x[:, 1], x[:, 1] * 1e-200, x[:, 2] * 1e200, np.full(500, 7.0), -x[:, 0]])
    names = [f"c{i}" for i in range(6)]
    rows = spark.createDataFrame([[float(v) for v in r] for r in columns], names).repartition(5)
    got = {(r.variable_a, r.variable_b): r for r in summaries.correlation_matrix(rows, names).collect()}
    plain = np.corrcoef(np.column_stack([x[:, 0], columns[:, 1] - 1e9, x[:, 1], x[:, 2], x[:, 3], -x[:, 0]]).T)
    assert len(got) == 36 and {r.n for r in got.values()} == {500}
    for i, a in enumerate(names):
        for j, b in enumerate(names):
            assert got[a, b].corr == got[b, a].corr
            assert got[a, b].corr == (None if 4 in (i, j) else pytest.approx(plain[i, j], abs=1e-6))
    assert got["c1", "c1"].corr == 1
    none = summaries.correlation_matrix(rows.limit(0), names).collect()
    assert len(none) == 36 and all(r.corr is None and r.n == 0 for r in none)


def test_distribution_shift_equals_a_plain_version(spark):
    rng = np.random.default_rng(6)
    groups = {"train": rng.integers(0, 9, 200) / 3, "test": rng.integers(2, 12, 90) / 3, "excluded": np.full(5, 1.0)}
    groups["validation"] = np.tile(groups["train"], 2)
    rows = spark.createDataFrame([(s, float(v), 2.0) for s, values in groups.items() for v in values], "split string, v double, same double")
    got = {(r.split, r.variable): r for r in shift.distribution_shift(rows, ["v", "same"]).collect()}
    train = groups.pop("train").round(6)
    for split, values in groups.items():
        values = values.round(6)
        at = np.union1d(values, train)
        ks = max(abs((values[:, None] <= at).mean(0) - (train[:, None] <= at).mean(0)))
        r = got[split, "v"]
        assert (r.n, r.ks) == (len(values), pytest.approx(ks))
        assert r.mean_shift == pytest.approx((values.mean() - train.mean()) / train.std(ddof=1))
        assert (got[split, "same"].ks, got[split, "same"].mean_shift) == (0, None)
    assert got["validation", "v"].ks == 0


def test_a_saved_model_needs_only_the_inputs(spark, model_rows):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "model")
    fitted = pm.fit_and_score_regressor(model_rows, "linear", path, config.DEFAULTS, extra=config.MODEL_FEATURES).limit(3).collect()
    for row in fitted:
        one = spark.createDataFrame([tuple(row[c] for c in config.MODEL_FEATURES)], list(config.MODEL_FEATURES))
        assert held_out.forecast_with(path, one).first().prediction == row.prediction


def test_calibrated_forecasts_cover_unknown_outcomes(spark, model_rows):
    rows = model_rows.withColumn("hr_target_30s", F.when(F.col("timestamp_s") % 7 != 0, F.col("hr_target_30s")))
    got = held_out.calibrated_forecasts(rows, coverage=0.8).collect()
    assert len(got) == model_rows.where("split <> 'train'").count()
    assert any(r.hr_target_30s is None for r in got)
    errors = sorted(abs(r.prediction - r.hr_target_30s) for r in got if r.split == "validation" and r.hr_target_30s is not None)
    margin = errors[-(-(len(errors) + 1) * 8 // 10) - 1]
    assert all(r.upper == r.prediction + margin and r.lower == r.prediction - margin for r in got)


def test_a_wrong_label_is_found(spark, model_rows):
    # Made-up mistake: one person's minute of activity 2 is labelled 12.
    stretch = (F.col("subject_id") == 6) & (F.col("activity_target") == 2)
    assert model_rows.where(stretch).count() > 20
    rows = _stored(spark, model_rows.drop("split").withColumn("activity_target", F.when(stretch, 12).otherwise(F.col("activity_target")).cast("long")))
    got = held_out.review_labels(rows).collect()
    assert sum(r.seconds for r in got) == rows.count()
    assert all(r.end_s - r.start_s + 1 == r.seconds for r in got)
    wrong = [r for r in got if r.subject_id == 6 and r.activity_id == 12 and r.suggested_activity_id == 2]
    assert wrong and all(r.agreement < 0.5 for r in wrong)


def test_excluded_people_are_scored_but_never_learned(spark, model_rows):
    rows = model_rows.withColumn("split", F.when(F.col("subject_id") == 8, "excluded").otherwise(F.col("split")))
    got = held_out.score_excluded(rows).collect()
    assert [(r.subject_id, r.n) for r in got] == [(8, rows.where("subject_id = 8").count())]
    assert got[0].mae <= got[0].rmse and got[0].accuracy > 0.5 and 0 < got[0].macro_f1 <= 1
