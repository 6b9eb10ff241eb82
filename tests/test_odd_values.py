"""Values that real inputs hold now and then: numbers too large for an id, white
space around names, text that CSV cannot hold, and tables written in other pieces."""

from __future__ import annotations

from pyspark.sql import functions as F

from wearframe import config
from wearframe.functions.columns import normalized_model
from wearframe.operators import models, series
from wearframe.plans.common import report, stored_table


def test_any_white_space_around_names_is_ignored(spark):
    df = spark.createDataFrame([(1, "Linear\t", "\n Train ")], "subject_id long, model string, split_group string")
    assert df.select(normalized_model("model")).first()[0] == "linear"
    assert models.subject_splits(df).first()["split"] == "train"


def test_reports_return_text_as_it_was(spark):
    rows = {(1, " outer blanks "), (2, ""), (3, None), (4, "two\nlines")}
    df = spark.createDataFrame(sorted(rows, key=str), "activity_id long, activity_label string")
    assert {tuple(r) for r in report(spark, "made-up", "labels", df, ["activity_id"]).collect()} == rows


def test_a_later_table_leaves_earlier_results_readable(spark):
    first = stored_table(spark, "made-up", "numbers", spark.range(3))
    second = stored_table(spark, "made-up", "numbers", spark.range(5))
    assert (first.count(), second.count()) == (3, 5)


def test_frames_may_reach_further_than_a_block(spark):
    df = spark.createDataFrame([(t,) for t in range(0, 20_000, 1000)], "t long")
    haloed = series.with_halo(df, "t", 3600, 5000, 7200)
    by_block: dict[int, set[int]] = {}
    for r in haloed.collect():
        by_block.setdefault(r[series.BLOCK], set()).add(r.t)
    for r in haloed.where(series.CORE).collect():
        near = {t for t in range(0, 20_000, 1000) if r.t - 5000 <= t <= r.t + 7200}
        assert near <= by_block[r[series.BLOCK]]


def test_equal_tables_give_equal_trees(spark):
    made = spark.range(4000).select(
        (F.col("id") % 7).alias("subject_id"), F.lit("protocol").alias("session"), F.col("id").alias("timestamp_s"),
        F.sin(F.col("id") * 0.7).alias("x"), F.rand(3).alias("y"),
        (F.sin(F.col("id") * 0.7) * 9 + F.rand(5)).alias(config.REGRESSION_TARGET))
    rows = spark.createDataFrame(made.collect(), made.schema)
    fits = []
    for pieces in (2, 9):
        cut = rows.repartition(pieces, "x")
        model = models.fit_regressor(cut, "random_forest", ["x", "y"], numTrees=5)
        fits.append([r.prediction for r in model.transform(rows).orderBy("timestamp_s").collect()])
    assert fits[0] == fits[1]
