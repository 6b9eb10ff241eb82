"""Stored tables, recording folders, copied files, exact ranks and failing checks."""

from __future__ import annotations

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import assert_matches_sql, data_dir, duck
from wearframe import config
from wearframe.operators import order_stats, quality
from wearframe.plans import common
from wearframe.plans import ingest as pg


def test_readers_find_the_newest_table(spark):
    with pytest.raises(FileNotFoundError):
        common.current_table(spark, "/made-up", "numbers")
    first = common.stored_table(spark, "/made-up", "numbers", spark.range(3))
    assert common.current_table(spark, "/made-up", "numbers").count() == 3
    assert common.old_versions(spark, "/made-up", "numbers") == []
    common.stored_table(spark, "/made-up", "numbers", spark.range(5))
    assert common.current_table(spark, "/made-up", "numbers").count() == 5
    assert first.count() == 3 and len(common.old_versions(spark, "/made-up", "numbers")) == 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_copied_recordings(spark, folder):
    d = data_dir(folder)
    assert_matches_sql(pg.copied_recordings(spark, d), duck(d), pg.COPIED_RECORDINGS_SQL)


def test_ranks_in_a_heavily_tied_group(spark):
    values = [1.0] * 10 + [5.0] * 5000 + [6.0, 7.0]
    rows = spark.createDataFrame([("a", v) for v in values] + [("b", 2.0), ("b", None)], "g string, v double").repartition(4)
    targets = [order_stats.Target(f"r{k}", lambda n, k=k: F.lit(k)) for k in (1, 10, 11, 5010, 5011, 5012, 5013)]
    got = {r.g: tuple(r)[1:] for r in order_stats.order_statistics(rows, ["g"], "v", targets).collect()}
    assert got == {"a": (5012, 1.0, 1.0, 5.0, 5.0, 6.0, 7.0, None), "b": (1, 2.0, None, None, None, None, None, None)}


@pytest.mark.parametrize("check", ["schema", "unique_key", "time_order", "label_domain", "fill_complete"])
def test_every_check_fails_on_a_bad_table(spark, check):
    row = lambda t, activity=1, hr=80.0: (1, "protocol", t, activity, "x", hr, *[1.0] * 6)
    rows = {"unique_key": [row(1), row(1)], "time_order": [row(2), row(1)], "label_domain": [row(1, 24), row(2)],
            "fill_complete": [row(1, hr=None)]}.get(check, [row(1)])
    schema = ", ".join(f"{n} {t}" for n, t in config.INTERIM_SCHEMA) + (", more int" if check == "schema" else "")
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "table")
    spark.createDataFrame([r + (1,) * (check == "schema") for r in rows], schema).coalesce(1).write.parquet(path)
    report = quality.interim_report(spark.read.parquet(path), spark.createDataFrame([(1,)], "activity_id long"))
    assert [(r.check, r.violations) for r in report.collect() if not r.passed] == [(check, 1)]
    if check == "fill_complete":
        quality.enforce(report)
    else:
        with pytest.raises(quality.ValidationError, match=check):
            quality.enforce(report)
