"""Interim-table checks and exploration jobs against plain SQL, with the
default and with lowered support thresholds, plus sketch accuracy checks
against exact counts."""

from __future__ import annotations

import math

import pytest

from conftest import assert_matches_sql, assert_same_rows, data_dir, duck
from wearframe import config
from wearframe.config import DEFAULTS, Settings
from wearframe.operators import explore, quality
from wearframe.plans import quality as pq

FOLDERS = ["sf0.001", "sf0.01", "odd"]
LOW = Settings(min_subjects=2, min_rows=100)

JOBS = [
    ("check_unique_seconds", pq.check_unique_seconds, lambda s: pq.interim_with_sql(
        pq._check_sql("unique_key", pq.UNIQUE_VIOLATIONS_SQL), s)),
    ("check_label_domain", pq.check_label_domain, pq.check_label_domain_sql),
    ("check_fill_complete", pq.check_fill_complete, lambda s: pq.CHECK_FILL_COMPLETE_SQL.replace(
        pq.interim_with_sql("", DEFAULTS), pq.interim_with_sql("", s))),
    ("validate_interim", pq.validate_interim, pq.validate_interim_sql),
    ("hr_histogram", pq.hr_histogram, lambda s: pq.hr_histogram_sql(30, s)),
    ("stats_by_activity", pq.stats_by_activity, pq.stats_by_activity_sql),
    ("activity_traces", pq.activity_traces, lambda s: pq.activity_traces_sql(60, s)),
]


@pytest.mark.parametrize("settings", [DEFAULTS, LOW], ids=["default", "low"])
@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job", JOBS, ids=lambda j: j[0])
def test_interim_checks_match_sql(spark, folder, settings, job):
    _, fn, sql = job
    d = data_dir(folder)
    assert_matches_sql(fn(spark, d, settings=settings), duck(d), sql(settings))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_subject_trace(spark, folder):
    d = data_dir(folder)
    assert_matches_sql(pq.subject_trace(spark, d, settings=LOW), duck(d), pq.subject_trace_sql(104, LOW))
    assert_matches_sql(pq.subject_trace(spark, d, preferred=-1, settings=LOW), duck(d), pq.subject_trace_sql(-1, LOW))


def test_subject_trace_of_empty_table_fails(spark):
    with pytest.raises(ValueError):
        pq.subject_trace(spark, data_dir("sf0.001"), settings=Settings(min_subjects=10_000))


def test_histogram_edges(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (None,)], "v double")
    got = [tuple(r) for r in explore.histogram(df, "v", 3).collect()]
    assert_same_rows(got, [(1, 1.0, 2.0, 1), (2, 2.0, 3.0, 1), (3, 3.0, 4.0, 1)])
    same = spark.createDataFrame([(5.0,), (5.0,)], "v double")
    got = [tuple(r) for r in explore.histogram(same, "v", 2).collect()]
    assert_same_rows(got, [(1, 5.0, 5.0, 2), (2, 5.0, 5.0, 0)])


def test_longest_runs_ties_and_gaps(spark):
    rows = [
        # subject 1: activity 3 for 0..2, gap, 3 again for 5..7 (two runs of 3); activity 4 at 3..4.
        (1, "protocol", 0, 3), (1, "protocol", 1, 3), (1, "protocol", 2, 3), (1, "protocol", 3, 4),
        (1, "protocol", 4, 4), (1, "protocol", 5, 3), (1, "protocol", 6, 3), (1, "protocol", 7, 3),
        # subject 0: activity 4 for two seconds, a tie broken by the lower subject.
        (0, "protocol", 10, 4), (0, "protocol", 11, 4),
    ]
    df = spark.createDataFrame(rows, "subject_id long, session string, timestamp_s long, activity_id long")
    got = explore.longest_runs(df, 2).select("activity_id", "subject_id", "timestamp_s", "offset_s").collect()
    assert_same_rows([tuple(r) for r in got], [(3, 1, 0, 0), (3, 1, 1, 1), (4, 0, 10, 0), (4, 0, 11, 1)])


def test_schema_and_order_violations(spark):
    schema = spark.createDataFrame([], ", ".join(f"{n} {t}" for n, t in config.INTERIM_SCHEMA)).schema
    assert quality.schema_violations(schema) == 0
    swapped = list(config.INTERIM_SCHEMA)
    swapped[0], swapped[1] = swapped[1], swapped[0]
    schema = spark.createDataFrame([], ", ".join(f"{n} {t}" for n, t in swapped + [("extra", "int")])).schema
    assert quality.schema_violations(schema) == 3


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_hr_quantiles_rank_bound(spark, folder):
    d = data_dir(folder)
    con = duck(d)
    values = {}
    for sid, hr in con.execute(
            "SELECT subject_id, heart_rate_bpm FROM (SELECT DISTINCT * FROM sensor_samples WHERE session = 'protocol') "
            "WHERE heart_rate_bpm IS NOT NULL AND NOT isnan(heart_rate_bpm)").fetchall():
        values.setdefault(sid, []).append(hr)
    got = {r.subject_id: r for r in pq.approx_hr_quantiles(spark, d).collect()}
    assert set(got) == set(values)
    for sid, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[sid].n == n
        for name, p in pq.HR_QUANTILES.items():
            q = got[sid][name]
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == q]
            assert ranks, (sid, name, q)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n, (sid, name, q)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_active_seconds_within_five_percent(spark, folder):
    d = data_dir(folder)
    exact = dict(duck(d).execute(
        "SELECT activity_id, COUNT(DISTINCT (subject_id, session, FLOOR(timestamp_s))) FROM sensor_samples "
        "WHERE activity_id IS NOT NULL GROUP BY activity_id").fetchall())
    got = {r.activity_id: r.seconds for r in pq.approx_active_seconds(spark, d).collect()}
    assert set(got) == set(exact)
    for a, n in exact.items():
        assert abs(got[a] - n) <= 0.05 * n, (a, got[a], n)
