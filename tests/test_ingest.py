"""Raw-text parsing, quarantine, file inventory and timing checks against
plain SQL, and the incremental ingest against a one-shot parse."""

from __future__ import annotations

import os
import tempfile

import pytest

from conftest import assert_matches_sql, data_dir, duck
from wearframe.plans import ingest as pg
from wearframe.sources import ingest, tables

FOLDERS = ["sf0.001", "sf0.01", "odd"]

JOBS = [
    (pg.parse_raw_lines, pg.PARSE_RAW_LINES_SQL),
    (pg.quarantine_raw_lines, pg.QUARANTINE_RAW_LINES_SQL),
    (pg.file_inventory, pg.FILE_INVENTORY_SQL),
    (pg.session_file_summary, pg.SESSION_FILE_SUMMARY_SQL),
    (pg.session_overlap, pg.SESSION_OVERLAP_SQL),
    (pg.check_time_order, pg.CHECK_TIME_ORDER_SQL),
    (pg.recording_profile, pg.RECORDING_PROFILE_SQL),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job", JOBS, ids=lambda j: j[0].__name__)
def test_jobs_match_sql(spark, folder, job):
    fn, sql = job
    assert_matches_sql(fn(spark, data_dir(folder)), duck(data_dir(folder)), sql)


MANIFEST = {"timestamp_s": 1, "activity_id": 2, "heart_rate_bpm": 3}


def _raw(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def _ledger_root():
    return os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "ingest")


def test_incremental_ingest_job_matches_sql(spark):
    d = data_dir("sf0.01")
    assert_matches_sql(pg.incremental_ingest(spark, d), duck(d), pg.INCREMENTAL_INGEST_SQL)
    assert_matches_sql(pg.incremental_ingest(spark, d), duck(d), pg.INCREMENTAL_INGEST_SQL)


TOKENS = ["1", "-2.5", "+3.", ".5", "1e5", "-1.5E-3", "NaN", "nan", "abc", "1.2.3", "--1", "1e", "1e+", "+", ".",
          "0x1", "7.0e+2", "12a", "NaN1", "9"]
