"""The one-scan audit job writes nine reports; each written report equals
the plain SQL of the same table, and the returned summary counts its rows."""

from __future__ import annotations

import pytest

from conftest import assert_matches_sql, data_dir, duck
from wearframe.plans import audit as pa
from wearframe.plans import ingest as pg
from wearframe.sources import sinks

# Written report -> (standalone job giving its schema, SQL of its rows).
REPORTS = {
    "rows_per_subject": (pa.rows_per_subject, pa.ROWS_PER_SUBJECT_SQL),
    "hr_missingness_by_subject": (pa.hr_missingness_by_subject, pa.HR_MISSINGNESS_BY_SUBJECT_SQL),
    "invalid_labels_by_subject": (pa.invalid_labels_by_subject, pa.INVALID_LABELS_BY_SUBJECT_SQL),
    "column_missingness": (pa.column_missingness, pa.COLUMN_MISSINGNESS_SQL),
    "hr_summary_stats": (pa.hr_summary_stats, pa.HR_SUMMARY_STATS_SQL),
    "activity_counts_by_subject": (pa.activity_counts_by_subject, pa.ACTIVITY_COUNTS_BY_SUBJECT_SQL),
    "activity_counts_overall": (pa.activity_counts_overall, pa.ACTIVITY_COUNTS_OVERALL_SQL),
    "selected_activities": (pa.select_activities, pa.SELECT_ACTIVITIES_SQL),
    "optional_file_inventory": (pg.file_inventory, pg.FILE_INVENTORY_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_audit_report_writes_every_table(spark, folder):
    d = data_dir(folder)
    con = duck(d)
    summary = {r.table: r.rows for r in pa.audit_report(spark, d).collect()}
    assert set(summary) == set(REPORTS)
    for name, (job, sql) in REPORTS.items():
        schema = job(spark, d).schema
        path = sinks.output_path(spark, d, f"reports/audit/{name}")
        written = spark.read.schema(schema).option("header", True).csv(path)
        assert_matches_sql(written, con, sql, 1e-9)
        assert summary[name] == written.count()
