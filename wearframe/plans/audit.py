"""Audit jobs over raw protocol sample lines, each writing its report.

Each job reads the tables of a data folder, counts every distinct line once
(copies of a line share ``source_file`` and ``line_no``), and writes a headed
CSV report under the session's output folder. The ``*_SQL`` constants state
the same results in plain SQL over the input tables.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearframe import config
from wearframe.operators import audit
from wearframe.plans.common import report
from wearframe.sources import inventory, sinks, tables

LINES_SQL = "WITH lines AS (SELECT DISTINCT * FROM sensor_samples WHERE session = 'protocol')\n"


def _lines(spark: SparkSession, data_dir: str, columns) -> DataFrame:
    return audit.distinct_lines(tables.protocol_samples(spark, data_dir), columns)


ROWS_PER_SUBJECT_SQL = LINES_SQL + """
SELECT subject_id, COUNT(*)::BIGINT AS row_count FROM lines GROUP BY subject_id
"""


def rows_per_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample lines per subject."""
    df = audit.rows_per_subject(_lines(spark, data_dir, ["subject_id"]))
    return report(spark, data_dir, "rows_per_subject", df, ["subject_id"])


HR_MISSINGNESS_BY_SUBJECT_SQL = LINES_SQL + """
SELECT subject_id,
       COUNT(*) FILTER (WHERE heart_rate_bpm IS NULL)::BIGINT AS hr_missing_rows,
       COUNT(*)::BIGINT AS total_rows,
       (COUNT(*) FILTER (WHERE heart_rate_bpm IS NULL))::DOUBLE / COUNT(*) AS hr_missing_fraction
FROM lines GROUP BY subject_id
"""


def hr_missingness_by_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines lacking a heart-rate reading per subject, and their share."""
    df = audit.missingness_by_subject(_lines(spark, data_dir, ["subject_id", "heart_rate_bpm"]))
    return report(spark, data_dir, "hr_missingness_by_subject", df, ["subject_id"])


INVALID_LABELS_BY_SUBJECT_SQL = LINES_SQL + """
SELECT subject_id,
       COUNT(*) FILTER (WHERE COALESCE(activity_id, 0) = 0)::BIGINT AS invalid_or_unlabeled_rows,
       COUNT(*)::BIGINT AS total_rows,
       (COUNT(*) FILTER (WHERE COALESCE(activity_id, 0) = 0))::DOUBLE / COUNT(*) AS invalid_or_unlabeled_fraction
FROM lines GROUP BY subject_id
"""


def invalid_labels_by_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with a missing or transient (0) activity per subject."""
    df = audit.invalid_labels_by_subject(_lines(spark, data_dir, ["subject_id", "activity_id"]))
    return report(spark, data_dir, "invalid_labels_by_subject", df, ["subject_id"])


COLUMN_MISSINGNESS_SQL = LINES_SQL + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, COUNT(*) FILTER (WHERE {c} IS NULL)::BIGINT AS missing_rows, "
    f"COUNT(*)::BIGINT AS total_rows, "
    f"CASE WHEN COUNT(*) = 0 THEN NULL ELSE (COUNT(*) FILTER (WHERE {c} IS NULL))::DOUBLE / COUNT(*) END "
    f"AS missing_fraction FROM lines"
    for c in config.AUDIT_COLUMNS
)


def column_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing count and share of each of the 21 audited raw columns."""
    df = audit.column_missingness(_lines(spark, data_dir, config.AUDIT_COLUMNS))
    return report(spark, data_dir, "column_missingness", df, [F.desc("missing_fraction"), "column_name"])


HR_SUMMARY_STATS_SQL = LINES_SQL + """
, hr AS (SELECT heart_rate_bpm AS v FROM lines WHERE heart_rate_bpm IS NOT NULL)
, s AS (SELECT COUNT(v)::DOUBLE AS c, AVG(v) AS mean, STDDEV_SAMP(v) AS std, MIN(v) AS mn,
               QUANTILE_CONT(v, 0.25) AS q1, QUANTILE_CONT(v, 0.5) AS q2, QUANTILE_CONT(v, 0.75) AS q3,
               MAX(v) AS mx FROM hr)
SELECT 'count' AS metric, c AS value FROM s UNION ALL SELECT 'mean', mean FROM s
UNION ALL SELECT 'std', std FROM s UNION ALL SELECT 'min', mn FROM s
UNION ALL SELECT '25%', q1 FROM s UNION ALL SELECT '50%', q2 FROM s
UNION ALL SELECT '75%', q3 FROM s UNION ALL SELECT 'max', mx FROM s
"""


def hr_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max of the
    observed heart rate."""
    df = audit.summary_stats(_lines(spark, data_dir, ["heart_rate_bpm"]))
    out = report(spark, data_dir, "hr_summary_stats", df, ["_order"])
    return out.select("metric", "value")


ACTIVITY_COUNTS_BY_SUBJECT_SQL = LINES_SQL + """
SELECT c.subject_id, c.activity_id, c.row_count, l.activity_label
FROM (SELECT subject_id, activity_id, COUNT(*)::BIGINT AS row_count FROM lines
      WHERE activity_id IS NOT NULL GROUP BY subject_id, activity_id) c
LEFT JOIN activity_labels l USING (activity_id)
"""


def activity_counts_by_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per subject and activity (transient 0 included) with labels."""
    labels = tables.activity_labels(spark, data_dir)
    df = audit.activity_counts_by_subject(_lines(spark, data_dir, ["subject_id", "activity_id"]), labels)
    return report(spark, data_dir, "activity_counts_by_subject", df, ["activity_id", "subject_id"])


ACTIVITY_COUNTS_OVERALL_SQL = LINES_SQL + """
SELECT c.activity_id, c.row_count, l.activity_label
FROM (SELECT activity_id, COUNT(*)::BIGINT AS row_count FROM lines
      WHERE activity_id IS NOT NULL GROUP BY activity_id) c
LEFT JOIN activity_labels l USING (activity_id)
"""


def _overall(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = tables.activity_labels(spark, data_dir)
    by_subject = audit.activity_counts_by_subject(_lines(spark, data_dir, ["subject_id", "activity_id"]), labels)
    return audit.activity_counts_overall(by_subject, labels)


def activity_counts_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per activity over all subjects, transient 0 included."""
    return report(spark, data_dir, "activity_counts_overall", _overall(spark, data_dir),
                  [F.desc("row_count"), "activity_id"])


ACTIVITY_SUPPORT_SQL = LINES_SQL + """
SELECT c.activity_id, c.total_rows, c.subjects_with_activity, l.activity_label
FROM (SELECT activity_id, COUNT(*)::BIGINT AS total_rows,
             COUNT(DISTINCT subject_id)::BIGINT AS subjects_with_activity
      FROM lines WHERE activity_id IS NOT NULL AND activity_id <> 0 GROUP BY activity_id) c
LEFT JOIN activity_labels l USING (activity_id)
"""


def _support(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = tables.activity_labels(spark, data_dir)
    return audit.activity_support(_lines(spark, data_dir, ["subject_id", "activity_id"]), labels)


def activity_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per real activity: lines and distinct subjects."""
    return _support(spark, data_dir)


def select_activities_sql(min_subjects: int = config.DEFAULTS.min_subjects,
                          min_rows: int = config.DEFAULTS.min_rows) -> str:
    return f"""
WITH support AS ({ACTIVITY_SUPPORT_SQL})
SELECT * FROM support WHERE subjects_with_activity >= {min_subjects} AND total_rows >= {min_rows}
"""


SELECT_ACTIVITIES_SQL = select_activities_sql()


def select_activities(spark: SparkSession, data_dir: str,
                      min_subjects: int = config.DEFAULTS.min_subjects,
                      min_rows: int = config.DEFAULTS.min_rows) -> DataFrame:
    """Activities with enough subjects and enough raw lines to model."""
    kept = audit.select_activities(_support(spark, data_dir), min_subjects, min_rows)
    return report(spark, data_dir, "select_activities", kept, [F.desc("total_rows"), "activity_id"])


TOP_ACTIVITIES_SQL = f"""
WITH overall AS ({ACTIVITY_COUNTS_OVERALL_SQL})
SELECT CAST(ROW_NUMBER() OVER (ORDER BY row_count DESC, activity_id) AS INTEGER) AS rank,
       activity_id, row_count, activity_label
FROM overall ORDER BY row_count DESC, activity_id LIMIT 20
"""


def top_activities(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` largest activity classes by line count, transient included."""
    return audit.top_activities(_overall(spark, data_dir), k)


def audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All nine audit tables from one scan of the sample lines.

    The distinct protocol lines are reduced once to a compact table keyed by
    (subject, activity, heart rate) holding line counts and per-column NULL
    counts; it is checkpointed and every table is derived from it. Heart rate
    takes few distinct values, so this table stays small at any volume. The
    returned frame lists each written table and its row count."""
    labels = tables.activity_labels(spark, data_dir)
    lines = _lines(spark, data_dir, ["subject_id", *config.AUDIT_COLUMNS])
    compact = sinks.checkpoint(
        lines.groupBy("subject_id", "activity_id", "heart_rate_bpm").agg(
            F.count(F.lit(1)).alias("n"),
            *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in config.AUDIT_COLUMNS
              if c not in ("activity_id", "heart_rate_bpm")],
        )
    )
    n = F.sum("n").cast("long")
    per_subject = compact.groupBy("subject_id").agg(
        n.alias("row_count"),
        F.sum(F.when(F.col("heart_rate_bpm").isNull(), F.col("n")).otherwise(0)).cast("long").alias("hr_missing_rows"),
        F.sum(F.when(F.coalesce("activity_id", F.lit(0)) == 0, F.col("n")).otherwise(0)).cast("long").alias("invalid_or_unlabeled_rows"),
    )
    outputs: dict[str, DataFrame] = {}
    outputs["rows_per_subject"] = report(spark, data_dir, "audit/rows_per_subject",
                                         per_subject.select("subject_id", "row_count"), ["subject_id"])
    outputs["hr_missingness_by_subject"] = report(
        spark, data_dir, "audit/hr_missingness_by_subject",
        per_subject.select("subject_id", "hr_missing_rows", F.col("row_count").alias("total_rows"),
                           audit.ratio("hr_missing_rows", "row_count").alias("hr_missing_fraction")),
        ["subject_id"])
    outputs["invalid_labels_by_subject"] = report(
        spark, data_dir, "audit/invalid_labels_by_subject",
        per_subject.select("subject_id", "invalid_or_unlabeled_rows", F.col("row_count").alias("total_rows"),
                           audit.ratio("invalid_or_unlabeled_rows", "row_count").alias("invalid_or_unlabeled_fraction")),
        ["subject_id"])
    null_counts = {
        c: (F.sum(F.when(F.col(c).isNull(), F.col("n")).otherwise(0)) if c in ("activity_id", "heart_rate_bpm")
            else F.sum(f"null_{c}")).cast("long").alias(c)
        for c in config.AUDIT_COLUMNS
    }
    wide = compact.agg(n.alias("total_rows"), *null_counts.values()).na.fill(0, ["total_rows"])
    missing = wide.unpivot(["total_rows"], list(config.AUDIT_COLUMNS), "column_name", "missing_rows").select(
        "column_name", F.coalesce("missing_rows", F.lit(0)).alias("missing_rows"), "total_rows",
        audit.ratio("missing_rows", "total_rows").alias("missing_fraction"))
    outputs["column_missingness"] = report(spark, data_dir, "audit/column_missingness", missing,
                                           [F.desc("missing_fraction"), "column_name"])
    outputs["hr_summary_stats"] = report(spark, data_dir, "audit/hr_summary_stats",
                                         weighted_summary(compact), ["_order"])
    counts = compact.where(F.col("activity_id").isNotNull()).groupBy("subject_id", "activity_id").agg(
        n.alias("row_count"))
    by_subject = audit.attach_labels(counts, labels).select("subject_id", "activity_id", "row_count", "activity_label")
    outputs["activity_counts_by_subject"] = report(spark, data_dir, "audit/activity_counts_by_subject",
                                                   by_subject, ["activity_id", "subject_id"])
    outputs["activity_counts_overall"] = report(spark, data_dir, "audit/activity_counts_overall",
                                                audit.activity_counts_overall(counts, labels),
                                                [F.desc("row_count"), "activity_id"])
    support = audit.support_from_counts(counts.withColumnRenamed("row_count", "n"), labels)
    outputs["selected_activities"] = report(spark, data_dir, "audit/selected_activities",
                                            audit.select_activities(support), [F.desc("total_rows"), "activity_id"])
    files = tables.recording_files(spark, data_dir)
    outputs["optional_file_inventory"] = report(spark, data_dir, "audit/optional_file_inventory",
                                                inventory.file_inventory(files), ["subject_id", "path"])
    # One lazy union of per-table counts: a single job when the caller runs it.
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")
              for name, df in outputs.items()]
    return functools.reduce(DataFrame.unionByName, counts)


def weighted_summary(compact: DataFrame) -> DataFrame:
    """The eight HR summary rows from (heart_rate_bpm, n) counts: exact
    mean and sample std from weighted sums, quartiles interpolated at
    position q(N-1) by walking the cumulative counts."""
    hr = compact.where(F.col("heart_rate_bpm").isNotNull()).groupBy("heart_rate_bpm").agg(F.sum("n").alias("n"))
    return audit.summary_from_counts(hr, "heart_rate_bpm", "n")
