"""Jobs that validate the stored one-second table and explore it: strict
checks, per-subject fill report, heart-rate histogram, per-activity
distributions and example traces, plus sketch-based checks on raw lines.

Jobs over the interim table take the same ``settings`` as ``build_interim``
and work on the table as stored (written, then read back). The ``*_SQL``
constants state each exact result in plain SQL over the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearframe import config
from wearframe.operators import audit, explore, quality
from wearframe.plans import interim as pi
from wearframe.plans.audit import select_activities_sql
from wearframe.sources import tables


def _stored(spark: SparkSession, data_dir: str, settings: config.Settings) -> DataFrame:
    return pi.build_interim(spark, data_dir, settings)


def interim_with_sql(select: str, settings: config.Settings = config.DEFAULTS) -> str:
    return f"WITH interim AS ({pi.interim_sql(settings.min_subjects, settings.min_rows, settings.samples)})\n{select}"


def _check_sql(name: str, violations: str) -> str:
    return f"""SELECT '{name}' AS "check", ({violations}) = 0 AS passed, ({violations})::BIGINT AS violations"""


UNIQUE_VIOLATIONS_SQL = "(SELECT COUNT(*) FROM interim) - (SELECT COUNT(*) FROM (SELECT DISTINCT subject_id, session, timestamp_s FROM interim))"


def label_violations_sql(settings: config.Settings = config.DEFAULTS) -> str:
    kept = select_activities_sql(settings.min_subjects, settings.min_rows)
    return f"(SELECT COUNT(*) FROM interim WHERE activity_id IS NULL OR activity_id NOT IN (SELECT activity_id FROM ({kept})))"


CHECK_UNIQUE_SECONDS_SQL = interim_with_sql(_check_sql("unique_key", UNIQUE_VIOLATIONS_SQL))


def check_unique_seconds(spark: SparkSession, data_dir: str, settings: config.Settings = config.DEFAULTS) -> DataFrame:
    """One row: interim rows beyond one per subject, session and second."""
    return quality.report_of(spark, {"unique_key": quality.unique_key_violations(_stored(spark, data_dir, settings))})


def check_label_domain_sql(settings: config.Settings = config.DEFAULTS) -> str:
    return interim_with_sql(_check_sql("label_domain", label_violations_sql(settings)), settings)


CHECK_LABEL_DOMAIN_SQL = check_label_domain_sql()


def check_label_domain(spark: SparkSession, data_dir: str, settings: config.Settings = config.DEFAULTS) -> DataFrame:
    """One row: interim rows whose activity is missing or not a kept one."""
    stored, kept = pi.stored_interim_and_kept(spark, data_dir, settings)
    return quality.report_of(spark, {"label_domain": quality.label_domain_violations(stored, kept)})


CHECK_FILL_COMPLETE_SQL = interim_with_sql("""
SELECT subject_id, COUNT(*) FILTER (WHERE heart_rate_bpm IS NULL)::BIGINT AS hr_missing_rows,
       COUNT(*)::BIGINT AS total_rows,
       (COUNT(*) FILTER (WHERE heart_rate_bpm IS NULL))::DOUBLE / COUNT(*) AS hr_missing_fraction,
       COUNT(*) FILTER (WHERE heart_rate_bpm IS NULL) = 0 AS passed
FROM interim GROUP BY subject_id
""")


def check_fill_complete(spark: SparkSession, data_dir: str, settings: config.Settings = config.DEFAULTS) -> DataFrame:
    """Per subject: interim rows whose heart rate is still missing."""
    return quality.fill_by_subject(_stored(spark, data_dir, settings))


def validate_interim_sql(settings: config.Settings = config.DEFAULTS) -> str:
    """A stored table written in key order has no schema or order
    violations; the other checks are counted."""
    parts = [
        _check_sql("schema", "0"),
        _check_sql("unique_key", UNIQUE_VIOLATIONS_SQL),
        _check_sql("time_order", "0"),
        _check_sql("label_domain", label_violations_sql(settings)),
        _check_sql("fill_complete", "(SELECT COUNT(*) FROM interim WHERE heart_rate_bpm IS NULL)"),
    ]
    return interim_with_sql("\nUNION ALL\n".join(parts), settings)


VALIDATE_INTERIM_SQL = validate_interim_sql()


def validate_interim(spark: SparkSession, data_dir: str, settings: config.Settings = config.DEFAULTS) -> DataFrame:
    """Build and store the interim table, read it back and run the five
    checks. The run fails when schema, unique key, time order or label
    domain is violated; missing heart rate after filling is reported only."""
    stored, kept = pi.stored_interim_and_kept(spark, data_dir, settings)
    return quality.enforce(quality.interim_report(stored, kept))


def hr_histogram_sql(bins: int = 30, settings: config.Settings = config.DEFAULTS) -> str:
    return interim_with_sql(f"""
, v AS (SELECT heart_rate_bpm AS v FROM interim WHERE heart_rate_bpm IS NOT NULL),
r AS (SELECT MIN(v) AS lo, MAX(v) AS hi FROM v),
b AS (SELECT CASE WHEN hi = lo THEN 1 ELSE LEAST(CAST(FLOOR((v - lo) / ((hi - lo) / {bins})) AS INT) + 1, {bins}) END AS bin
      FROM v, r),
bins AS (SELECT CAST(range AS INT) AS bin FROM range(1, {bins + 1}))
SELECT bins.bin, lo + (bins.bin - 1) * ((hi - lo) / {bins}) AS lower, lo + bins.bin * ((hi - lo) / {bins}) AS upper,
       COUNT(b.bin)::BIGINT AS count
FROM bins CROSS JOIN r LEFT JOIN b ON b.bin = bins.bin
GROUP BY bins.bin, lo, hi
""", settings)


HR_HISTOGRAM_SQL = hr_histogram_sql()


def hr_histogram(spark: SparkSession, data_dir: str, bins: int = 30,
                 settings: config.Settings = config.DEFAULTS) -> DataFrame:
    """Equal-width histogram of filled heart rate in the interim table."""
    return explore.histogram(_stored(spark, data_dir, settings), "heart_rate_bpm", bins)


STATS_SIGNALS = ("heart_rate_bpm",) + config.MAGNITUDE_COLUMNS


def stats_by_activity_sql(settings: config.Settings = config.DEFAULTS) -> str:
    parts = [
        f"""SELECT activity_id, ANY_VALUE(activity_label) AS activity_label, '{s}' AS signal,
       COUNT({s})::BIGINT AS count, AVG({s}) AS mean, STDDEV_SAMP({s}) AS std, MIN({s}) AS min,
       QUANTILE_CONT({s}, 0.25) AS p25, QUANTILE_CONT({s}, 0.5) AS p50, QUANTILE_CONT({s}, 0.75) AS p75,
       MAX({s}) AS max
FROM interim GROUP BY activity_id"""
        for s in STATS_SIGNALS
    ]
    return interim_with_sql("\nUNION ALL\n".join(parts), settings)


STATS_BY_ACTIVITY_SQL = stats_by_activity_sql()


def stats_by_activity(spark: SparkSession, data_dir: str, settings: config.Settings = config.DEFAULTS) -> DataFrame:
    """Per activity and signal: count, mean, std, min, quartiles, max."""
    return explore.stats_by_activity(_stored(spark, data_dir, settings))


def subject_trace_sql(preferred: int = 104, settings: config.Settings = config.STUDY) -> str:
    return interim_with_sql(f"""
SELECT subject_id, session, timestamp_s, heart_rate_bpm, hand_acc_16g_mag, activity_id FROM interim
WHERE subject_id = COALESCE((SELECT MAX(subject_id) FROM interim WHERE subject_id = {preferred}),
                            (SELECT MIN(subject_id) FROM interim))
""", settings)


SUBJECT_TRACE_SQL = subject_trace_sql()


def subject_trace(spark: SparkSession, data_dir: str, preferred: int = 104,
                  settings: config.Settings = config.STUDY) -> DataFrame:
    """Heart rate and hand acceleration over time for one subject: the
    preferred one if present, else the lowest subject id."""
    stored = _stored(spark, data_dir, settings)
    pick = stored.agg(
        F.max(F.when(F.col("subject_id") == preferred, F.col("subject_id"))).alias("p"),
        F.min("subject_id").alias("m"),
    ).first()
    if pick["m"] is None:
        raise ValueError("the interim table is empty: no subject to trace")
    chosen = pick["p"] if pick["p"] is not None else pick["m"]
    return stored.where(F.col("subject_id") == F.lit(chosen)).select(
        "subject_id", "session", "timestamp_s", "heart_rate_bpm", "hand_acc_16g_mag", "activity_id")


def activity_traces_sql(length_s: int = 60, settings: config.Settings = config.DEFAULTS) -> str:
    return interim_with_sql(f"""
, r AS (SELECT *, timestamp_s - ROW_NUMBER() OVER (PARTITION BY subject_id, session, activity_id ORDER BY timestamp_s) AS grp
        FROM interim WHERE activity_id IS NOT NULL),
runs AS (SELECT activity_id, subject_id, session, grp, MIN(timestamp_s) AS start, COUNT(*) AS len
         FROM r GROUP BY activity_id, subject_id, session, grp),
best AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY activity_id ORDER BY len DESC, subject_id, session, start) AS rn
                        FROM runs) WHERE rn = 1)
SELECT r.activity_id, r.subject_id, r.session, r.timestamp_s, r.timestamp_s - b.start AS offset_s,
       r.heart_rate_bpm, r.hand_acc_16g_mag
FROM r JOIN best b USING (activity_id, subject_id, session, grp)
WHERE r.timestamp_s < b.start + {length_s}
""", settings)


ACTIVITY_TRACES_SQL = activity_traces_sql()


def activity_traces(spark: SparkSession, data_dir: str, length_s: int = 60,
                    settings: config.Settings = config.DEFAULTS) -> DataFrame:
    """Per activity, the first ``length_s`` seconds of its longest run."""
    runs = explore.longest_runs(_stored(spark, data_dir, settings), length_s)
    return runs.select("activity_id", "subject_id", "session", "timestamp_s", "offset_s",
                       "heart_rate_bpm", "hand_acc_16g_mag")


HR_QUANTILES = {"q05": 0.05, "q25": 0.25, "q50": 0.5, "q75": 0.75, "q95": 0.95}


def approx_hr_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch heart-rate quantiles per subject over distinct protocol lines
    (rank error at most n / 10,000)."""
    lines = audit.distinct_lines(tables.protocol_samples(spark, data_dir), ["subject_id", "heart_rate_bpm"])
    return explore.approx_quantiles(lines, ["subject_id"], "heart_rate_bpm", HR_QUANTILES)


def approx_active_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct subject-seconds per activity over all lines."""
    lines = tables.sensor_samples(spark, data_dir).select("subject_id", "session", "timestamp_s", "activity_id")
    return explore.approx_distinct_seconds(lines)
