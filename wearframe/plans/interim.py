"""Jobs that resample sample lines and build the one-second interim table.

``build_interim`` stores the table (Parquet, rows ordered by subject, session
and second). The other jobs here derive from the same definition; they build
it inside their own plan so each job stands alone. The ``*_SQL`` constants
state each result in plain SQL over the input tables.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearframe import config
from wearframe.operators import audit, features, interim, resample
from wearframe.plans.common import stored_table
from wearframe.sources import tables

MAG_SQL = {
    m: f"SQRT({a}*{a} + {b}*{b} + {c}*{c})" for m, (a, b, c) in config.MAGNITUDES.items()
}


def interim_frame(spark: SparkSession, data_dir: str, settings: config.Settings = config.DEFAULTS) -> DataFrame:
    """The interim table as a plan (not stored)."""
    return _interim_and_kept(spark, data_dir, settings)[0]


def _interim_and_kept(spark: SparkSession, data_dir: str, settings: config.Settings) -> tuple[DataFrame, DataFrame]:
    return interim.interim_and_kept(
        tables.protocol_samples(spark, data_dir, settings.samples), tables.activity_labels(spark, data_dir), settings
    )


def interim_with_axes(spark: SparkSession, data_dir: str, axes, settings: config.Settings = config.DEFAULTS) -> DataFrame:
    """The interim table plus per-second means of raw ``axes`` columns (over
    distinct lines), joined on the subject-second key."""
    lines = resample.with_second(tables.protocol_samples(spark, data_dir, settings.samples))
    means = resample.distinct_lines_by_second(lines, list(axes)).groupBy("subject_id", "session", "second").agg(
        *[F.avg(a).alias(a) for a in axes]).withColumnRenamed("second", "timestamp_s")
    return interim_frame(spark, data_dir, settings).join(means, ["subject_id", "session", "timestamp_s"], "left")


def interim_sql(min_subjects: int = config.DEFAULTS.min_subjects, min_rows: int = config.DEFAULTS.min_rows,
                samples: str = config.DEFAULTS.samples) -> str:
    mags = ",\n       ".join(f"AVG({e}) AS {m}" for m, e in MAG_SQL.items())
    mag_cols = ", ".join(config.MAGNITUDE_COLUMNS)
    return f"""
WITH lines AS (SELECT DISTINCT * FROM {samples} WHERE session = 'protocol'),
kept AS (SELECT activity_id FROM lines WHERE activity_id IS NOT NULL AND activity_id <> 0
         GROUP BY activity_id
         HAVING COUNT(DISTINCT subject_id) >= {min_subjects} AND COUNT(*) >= {min_rows}),
sec AS (
  SELECT subject_id, session, CAST(FLOOR(timestamp_s) AS BIGINT) AS timestamp_s,
         (MAX(struct_pack(t := timestamp_s, a := activity_id)) FILTER (WHERE activity_id IS NOT NULL)).a AS activity_id,
         AVG(heart_rate_bpm) AS heart_rate_bpm,
       {mags}
  FROM lines GROUP BY subject_id, session, CAST(FLOOR(timestamp_s) AS BIGINT)),
kept_sec AS (SELECT * FROM sec WHERE activity_id IN (SELECT activity_id FROM kept)),
filled AS (
  SELECT subject_id, session, timestamp_s, activity_id,
         LAST_VALUE(heart_rate_bpm IGNORE NULLS) OVER (
           PARTITION BY subject_id, session ORDER BY timestamp_s
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS heart_rate_bpm,
         {mag_cols}
  FROM kept_sec)
SELECT f.subject_id, f.session, f.timestamp_s, f.activity_id, l.activity_label, f.heart_rate_bpm,
       {", ".join("f." + m for m in config.MAGNITUDE_COLUMNS)}
FROM filled f LEFT JOIN activity_labels l USING (activity_id)
"""


BUILD_INTERIM_SQL = interim_sql()


def build_interim(spark: SparkSession, data_dir: str, settings: config.Settings = config.DEFAULTS) -> DataFrame:
    """Raw protocol lines to the clean one-second table, stored as Parquet
    (replacing any earlier one) with rows in subject, session, second order."""
    return stored_interim_and_kept(spark, data_dir, settings)[0]


def stored_interim_and_kept(spark: SparkSession, data_dir: str,
                            settings: config.Settings = config.DEFAULTS) -> tuple[DataFrame, DataFrame]:
    """The stored interim table and the ids of the activities kept for it. The
    ids come from the partial sums that the table was built from, not from the
    lines again."""
    df, kept = _interim_and_kept(spark, data_dir, settings)
    name = variant("interim", settings)
    return stored_table(spark, data_dir, name, df, sort_by=["subject_id", "session", "timestamp_s"]), kept


def variant(name: str, settings: config.Settings = config.DEFAULTS) -> str:
    """Stored-table name; tables built with other settings are kept apart."""
    if settings == config.DEFAULTS:
        return name
    return f"{name}-{hashlib.sha1(repr(settings).encode()).hexdigest()[:10]}"


def _all_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.sensor_samples(spark, data_dir)


RESAMPLE_SECONDS_SQL = f"""
WITH lines AS (SELECT DISTINCT * FROM sensor_samples)
SELECT subject_id, session, CAST(FLOOR(timestamp_s) AS BIGINT) AS timestamp_s,
       COUNT(*)::BIGINT AS sample_count,
       (MAX(struct_pack(t := timestamp_s, a := activity_id)) FILTER (WHERE activity_id IS NOT NULL)).a AS activity_id,
       AVG(heart_rate_bpm) AS heart_rate_bpm,
       {", ".join(f"AVG({e}) AS {m}" for m, e in MAG_SQL.items())}
FROM lines GROUP BY subject_id, session, CAST(FLOOR(timestamp_s) AS BIGINT)
"""


def resample_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every session's lines to one row per subject-second, unfiltered."""
    return resample.resample_seconds(_all_lines(spark, data_dir)).select(
        "subject_id", "session", "timestamp_s", "sample_count", "activity_id", "heart_rate_bpm",
        *config.MAGNITUDE_COLUMNS,
    )


RESAMPLE_MAJORITY_LABEL_SQL = """
WITH lines AS (SELECT DISTINCT * FROM sensor_samples),
per AS (SELECT subject_id, session, CAST(FLOOR(timestamp_s) AS BIGINT) AS t, activity_id, COUNT(*) AS n
        FROM lines GROUP BY ALL),
tot AS (SELECT subject_id, session, t, SUM(n) AS lines FROM per GROUP BY ALL),
best AS (SELECT subject_id, session, t, activity_id, n,
                ROW_NUMBER() OVER (PARTITION BY subject_id, session, t ORDER BY n DESC, activity_id) AS r
         FROM per WHERE activity_id IS NOT NULL)
SELECT tot.subject_id, tot.session, tot.t AS timestamp_s, best.activity_id,
       best.n::DOUBLE / tot.lines AS label_share
FROM tot LEFT JOIN best ON tot.subject_id = best.subject_id AND tot.session = best.session
                        AND tot.t = best.t AND best.r = 1
"""


def resample_majority_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each subject-second labelled with its most frequent activity."""
    return resample.resample_majority_label(_all_lines(spark, data_dir))


RESAMPLE_WITH_TEMPERATURES_SQL = f"""
WITH lines AS (SELECT DISTINCT * FROM sensor_samples)
SELECT subject_id, session, CAST(FLOOR(timestamp_s) AS BIGINT) AS timestamp_s,
       {", ".join(f"AVG({t}) AS {t}" for t in config.TEMPERATURES)}
FROM lines GROUP BY subject_id, session, CAST(FLOOR(timestamp_s) AS BIGINT)
"""


def resample_with_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-second mean skin temperature of each unit."""
    return resample.resample_temperatures(_all_lines(spark, data_dir))


VECTOR_MAGNITUDES_SQL = f"""
SELECT DISTINCT source_file, line_no, subject_id, session, timestamp_s,
       {", ".join(f"{e} AS {m}" for m, e in MAG_SQL.items())}
FROM sensor_samples
"""


def vector_magnitudes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accelerometer and gyroscope vector lengths for every distinct line."""
    cols = ["subject_id", "session", "timestamp_s", *config.ACC_AXES, *config.GYRO_AXES]
    lines = audit.distinct_lines(_all_lines(spark, data_dir), cols)
    return resample.vector_magnitudes(lines).select(
        "source_file", "line_no", "subject_id", "session", "timestamp_s", *config.MAGNITUDE_COLUMNS
    )


# Jobs over the interim table ------------------------------------------------

SURVIVING_SUBJECTS_SQL = f"""
WITH interim AS ({BUILD_INTERIM_SQL})
SELECT subject_id, COUNT(*)::BIGINT AS seconds FROM interim GROUP BY subject_id
"""


def surviving_subjects(spark: SparkSession, data_dir: str, settings: config.Settings = config.DEFAULTS) -> DataFrame:
    """Subjects left after filtering, with their number of interim seconds."""
    return interim_frame(spark, data_dir, settings).groupBy("subject_id").agg(F.count(F.lit(1)).alias("seconds"))


INTERIM_PREVIEW_SQL = f"""
WITH interim AS ({BUILD_INTERIM_SQL})
SELECT * FROM interim ORDER BY subject_id, session, timestamp_s LIMIT 5
"""


def interim_preview(spark: SparkSession, data_dir: str, n: int = 5, settings: config.Settings = config.DEFAULTS) -> DataFrame:
    """First ``n`` interim rows in key order (a distributed top-k)."""
    return interim_frame(spark, data_dir, settings).orderBy("subject_id", "session", "timestamp_s").limit(n)


def _w(lo: int, hi: int) -> str:
    def side(v: int) -> str:
        if v < 0:
            return f"{-v} PRECEDING"
        if v == 0:
            return "CURRENT ROW"
        return f"{v} FOLLOWING"
    return f"(PARTITION BY subject_id, session ORDER BY timestamp_s RANGE BETWEEN {side(lo)} AND {side(hi)})"


def _sql_value_at(s: str, k: int) -> str:
    return f"MAX({s}) OVER {_w(k, k)}"


def _sql_full(fn: str, s: str, lo: int, hi: int) -> str:
    n = hi - lo + 1
    return f"CASE WHEN COUNT({s}) OVER {_w(lo, hi)} = {n} THEN {fn}({s}) OVER {_w(lo, hi)} END"


def _interim_sql_with(select: str) -> str:
    return f"""
WITH interim AS ({BUILD_INTERIM_SQL})
SELECT subject_id, session, timestamp_s, {select}
FROM interim
"""


LAG_FEATURES_SQL = _interim_sql_with(", ".join(
    f"{_sql_value_at(s, -k)} AS {s}_lag_{k}" for s in config.SIGNALS for k in (1, 5)))

ROLLING_MEANS_SQL = _interim_sql_with(", ".join(
    f"{_sql_full('AVG', s, 1 - n, 0)} AS {s}_rollmean_{n}" for s in config.SIGNALS for n in (5, 10)))

ROLLING_STDS_SQL = _interim_sql_with(", ".join(
    f"{_sql_full('STDDEV_SAMP', s, 1 - n, 0)} AS {s}_rollstd_{n}" for s in config.SIGNALS for n in (5, 10)))

DELTA_FROM_ROLLING_MEAN_SQL = _interim_sql_with(", ".join(
    f"{s} - ({_sql_full('AVG', s, -4, 0)}) AS {s}_delta_from_rollmean_5" for s in config.SIGNALS))

HR_TARGET_30S_SQL = _interim_sql_with(f"{_sql_value_at('heart_rate_bpm', 30)} AS hr_target_30s")

FUTURE_MEAN_HR_TARGET_SQL = _interim_sql_with(
    f"{_sql_full('AVG', 'heart_rate_bpm', 1, 30)} AS hr_future_mean_30s")

LAG_FEATURES_BY_ROWS_SQL = _interim_sql_with(", ".join(
    f"LAG({s}, {k}) OVER (PARTITION BY subject_id, session ORDER BY timestamp_s) AS {s}_lag_{k}"
    for s in config.SIGNALS for k in (1, 5)))

BACKFILL_SHORT_GAPS_SQL = """
WITH interim AS ({interim}),
nxt AS (SELECT subject_id, session, timestamp_s, heart_rate_bpm,
               FIRST_VALUE(heart_rate_bpm IGNORE NULLS) OVER (
                 PARTITION BY subject_id, session ORDER BY timestamp_s
                 RANGE BETWEEN CURRENT ROW AND {gap} FOLLOWING) AS next_hr
        FROM interim)
SELECT subject_id, session, timestamp_s, COALESCE(heart_rate_bpm, next_hr) AS heart_rate_bpm,
       (heart_rate_bpm IS NULL AND next_hr IS NOT NULL) AS filled
FROM nxt
""".format(interim=BUILD_INTERIM_SQL, gap=2)


def _key_select(df: DataFrame, cols) -> DataFrame:
    return df.select(*features.KEY_COLUMNS, *cols)


def lag_features(spark: SparkSession, data_dir: str, settings: config.Settings = config.DEFAULTS) -> DataFrame:
    """Each signal one and five seconds earlier in the same recording."""
    lags = settings.lags_s
    out = features.lag_features(interim_frame(spark, data_dir, settings), lags=lags, block_s=settings.block_s)
    return _key_select(out, [f"{s}_lag_{k}" for s in config.SIGNALS for k in lags])


def lag_features_by_rows(spark: SparkSession, data_dir: str, settings: config.Settings = config.DEFAULTS) -> DataFrame:
    """Each signal one and five rows earlier in the same recording."""
    lags = settings.lags_s
    out = features.lag_features_by_rows(interim_frame(spark, data_dir, settings), lags=lags, block_s=settings.block_s)
    return _key_select(out, [f"{s}_lag_{k}" for s in config.SIGNALS for k in lags])


def rolling_means(spark: SparkSession, data_dir: str, settings: config.Settings = config.DEFAULTS) -> DataFrame:
    """Trailing 5- and 10-second means, defined only over complete windows."""
    windows = settings.windows_s
    out = features.rolling_means(interim_frame(spark, data_dir, settings), windows=windows, block_s=settings.block_s)
    return _key_select(out, [f"{s}_rollmean_{n}" for s in config.SIGNALS for n in windows])


def rolling_stds(spark: SparkSession, data_dir: str, settings: config.Settings = config.DEFAULTS) -> DataFrame:
    """Trailing 5- and 10-second sample standard deviations, complete windows only."""
    windows = settings.windows_s
    out = features.rolling_stds(interim_frame(spark, data_dir, settings), windows=windows, block_s=settings.block_s)
    return _key_select(out, [f"{s}_rollstd_{n}" for s in config.SIGNALS for n in windows])


def delta_from_rolling_mean(spark: SparkSession, data_dir: str, settings: config.Settings = config.DEFAULTS) -> DataFrame:
    """Current value minus its trailing 5-second mean."""
    window = settings.delta_window_s
    out = features.delta_from_rolling_mean(interim_frame(spark, data_dir, settings), window=window, block_s=settings.block_s)
    return _key_select(out, [f"{s}_delta_from_rollmean_{window}" for s in config.SIGNALS])


def hr_target_30s(spark: SparkSession, data_dir: str, settings: config.Settings = config.DEFAULTS) -> DataFrame:
    """Heart rate of the same recording thirty seconds later."""
    out = features.future_target(interim_frame(spark, data_dir, settings), horizon_s=settings.horizon_s, block_s=settings.block_s)
    return _key_select(out, ["hr_target_30s"])


def future_mean_hr_target(spark: SparkSession, data_dir: str, settings: config.Settings = config.DEFAULTS) -> DataFrame:
    """Mean heart rate over the next thirty seconds, complete windows only."""
    out = features.future_mean_target(interim_frame(spark, data_dir, settings), horizon_s=settings.horizon_s,
                                      block_s=settings.block_s)
    return _key_select(out, ["hr_future_mean_30s"])


def backfill_short_gaps(spark: SparkSession, data_dir: str, max_gap_s: int = 2, settings: config.Settings = config.DEFAULTS) -> DataFrame:
    """Heart rate still missing after the forward fill, taken from the next
    reading when it comes within ``max_gap_s`` seconds."""
    out = features.backfill_short_gaps(interim_frame(spark, data_dir, settings), max_gap_s=max_gap_s, block_s=settings.block_s)
    return out.select(*features.KEY_COLUMNS, "heart_rate_bpm", "filled")
