"""Per-line magnitudes and the resample of sample lines to one row per second."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearframe import config
from wearframe.functions.columns import last_non_null_by, magnitude, second_of

SECOND_KEYS = ("subject_id", "session", "timestamp_s")


def vector_magnitudes(lines: DataFrame) -> DataFrame:
    """Adds each unit's accelerometer and gyroscope vector length."""
    return lines.withColumns({m: magnitude(*axes) for m, axes in config.MAGNITUDES.items()})


def with_second(lines: DataFrame, width_s: int = 1) -> DataFrame:
    return lines.withColumn("second", second_of("timestamp_s", width_s))


def distinct_lines_by_second(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop repeated lines with one hash exchange on (subject, session,
    second). A line's copies share that key, and every later per-second
    aggregate is satisfied by the same partitioning, so the resample costs a
    single shuffle of the sample lines."""
    keep = list(dict.fromkeys(["subject_id", "session", "second", *config.LINE_KEYS, *columns]))
    keyed = lines.select(*keep).repartition("subject_id", "session", "second")
    return keyed.dropDuplicates(["subject_id", "session", "second", *config.LINE_KEYS])


RESAMPLE_INPUTS = ("timestamp_s", "activity_id", "heart_rate_bpm", *config.ACC_AXES, *config.GYRO_AXES)


def resample_seconds(lines: DataFrame, width_s: int = 1) -> DataFrame:
    """One row per (subject, session, second) with a sample: line count, mean
    HR, mean magnitudes (lines with a NULL axis skipped), and the activity of
    the latest line that has one (equal times: highest id). Magnitudes are
    computed per line before averaging."""
    distinct = distinct_lines_by_second(with_second(lines, width_s), RESAMPLE_INPUTS)
    return aggregate_seconds(distinct)


def aggregate_seconds(distinct: DataFrame) -> DataFrame:
    """The per-second aggregate of ``resample_seconds`` over distinct lines
    that carry a ``second`` column."""
    return (
        vector_magnitudes(distinct)
        .groupBy("subject_id", "session", "second")
        .agg(
            F.count(F.lit(1)).alias("sample_count"),
            last_non_null_by("activity_id", "timestamp_s").alias("activity_id"),
            F.avg("heart_rate_bpm").alias("heart_rate_bpm"),
            *[F.avg(m).alias(m) for m in config.MAGNITUDE_COLUMNS],
        )
        .withColumnRenamed("second", "timestamp_s")
    )


def second_activity_parts(distinct: DataFrame) -> DataFrame:
    """Mergeable partial sums of the per-second summary, one row per
    (subject, session, second, activity): line count, latest time, and sum
    and count of heart rate and of each magnitude. Grouping keys extend the
    (subject, session, second) partitioning of ``distinct``, so this adds no
    exchange; the result is about one row per second, far smaller than the
    lines, and also carries the per-activity line counts."""
    return (
        vector_magnitudes(distinct)
        .groupBy("subject_id", "session", "second", "activity_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.max("timestamp_s").alias("last_t"),
            F.sum("heart_rate_bpm").alias("heart_rate_bpm_sum"),
            F.count("heart_rate_bpm").alias("heart_rate_bpm_n"),
            *[F.sum(m).alias(f"{m}_sum") for m in config.MAGNITUDE_COLUMNS],
            *[F.count(m).alias(f"{m}_n") for m in config.MAGNITUDE_COLUMNS],
        )
    )


def seconds_from_parts(parts: DataFrame) -> DataFrame:
    """The per-second summary of ``aggregate_seconds`` from the partial sums
    of ``second_activity_parts``: means are merged sums over merged counts,
    and the label is the activity whose latest line is latest (equal times:
    highest id)."""
    latest = F.max(F.when(F.col("activity_id").isNotNull(),
                          F.struct(F.col("last_t").alias("o"), F.col("activity_id").alias("v"))))
    means = {c: F.try_divide(F.sum(f"{c}_sum"), F.sum(f"{c}_n").cast("double")).alias(c)
             for c in ("heart_rate_bpm", *config.MAGNITUDE_COLUMNS)}
    return (
        parts.groupBy("subject_id", "session", "second")
        .agg(F.sum("n").alias("sample_count"), latest.getField("v").alias("activity_id"), *means.values())
        .withColumnRenamed("second", "timestamp_s")
    )


def resample_majority_label(lines: DataFrame, width_s: int = 1) -> DataFrame:
    """Per second: the activity held by most lines (ties: lowest id, 0 counts),
    NULL when no line has one, and the share of the second's lines holding it."""
    distinct = distinct_lines_by_second(with_second(lines, width_s), ["activity_id"])
    per_label = distinct.groupBy("subject_id", "session", "second", "activity_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    # Largest count first, then lowest id: max over (n, -id) among non-null ids.
    best = F.max(
        F.when(F.col("activity_id").isNotNull(), F.struct(F.col("n"), (-F.col("activity_id")).alias("neg_id")))
    )
    per_second = per_label.groupBy("subject_id", "session", "second").agg(
        best.alias("_best"), F.sum("n").alias("_lines")
    )
    return per_second.select(
        "subject_id", "session", F.col("second").alias("timestamp_s"),
        (-F.col("_best.neg_id")).alias("activity_id"),
        F.try_divide(F.col("_best.n").cast("double"), F.col("_lines").cast("double")).alias("label_share"),
    )


def resample_temperatures(lines: DataFrame, width_s: int = 1) -> DataFrame:
    """Per-second mean of each unit's skin temperature (NULL if none)."""
    distinct = distinct_lines_by_second(with_second(lines, width_s), list(config.TEMPERATURES))
    return distinct.groupBy("subject_id", "session", "second").agg(
        *[F.avg(t).alias(t) for t in config.TEMPERATURES]
    ).withColumnRenamed("second", "timestamp_s")
