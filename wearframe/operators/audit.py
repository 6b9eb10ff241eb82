"""Raw-data audit: counts, missingness, label quality, HR summary, activity support.

Every operator takes *distinct* sample lines (see ``distinct_lines``); the
audit tables count lines, not rows of a possibly duplicated input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearframe import config
from wearframe.functions.columns import is_invalid_label, ratio


def distinct_lines(samples: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per (source_file, line_no). Repeated lines are exact copies, so
    which copy is kept does not matter. ``columns`` prunes before the shuffle."""
    if columns is not None:
        keep = list(dict.fromkeys([*config.LINE_KEYS, *columns]))
        samples = samples.select(*keep)
    return samples.dropDuplicates(list(config.LINE_KEYS))


def attach_labels(df: DataFrame, labels: DataFrame, on: str = "activity_id") -> DataFrame:
    """Left join to the activity dimension; an unknown id keeps its row with a
    NULL label. The dimension is broadcast when its size check allows."""
    dim = labels.select(F.col("activity_id").alias(on), "activity_label")
    return df.join(dim, on, "left")


def rows_per_subject(lines: DataFrame) -> DataFrame:
    return lines.groupBy("subject_id").agg(F.count(F.lit(1)).alias("row_count"))


def missingness_by_subject(lines: DataFrame, column: str = "heart_rate_bpm") -> DataFrame:
    return (
        lines.groupBy("subject_id")
        .agg(
            F.count_if(F.col(column).isNull()).alias("hr_missing_rows"),
            F.count(F.lit(1)).alias("total_rows"),
        )
        .withColumn("hr_missing_fraction", ratio("hr_missing_rows", "total_rows"))
    )


def invalid_labels_by_subject(lines: DataFrame) -> DataFrame:
    return (
        lines.groupBy("subject_id")
        .agg(
            F.count_if(is_invalid_label("activity_id")).alias("invalid_or_unlabeled_rows"),
            F.count(F.lit(1)).alias("total_rows"),
        )
        .withColumn("invalid_or_unlabeled_fraction", ratio("invalid_or_unlabeled_rows", "total_rows"))
    )


def column_missingness(lines: DataFrame, columns: Sequence[str] = config.AUDIT_COLUMNS) -> DataFrame:
    """Missing count and share per column: one pass, then an unpivot."""
    wide = lines.agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in columns],
    )
    long = wide.unpivot(["total_rows"], list(columns), "column_name", "missing_rows")
    return long.select(
        "column_name", "missing_rows", "total_rows",
        ratio("missing_rows", "total_rows").alias("missing_fraction"),
    )


SUMMARY_METRICS = ("count", "mean", "std", "min", "25%", "50%", "75%", "max")


def summary_stats(lines: DataFrame, column: str = "heart_rate_bpm") -> DataFrame:
    """Eight (metric, value) rows over the observed values of ``column``:
    sample std, and quartiles interpolated between order statistics.

    The exact ``percentile`` aggregate keeps a count per distinct value, which
    is small for a whole-number signal such as heart rate."""
    c = F.col(column)
    stats = lines.where(c.isNotNull()).agg(
        F.count(c).cast("double").alias("count"),
        F.avg(c).alias("mean"),
        F.stddev_samp(c).alias("std"),
        F.min(c).cast("double").alias("min"),
        F.percentile(c, [0.25, 0.5, 0.75]).alias("_q"),
        F.max(c).cast("double").alias("max"),
    )
    stats = stats.select(
        "count", "mean", "std", "min",
        F.col("_q")[0].alias("25%"), F.col("_q")[1].alias("50%"), F.col("_q")[2].alias("75%"),
        "max",
    )
    long = stats.unpivot([], list(SUMMARY_METRICS), "metric", "value")
    order = F.array_position(F.array(*[F.lit(m) for m in SUMMARY_METRICS]), F.col("metric"))
    return long.withColumn("_order", order.cast("int"))


def activity_counts_by_subject(lines: DataFrame, labels: DataFrame) -> DataFrame:
    counts = (
        lines.where(F.col("activity_id").isNotNull())
        .groupBy("subject_id", "activity_id")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    return attach_labels(counts, labels).select("subject_id", "activity_id", "row_count", "activity_label")


def activity_counts_overall(counts_by_subject: DataFrame, labels: DataFrame) -> DataFrame:
    """Re-aggregates the per-subject counts (small) instead of the raw lines."""
    overall = counts_by_subject.groupBy("activity_id").agg(F.sum("row_count").cast("long").alias("row_count"))
    return attach_labels(overall, labels).select("activity_id", "row_count", "activity_label")


def activity_support(lines: DataFrame, labels: DataFrame) -> DataFrame:
    """Per real activity (not NULL, not 0): lines and distinct subjects."""
    counts = (
        lines.where(F.col("activity_id").isNotNull() & (F.col("activity_id") != 0))
        .groupBy("subject_id", "activity_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return support_from_counts(counts, labels)


def support_from_counts(counts: DataFrame, labels: DataFrame) -> DataFrame:
    """Activity support from (subject_id, activity_id, n) partial counts."""
    support = (
        counts.where(F.col("activity_id").isNotNull() & (F.col("activity_id") != 0))
        .groupBy("activity_id")
        .agg(
            F.sum("n").cast("long").alias("total_rows"),
            F.count_distinct("subject_id").alias("subjects_with_activity"),
        )
    )
    return attach_labels(support, labels).select(
        "activity_id", "total_rows", "subjects_with_activity", "activity_label"
    )


def select_activities(
    support: DataFrame,
    min_subjects: int = config.DEFAULTS.min_subjects,
    min_rows: int = config.DEFAULTS.min_rows,
) -> DataFrame:
    """Activities meeting both thresholds (each inclusive)."""
    return support.where(
        (F.col("subjects_with_activity") >= min_subjects) & (F.col("total_rows") >= min_rows)
    )


def top_activities(overall: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` largest classes; the limit runs as a distributed top-k and the
    rank is assigned to those ``k`` rows only."""
    top = overall.orderBy(F.desc("row_count"), F.asc("activity_id")).limit(k)
    w = Window.orderBy(F.desc("row_count"), F.asc("activity_id"))
    return top.select(
        F.row_number().over(w).alias("rank"), "activity_id", "row_count", "activity_label"
    )


def summary_from_counts(counts: DataFrame, value: str, n: str) -> DataFrame:
    """``summary_stats`` from a small table of distinct values and their
    counts. Mean and sample std come from weighted sums; each quartile at
    position q(N-1) interpolates between the values at the two neighbouring
    ranks, found from cumulative counts."""
    v, c = F.col(value).cast("double"), F.col(n)
    cum = F.sum(c).over(Window.orderBy(value).rowsBetween(Window.unboundedPreceding, 0))
    total = F.sum(c).over(Window.partitionBy())
    ranked = counts.select(v.alias("v"), c.alias("n"), cum.alias("cum"), total.alias("total"))
    aggs = [
        F.sum("n").cast("double").alias("count"),
        (F.sum(F.col("v") * F.col("n")) / F.sum("n")).alias("mean"),
        F.sum(F.col("v") * F.col("v") * F.col("n")).alias("_s2"),
        F.sum(F.col("v") * F.col("n")).alias("_s1"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    ]
    for name, q in (("25%", 0.25), ("50%", 0.5), ("75%", 0.75)):
        pos = F.lit(q) * (F.col("total") - 1)
        aggs += [
            F.min(F.when(F.col("cum") > F.floor(pos), F.col("v"))).alias(f"_lo{name}"),
            F.min(F.when(F.col("cum") > F.ceil(pos), F.col("v"))).alias(f"_hi{name}"),
            F.first(pos - F.floor(pos)).alias(f"_fr{name}"),
        ]
    stats = ranked.agg(*aggs)
    std = F.when(F.col("count") >= 2, F.sqrt(F.greatest(F.lit(0.0),
            (F.col("_s2") - F.col("_s1") * F.col("_s1") / F.col("count")) / (F.col("count") - 1))))
    quartiles = {
        name: F.col(f"_lo{name}") + F.col(f"_fr{name}") * (F.col(f"_hi{name}") - F.col(f"_lo{name}"))
        for name in ("25%", "50%", "75%")
    }
    wide = stats.select(
        F.coalesce(F.col("count"), F.lit(0.0)).alias("count"), "mean", std.alias("std"), "min",
        *[e.alias(k) for k, e in quartiles.items()], "max",
    )
    long = wide.unpivot([], list(SUMMARY_METRICS), "metric", "value")
    order = F.array_position(F.array(*[F.lit(m) for m in SUMMARY_METRICS]), F.col("metric"))
    return long.withColumn("_order", order.cast("int"))
