"""Raw protocol lines to the clean one-second table.

Order of work: per-line magnitudes, one-second buckets, per-second aggregate,
keep supported activities, forward-fill heart rate, attach labels, project.
Filtering happens before filling, so HR seen in a dropped second is never
carried forward; the fill crosses time gaps and activity changes but never
another subject or session. Magnitudes are not filled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearframe import config
from wearframe.operators import audit, resample, series
from wearframe.sources import sinks


def forward_fill(
    df: DataFrame,
    column: str,
    keys=config.SERIES_KEYS,
    order: str = "timestamp_s",
    block_s: int = config.DEFAULTS.block_s,
) -> DataFrame:
    """Replace a NULL with the last earlier non-null value of the same series;
    leading NULLs stay."""
    filled = series.prefix_scan(df, keys, order, column, "_filled", how="last", width=block_s)
    return filled.withColumn(column, F.col("_filled")).drop("_filled")


def build_interim(
    protocol_lines: DataFrame,
    labels: DataFrame,
    settings: config.Settings = config.DEFAULTS,
) -> DataFrame:
    """The twelve-column one-second table from raw protocol lines."""
    return interim_and_kept(protocol_lines, labels, settings)[0]


def interim_and_kept(
    protocol_lines: DataFrame,
    labels: DataFrame,
    settings: config.Settings = config.DEFAULTS,
) -> tuple[DataFrame, DataFrame]:
    """The twelve-column one-second table from raw protocol lines (copies of a
    line may be present; each line counts once), and the ids of the activities
    that were kept.

    The lines are read and shuffled once, into per-second partial sums that
    are checkpointed; everything after works on that small table."""
    distinct = resample.distinct_lines_by_second(
        resample.with_second(protocol_lines), resample.RESAMPLE_INPUTS
    )
    # Materialised once: the support counts, the per-second summary and both
    # branches of the forward fill read it instead of the lines.
    parts = sinks.checkpoint(resample.second_activity_parts(distinct))
    counts = parts.groupBy("subject_id", "activity_id").agg(F.sum("n").alias("n"))
    support = audit.support_from_counts(counts, labels)
    kept = audit.select_activities(support, settings.min_subjects, settings.min_rows).select("activity_id")
    per_second = resample.seconds_from_parts(parts)
    supported = per_second.join(kept, "activity_id", "left_semi")
    filled = forward_fill(supported, "heart_rate_bpm", block_s=settings.block_s)
    labelled = audit.attach_labels(filled, labels)
    return labelled.select(*config.INTERIM_COLUMNS), kept
