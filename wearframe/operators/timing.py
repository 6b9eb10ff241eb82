"""Per-file timing checks on sample lines: steps between lines, repeated and
late timestamps, and the recording's span.

Files can be very long (one subject may hold a tenth of all lines), so every
ordered step runs through the blocked series helpers rather than one window
per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearframe.operators import series

FILE = ["source_file"]
# Block sizes for ordered scans: lines per block and seconds per block.
LINE_BLOCK = 100_000
TIME_BLOCK_S = 3600


def distinct_file_lines(samples: DataFrame, columns) -> DataFrame:
    """One row per (source_file, line_no); copies of a line count once."""
    return samples.select("source_file", "line_no", *columns).dropDuplicates(["source_file", "line_no"])


def time_order(lines: DataFrame) -> DataFrame:
    """Per file: lines, lines whose time is below / equal to the previous
    line's (by line number), and whether no step goes backwards."""
    stepped = series.previous_value(lines, FILE, "line_no", "timestamp_s", "_prev", width=LINE_BLOCK)
    return stepped.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("timestamp_s") < F.col("_prev")).alias("backward_steps"),
        F.count_if(F.col("timestamp_s") == F.col("_prev")).alias("equal_steps"),
    ).withColumn("passed", F.col("backward_steps") == 0)


def recording_profile(lines: DataFrame) -> DataFrame:
    """Per file: span, smallest and largest step between distinct
    timestamps, repeated timestamps, late lines (time below the running
    maximum of all earlier lines) and label values."""
    base = lines.groupBy("source_file").agg(
        F.any_value("subject_id").alias("subject_id"),
        F.any_value("session").alias("session"),
        F.count(F.lit(1)).alias("row_count"),
        F.min("timestamp_s").alias("first_s"),
        F.max("timestamp_s").alias("last_s"),
        F.count_distinct("activity_id").alias("activity_ids"),
        F.count_if(F.col("activity_id").isNull()).alias("null_activity_rows"),
    )
    stamps = lines.select("source_file", "timestamp_s").distinct()
    steps = series.previous_value(stamps, FILE, "timestamp_s", "timestamp_s", "_prev", width=TIME_BLOCK_S)
    step_stats = steps.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("_distinct"),
        F.min(F.col("timestamp_s") - F.col("_prev")).alias("min_step_s"),
        F.max(F.col("timestamp_s") - F.col("_prev")).alias("max_step_s"),
    )
    running = series.prefix_scan(lines.select("source_file", "line_no", "timestamp_s"), FILE, "line_no",
                                 "timestamp_s", "_max_before", how="max", inclusive=False, width=LINE_BLOCK)
    late = running.groupBy("source_file").agg(F.count_if(F.col("timestamp_s") < F.col("_max_before")).alias("late_lines"))
    joined = base.join(step_stats, "source_file").join(late, "source_file")
    return joined.select(
        "source_file", "subject_id", "session", "row_count", "first_s", "last_s", "min_step_s", "max_step_s",
        (F.col("row_count") - F.col("_distinct")).alias("duplicate_timestamps"),
        "late_lines", "activity_ids", "null_activity_rows",
    )
