"""Exploration tables over the one-second table and the raw lines: value
histograms, per-activity distributions, example traces, and approximate
quantiles and distinct counts for cheap checks at scale."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearframe import config
from wearframe.functions.columns import second_of
from wearframe.operators import series
from wearframe.operators.order_stats import interpolated_quantiles


def histogram(values: DataFrame, column: str, bins: int = 30) -> DataFrame:
    """Equal-width bins between the least and greatest non-null value; the
    greatest value falls in the last bin, and a single distinct value puts
    everything in bin 1. Every bin is listed, empty ones with count 0.

    The range is a scalar subquery, so no value passes through the driver."""
    v = values.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
    lo = v.agg(F.min("v")).scalar()
    hi = v.agg(F.max("v")).scalar()
    width = (hi - lo) / F.lit(bins)
    raw_bin = F.floor((F.col("v") - lo) / width).cast("int") + 1
    which = F.when(hi == lo, F.lit(1)).otherwise(F.least(raw_bin, F.lit(bins)))
    counts = v.groupBy(which.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    frame = values.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return frame.join(counts, "bin", "left").select(
        "bin",
        (lo + (F.col("bin") - 1) * width).alias("lower"),
        (lo + F.col("bin") * width).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
    )


QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def stats_by_group(df: DataFrame, keys: Sequence[str], signals: Sequence[str],
                   carry: Sequence[str] = ()) -> DataFrame:
    """Per group and signal: count, mean, sample std, min, exact
    interpolated quartiles and max of the non-null values. ``carry`` columns
    are taken from any row of the group."""
    keys = list(keys)
    long = df.select(*keys, *carry, *[F.col(s).cast("double").alias(s) for s in signals]).unpivot(
        [*keys, *carry], list(signals), "signal", "value")
    base = long.groupBy(*keys, "signal").agg(
        *[F.any_value(c).alias(c) for c in carry],
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quart = interpolated_quantiles(long, [*keys, "signal"], "value", QUARTILES).drop("n")
    joined = base.join(quart, [*keys, "signal"], "left")
    return joined.select(*keys, *carry, "signal", "count", "mean", "std", "min", *QUARTILES, "max")


def stats_by_activity(interim: DataFrame) -> DataFrame:
    signals = ("heart_rate_bpm",) + config.MAGNITUDE_COLUMNS
    return stats_by_group(interim, ["activity_id"], signals, carry=["activity_label"])


def run_starts(df: DataFrame, keys: Sequence[str] = config.SERIES_KEYS, label: str = "activity_id",
               block_s: int = config.DEFAULTS.block_s) -> DataFrame:
    """Add ``run_start``: the first second of the row's run, a maximal stretch
    of one series with equal ``label`` and consecutive seconds.

    A row starts a run when the second before it is absent or has another
    label (an equi-join on the shifted second); each row then takes the last
    start at or before it within its series and label, scanned in time
    blocks so no series needs one task."""
    keys = list(keys)
    before = df.select(*keys, (F.col("timestamp_s") + 1).alias("timestamp_s"), F.col(label).alias("_prev_label"))
    marked = df.join(before, [*keys, "timestamp_s"], "left").withColumn(
        "_start", F.when(F.col("_prev_label").isNull() | (F.col("_prev_label") != F.col(label)), F.col("timestamp_s")))
    scanned = series.prefix_scan(marked, [*keys, label], "timestamp_s", "_start", "run_start", how="last", width=block_s)
    return scanned.drop("_prev_label", "_start")


def longest_runs(df: DataFrame, length_s: int = 60, keys: Sequence[str] = config.SERIES_KEYS,
                 label: str = "activity_id") -> DataFrame:
    """Per label, the first ``length_s`` seconds of its longest run; ties go
    to the lowest series keys, then the earliest start. Adds ``offset_s``."""
    keys = list(keys)
    runs = run_starts(df.where(F.col(label).isNotNull()), keys, label)
    lengths = runs.groupBy(label, *keys, "run_start").agg(F.count(F.lit(1)).alias("run_length"))
    best = lengths.groupBy(label).agg(
        F.min(F.struct((-F.col("run_length")).alias("neg_len"), *[F.col(k) for k in keys], F.col("run_start"))).alias("_b")
    ).select(label, *[F.col(f"_b.{k}").alias(k) for k in keys], F.col("_b.run_start").alias("run_start"))
    picked = runs.join(best, [label, *keys, "run_start"], "left_semi").where(
        F.col("timestamp_s") < F.col("run_start") + length_s)
    return picked.withColumn("offset_s", F.col("timestamp_s") - F.col("run_start"))


def approx_quantiles(values: DataFrame, keys: Sequence[str], column: str, probs: dict[str, float],
                     accuracy: int = 10_000) -> DataFrame:
    """Per group: exact count ``n`` and sketch quantiles whose rank error is
    at most n / accuracy. The sketch merges map-side, so a very large group
    costs one small state per task."""
    keys = list(keys)
    v = values.where(F.col(column).isNotNull())
    sk = v.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col(column).cast("double"), list(probs.values()), accuracy).alias("_q"),
    )
    return sk.select(*keys, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(probs)])


def approx_distinct_seconds(lines: DataFrame, label: str = "activity_id", rsd: float = 0.01) -> DataFrame:
    """Per label: HyperLogLog++ estimate of distinct (subject, session,
    second) triples among its lines."""
    second = F.struct("subject_id", "session", second_of("timestamp_s").alias("s"))
    return lines.where(F.col(label).isNotNull()).groupBy(label).agg(
        F.approx_count_distinct(second, rsd).cast("long").alias("seconds"))
