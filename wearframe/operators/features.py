"""Past-only features and future targets over the one-second table.

A series is one (subject_id, session). Offsets are in seconds of
``timestamp_s`` (``align="time"``): a second absent from the series counts as
missing, so a hole in the grid never lets a lag reach further back than its
name says. The row variant (``lag_features_by_rows``) counts rows instead.

Rolling windows are trailing, ``[t - n + 1, t]``, and defined only when all n
seconds are present with a value. The future mean covers ``[t + 1, t + 30]``.
All frames run over (series, time block) partitions with halo rows, so no
recording has to fit in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearframe import config
from wearframe.operators import series

KEY_COLUMNS = ("subject_id", "session", "timestamp_s")


def _frame(lo: int, hi: int) -> Window:
    return (
        Window.partitionBy(*config.SERIES_KEYS, series.BLOCK)
        .orderBy("timestamp_s")
        .rangeBetween(lo, hi)
    )


def value_at(column: str, offset: int) -> Column:
    """Value at exactly ``t + offset`` in the same series (one row per second)."""
    return F.max(column).over(_frame(offset, offset))


def full_mean(column: str, lo: int, hi: int) -> Column:
    n = hi - lo + 1
    w = _frame(lo, hi)
    return F.when(F.count(column).over(w) == n, F.avg(column).over(w))


def full_std(column: str, lo: int, hi: int) -> Column:
    n = hi - lo + 1
    w = _frame(lo, hi)
    return F.when(F.count(column).over(w) == n, F.stddev_samp(column).over(w))


def _framed(df: DataFrame, exprs: dict[str, Column], back: int, ahead: int, block_s: int) -> DataFrame:
    haloed = series.with_halo(df, "timestamp_s", block_s, back, ahead)
    out = haloed.withColumns(exprs).where(F.col(series.CORE))
    return out.drop(series.BLOCK, series.CORE)


def feature_columns(
    signals: Sequence[str] = config.SIGNALS,
    lags: Sequence[int] = config.DEFAULTS.lags_s,
    windows: Sequence[int] = config.DEFAULTS.windows_s,
    delta_window: int = config.DEFAULTS.delta_window_s,
) -> dict[str, Column]:
    """All past-only feature expressions, in model-table order per signal."""
    exprs: dict[str, Column] = {}
    for s in signals:
        for k in lags:
            exprs[f"{s}_lag_{k}"] = value_at(s, -k)
        for n in windows:
            exprs[f"{s}_rollmean_{n}"] = full_mean(s, 1 - n, 0)
            exprs[f"{s}_rollstd_{n}"] = full_std(s, 1 - n, 0)
        exprs[f"{s}_delta_from_rollmean_{delta_window}"] = F.col(s) - full_mean(s, 1 - delta_window, 0)
    return exprs


def lag_features(df: DataFrame, signals=config.SIGNALS, lags=config.DEFAULTS.lags_s,
                 block_s: int = config.DEFAULTS.block_s) -> DataFrame:
    exprs = {f"{s}_lag_{k}": value_at(s, -k) for s in signals for k in lags}
    return _framed(df, exprs, max(lags), 0, block_s)


def rolling_means(df: DataFrame, signals=config.SIGNALS, windows=config.DEFAULTS.windows_s,
                  block_s: int = config.DEFAULTS.block_s) -> DataFrame:
    exprs = {f"{s}_rollmean_{n}": full_mean(s, 1 - n, 0) for s in signals for n in windows}
    return _framed(df, exprs, max(windows) - 1, 0, block_s)


def rolling_stds(df: DataFrame, signals=config.SIGNALS, windows=config.DEFAULTS.windows_s,
                 block_s: int = config.DEFAULTS.block_s) -> DataFrame:
    exprs = {f"{s}_rollstd_{n}": full_std(s, 1 - n, 0) for s in signals for n in windows}
    return _framed(df, exprs, max(windows) - 1, 0, block_s)


def delta_from_rolling_mean(df: DataFrame, signals=config.SIGNALS, window: int = config.DEFAULTS.delta_window_s,
                            block_s: int = config.DEFAULTS.block_s) -> DataFrame:
    exprs = {f"{s}_delta_from_rollmean_{window}": F.col(s) - full_mean(s, 1 - window, 0) for s in signals}
    return _framed(df, exprs, window - 1, 0, block_s)


def future_target(df: DataFrame, column: str = "heart_rate_bpm", horizon_s: int = config.DEFAULTS.horizon_s,
                  out: str = config.REGRESSION_TARGET, block_s: int = config.DEFAULTS.block_s) -> DataFrame:
    """The value of the same series exactly ``horizon_s`` seconds later."""
    return _framed(df, {out: value_at(column, horizon_s)}, 0, horizon_s, block_s)


def future_mean_target(df: DataFrame, column: str = "heart_rate_bpm", horizon_s: int = config.DEFAULTS.horizon_s,
                       out: str = "hr_future_mean_30s", block_s: int = config.DEFAULTS.block_s) -> DataFrame:
    """Mean over the next ``horizon_s`` seconds, when all are present."""
    return _framed(df, {out: full_mean(column, 1, horizon_s)}, 0, horizon_s, block_s)


def backfill_short_gaps(df: DataFrame, column: str = "heart_rate_bpm", max_gap_s: int = 2,
                        block_s: int = config.DEFAULTS.block_s) -> DataFrame:
    """Fill a NULL from the earliest later reading at most ``max_gap_s``
    seconds ahead. Off unless asked for: it reads the future."""
    nxt = F.first(column, ignorenulls=True).over(_frame(0, max_gap_s))
    out = _framed(df, {"_next": nxt}, 0, max_gap_s, block_s)
    return out.withColumns({
        "filled": F.col(column).isNull() & F.col("_next").isNotNull(),
        column: F.coalesce(F.col(column), F.col("_next")),
    }).drop("_next")


def lag_features_by_rows(df: DataFrame, signals=config.SIGNALS, lags=config.DEFAULTS.lags_s,
                         block_rows: int = 100_000, block_s: int = config.DEFAULTS.block_s) -> DataFrame:
    """Lags by row position within each series, whatever the time gap.

    A row's position in its series is computed without a whole-series window:
    per time block, rows are numbered locally and offset by the running count
    of earlier blocks (a small per-block table). Positions then get their own
    halo blocks so ``lag(k)`` sees the ``k`` rows before each block start."""
    keys = list(config.SERIES_KEYS)
    tb = "_tblock"
    with_block = df.withColumn(tb, series.block_of("timestamp_s", block_s))
    counts = with_block.groupBy(*keys, tb).agg(F.count(F.lit(1)).alias("_n"))
    w_before = Window.partitionBy(*keys).orderBy(tb).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, tb, F.coalesce(F.sum("_n").over(w_before), F.lit(0)).alias("_offset"))
    w_local = Window.partitionBy(*keys, tb).orderBy("timestamp_s")
    positioned = (
        with_block.withColumn("_local", F.row_number().over(w_local))
        .join(offsets, [*keys, tb], "left")
        .withColumn("_pos", F.col("_offset") + F.col("_local") - 1)
        .drop(tb, "_local", "_offset")
    )
    back = max(lags)
    haloed = series.with_halo(positioned, "_pos", block_rows, back, 0)
    w = Window.partitionBy(*keys, series.BLOCK).orderBy("_pos")
    exprs = {f"{s}_lag_{k}": F.lag(s, k).over(w) for s in signals for k in lags}
    out = haloed.withColumns(exprs).where(F.col(series.CORE))
    return out.drop(series.BLOCK, series.CORE, "_pos")


def build_model_table(interim: DataFrame, settings: config.Settings = config.DEFAULTS) -> DataFrame:
    """Interim row + 49 derived features + both targets, keeping only rows
    with every feature and the 30-second target present."""
    return with_model_inputs(interim, {config.REGRESSION_TARGET: settings.horizon_s}, settings).dropna(
        subset=[config.REGRESSION_TARGET])


def with_model_inputs(interim: DataFrame, targets: dict[str, int],
                      settings: config.Settings = config.DEFAULTS) -> DataFrame:
    """Interim rows whose model inputs are all present, with the activity as a
    target and the heart rate so many seconds later for each of ``targets``,
    NULL where it is unknown. All frames share one partitioning and ordering, so
    they plan as a single shuffle and sort."""
    signals = settings.signals
    exprs = feature_columns(signals, settings.lags_s, settings.windows_s, settings.delta_window_s)
    derived = list(exprs)
    exprs |= {name: value_at("heart_rate_bpm", horizon) for name, horizon in targets.items()}
    back = max(max(settings.lags_s), max(settings.windows_s) - 1, settings.delta_window_s - 1)
    framed = _framed(interim, exprs, back, max(targets.values()), settings.block_s)
    framed = framed.withColumn(config.CLASS_TARGET, F.col("activity_id"))
    complete = framed.dropna(subset=[*signals, *derived, config.CLASS_TARGET])
    extra_signals = [c for c in signals if c not in config.INTERIM_COLUMNS]
    return complete.select(*config.INTERIM_COLUMNS, *extra_signals, *targets, config.CLASS_TARGET, *derived)
