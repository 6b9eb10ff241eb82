"""Exact order statistics per group without sorting a whole group in one task.

Equal values are counted first, so ties of any number are one row. Running totals
over ranges of the values then say how many values lie at or below each one, and
the k-th smallest is the first whose total reaches k.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearframe.operators.series import running_totals


@dataclass(frozen=True)
class Target:
    """A requested order statistic: ``rank(n)`` is its 1-based rank in a group
    of ``n`` values."""

    name: str
    rank: Callable[[Column], Column]


def order_statistics(values: DataFrame, keys: Sequence[str], value: str, targets: Sequence[Target]) -> DataFrame:
    """One row per group: keys, ``n`` and one column per target holding the
    value of that rank (NULL if the rank is outside 1..n)."""
    keys = list(keys)
    counted = (values.select(*keys, F.col(value).alias("_v")).where(F.col("_v").isNotNull())
               .groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_n")))
    placed = running_totals(counted, keys, "_v", ["_n"])
    sizes = placed.groupBy(*keys).agg(F.sum("_n").alias("n"))
    upto, below = F.col("_n_upto"), F.col("_n_upto") - F.col("_n")
    picked = [F.max(F.when((below < t.rank(F.col("n"))) & (t.rank(F.col("n")) <= upto), F.col("_v"))).alias(t.name)
              for t in targets]
    return placed.join(sizes, keys).groupBy(*keys, "n").agg(*picked)


def interpolated_quantiles(values: DataFrame, keys: Sequence[str], value: str,
                           probs: dict[str, float]) -> DataFrame:
    """Quantiles with linear interpolation between the order statistics at
    position q(n-1) (0-based), exact. One column per entry of ``probs``."""
    targets = []
    for name, q in probs.items():
        targets.append(Target(f"{name}__lo", lambda n, q=q: F.floor(F.lit(q) * (n - 1)) + 1))
        targets.append(Target(f"{name}__hi", lambda n, q=q: F.ceil(F.lit(q) * (n - 1)) + 1))
    stats = order_statistics(values, keys, value, targets)
    out = []
    for name, q in probs.items():
        pos = F.lit(q) * (F.col("n") - 1)
        frac = pos - F.floor(pos)
        lo, hi = F.col(f"{name}__lo"), F.col(f"{name}__hi")
        out.append((lo + frac * (hi - lo)).alias(name))
    return stats.select(*keys, "n", *out)
