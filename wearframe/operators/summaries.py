"""Means and products of many columns in one pass, and what follows from them:
correlations between all pairs, and linear models for many training sets at once.

Each task sums up its rows into a count, a mean for each column and the summed
products of deviations for each pair. Two such summaries merge exactly like
variances do, around their common mean, so large values with a small spread lose
no precision. Columns are first brought to the range 0 to 1, so that very large and
very small units neither overflow nor vanish.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PARTIAL = "key long, task long, n long, means array<double>, products array<double>"
#: Summaries of so many tasks are merged at a time.
MERGED_AT_ONCE = 256


@dataclass(frozen=True)
class Summary:
    """Rows, means and summed products of deviations, of columns in the range 0 to 1."""

    n: int
    means: np.ndarray
    products: np.ndarray

    def merged(self, other: Summary) -> Summary:
        n = self.n + other.n
        if not n:
            return self
        apart = other.means - self.means
        return Summary(n, self.means + apart * (other.n / n),
                       self.products + other.products + np.outer(apart, apart) * (self.n * other.n / n))


def nothing(size: int) -> Summary:
    return Summary(0, np.zeros(size), np.zeros((size, size)))


@dataclass(frozen=True)
class Ranges:
    """Lowest value and width of each column; a constant column has width 1."""

    low: np.ndarray
    width: np.ndarray
    constant: np.ndarray


def value_ranges(rows: DataFrame, columns: Sequence[str]) -> Ranges:
    found = rows.agg(*[f(F.col(c).cast("double")) for f in (F.min, F.max) for c in columns]).first()
    low, high = (np.array([0.0 if v is None else v for v in part]) for part in (found[:len(columns)], found[len(columns):]))
    return Ranges(low, np.where(high > low, high - low, 1.0), high <= low)


def summaries(rows: DataFrame, columns: Sequence[str], ranges: Ranges, key: str | None = None) -> dict[int, Summary]:
    """A summary of the rows of each ``key`` (a small whole number; 0 without one).
    Rows with a NULL in any of ``columns`` are left out."""
    size = len(columns)
    low, width = ranges.low, ranges.width

    def partial(key: int, task: int, s: Summary) -> pd.DataFrame:
        return pd.DataFrame({"key": [key], "task": [task], "n": [s.n], "means": [s.means], "products": [s.products.ravel()]})

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[int, Summary] = {}
        for batch in batches:
            for own, part in batch.groupby("_key"):
                values = (part.drop(columns="_key").to_numpy(dtype=float) - low) / width
                apart = values - values.mean(axis=0)
                found[own] = found.get(own, nothing(size)).merged(Summary(len(values), values.mean(axis=0), apart.T @ apart))
        for own, s in found.items():
            yield partial(own, TaskContext.get().partitionId(), s)

    def merge(some: pd.DataFrame) -> pd.DataFrame:
        some = some.sort_values("task")
        each = [Summary(n, np.asarray(m), np.asarray(p).reshape(size, size))
                for n, m, p in zip(some["n"].tolist(), some["means"], some["products"])]
        return partial(int(some["key"].iloc[0]), int(some["task"].iloc[0]), reduce(Summary.merged, each))

    own = F.col(key).cast("long") if key else F.lit(0).cast("long")
    parts = rows.select(own.alias("_key"), *[F.col(c).cast("double").alias(c) for c in columns]).dropna()
    parts = parts.mapInPandas(summarise, _PARTIAL)
    parts = parts.groupBy("key", F.floor(F.col("task") / MERGED_AT_ONCE).alias("some")).applyInPandas(merge, _PARTIAL)
    parts = parts.groupBy("key").applyInPandas(merge, _PARTIAL)
    return {r["key"]: Summary(r["n"], np.array(r["means"]), np.array(r["products"]).reshape(size, size))
            for r in parts.collect()}


def _correlations(s: Summary) -> np.ndarray:
    """Correlations of a summary; 0 between a constant column and any other."""
    spread = np.sqrt(np.diag(s.products))
    spread = np.where(spread > 0, spread, np.inf)
    upper = np.triu(np.clip(s.products / spread / spread[:, None], -1, 1), 1)
    return upper + upper.T + np.eye(len(spread))


def correlation_matrix(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(variable_a, variable_b, corr, n) of every ordered pair of ``columns``,
    over the ``n`` rows where none is NULL. ``corr`` is NULL when a column holds
    fewer than two different values."""
    columns = list(columns)
    rows = rows.select(*columns).dropna()
    ranges = value_ranges(rows, columns)
    s = summaries(rows, columns, ranges).get(0, nothing(len(columns)))
    corr, known = _correlations(s), ~ranges.constant
    out = [(a, b, float(corr[i, j]) if known[i] and known[j] else None, s.n)
           for i, a in enumerate(columns) for j, b in enumerate(columns)]
    return rows.sparkSession.createDataFrame(out, "variable_a string, variable_b string, corr double, n long")


def linear_model(s: Summary, ranges: Ranges, penalty: float = 1e-3) -> tuple[float, np.ndarray]:
    """Intercept and coefficients that predict the last column of a summary from the
    others, with a small ridge penalty on the scaled inputs."""
    corr, spread = _correlations(s), np.sqrt(np.diag(s.products))
    scaled = np.linalg.solve(corr[:-1, :-1] + penalty * np.eye(len(corr) - 1), corr[:-1, -1])
    slopes = np.divide(scaled * spread[-1], spread[:-1], out=np.zeros(len(scaled)), where=spread[:-1] > 0)
    slopes = slopes * ranges.width[-1] / ranges.width[:-1]
    centre = ranges.low + ranges.width * s.means
    return float(centre[-1] - slopes @ centre[:-1]), slopes
