"""How far the values of one group of rows lie from those of another."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearframe import config
from wearframe.operators.series import running_totals

#: Values are compared to so many decimals.
DECIMALS = 6


def distribution_shift(rows: DataFrame, columns: Sequence[str], base: str = "train") -> DataFrame:
    """Each split against the ``base`` split, for each of ``columns``.

    ``ks`` is the greatest distance between the two cumulative distributions;
    ``mean_shift`` the distance of the means in standard deviations of ``base``.
    Equal values are counted before they are put in order, and their running
    totals are spread over ranges of values."""
    long = rows.select("split", *[F.round(F.col(c).cast("double"), DECIMALS).alias(c) for c in columns]).unpivot(
        ["split"], list(columns), "variable", "value").where("value IS NOT NULL")
    counted = long.groupBy("variable", "value").agg(*[F.count_if(F.col("split") == s).alias(s) for s in config.SPLITS])
    placed = running_totals(counted, ["variable"], "value", config.SPLITS)
    sizes = placed.groupBy("variable").agg(*[F.sum(s).alias(f"{s}_n") for s in config.SPLITS])
    share = lambda s: F.try_divide(F.col(f"{s}_upto").cast("double"), F.col(f"{s}_n").cast("double"))
    others = [s for s in config.SPLITS if s != base]
    ks = placed.join(sizes, "variable").groupBy("variable").agg(
        *[F.max(F.abs(share(s) - share(base))).alias(s) for s in others]).unpivot(["variable"], others, "split", "ks")

    moments = long.groupBy("variable", "split").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        (F.min("value") < F.max("value")).alias("varies"))
    of_base = moments.where(F.col("split") == base).select(
        "variable", F.col("mean").alias("base_mean"), F.when(F.col("varies"), F.col("std")).alias("base_std"))
    return (moments.where(F.col("split") != base).join(ks, ["variable", "split"]).join(of_base, "variable", "left")
            .select("split", "variable", "n", "ks",
                    F.try_divide(F.col("mean") - F.col("base_mean"), F.col("base_std")).alias("mean_shift")))
