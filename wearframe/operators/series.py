"""Ordered computations over long keyed series without putting a series in one task.

A series (one subject's recording, one file) can hold a large share of all
rows. Instead of ``Window.partitionBy(series)``, these helpers cut each series
into fixed blocks of its ordering column and work per (series, block):

* ``prefix_scan`` - running "last non-null" or "max" over all earlier rows:
  a window inside each block plus a carry from a small per-block table.
* ``previous_value`` - the value on the preceding row, with the first row of
  a block reading the last row of the nearest earlier non-empty block.
* ``running_totals`` - counts up to each value, over ranges of the values.
* ``with_halo`` - replicates the few rows near block edges into the
  neighbouring block, so bounded range frames (look back ``back`` units,
  ahead ``ahead`` units) see every row they need; keep ``_core`` rows after.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearframe.sources.sinks import checkpoint

BLOCK = "_block"
CORE = "_core"


def block_of(order: str, width: int) -> Column:
    return F.floor(F.col(order) / F.lit(width)).cast("long")


def prefix_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    out: str,
    how: str = "last",
    inclusive: bool = True,
    width: int = 3600,
) -> DataFrame:
    """Add ``out``: over rows of the same ``keys`` ordered by ``order``, the
    last non-null ``value`` (``how="last"``) or the maximum (``how="max"``) of
    the rows up to this one (``inclusive``) or strictly before it.

    ``order`` must be unique within a series."""
    keys = list(keys)
    b = block_of(order, width)
    df = df.withColumn(BLOCK, b)
    end = 0 if inclusive else -1
    w_in = Window.partitionBy(*keys, BLOCK).orderBy(order).rowsBetween(Window.unboundedPreceding, end)
    if how == "last":
        local = F.last(value, ignorenulls=True).over(w_in)
        per_block = F.max(F.when(F.col(value).isNotNull(), F.struct(F.col(order).alias("o"), F.col(value).alias("v")))).getField("v")
    elif how == "max":
        local = F.max(value).over(w_in)
        per_block = F.max(value)
    else:
        raise ValueError(f"unknown scan {how!r}")
    blocks = df.groupBy(*keys, BLOCK).agg(per_block.alias("_block_value"))
    w_blocks = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    if how == "last":
        carried = F.last("_block_value", ignorenulls=True).over(w_blocks)
    else:
        carried = F.max("_block_value").over(w_blocks)
    carry = blocks.select(*keys, BLOCK, carried.alias("_carry"))
    scanned = df.withColumn("_local", local).join(carry, [*keys, BLOCK], "left")
    if how == "last":
        result = F.coalesce(F.col("_local"), F.col("_carry"))
    else:
        result = F.greatest(F.col("_local"), F.col("_carry"))
    return scanned.withColumn(out, result).drop(BLOCK, "_local", "_carry")


def running_totals(df: DataFrame, keys: Sequence[str], order: str, counts: Sequence[str]) -> DataFrame:
    """Add ``<count>_upto`` for each of ``counts``: its sum over the rows of the
    same ``keys`` with an ``order`` up to this row's.

    Rows are dealt into ranges of (keys, order) and stored once with their range.
    Each range adds up its own rows and starts from the total of the ranges
    before it, so a group of any size is spread over many tasks. ``order`` must
    be unique within its keys."""
    keys = list(keys)
    ranged = checkpoint(df.repartitionByRange(*keys, order).withColumn(BLOCK, F.spark_partition_id()))
    before = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy(*keys, BLOCK).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    totals = ranged.groupBy(*keys, BLOCK).agg(*[F.sum(c).alias(c) for c in counts])
    starts = totals.select(*keys, BLOCK, *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in counts])
    local = ranged.withColumns({f"{c}_upto": F.sum(c).over(within) for c in counts})
    return local.join(starts, [*keys, BLOCK]).select(
        *df.columns, *[(F.col(f"{c}_upto") + F.col(f"{c}_before")).alias(f"{c}_upto") for c in counts])


def previous_value(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    out: str,
    width: int = 100_000,
) -> DataFrame:
    """Add ``out``: ``value`` on the row with the next smaller ``order`` in
    the same series (NULL for the first row). ``order`` must be unique."""
    keys = list(keys)
    df = df.withColumn(BLOCK, block_of(order, width))
    w_in = Window.partitionBy(*keys, BLOCK).orderBy(order)
    last_in_block = F.max(F.struct(F.col(order).alias("o"), F.col(value).alias("v"))).getField("v")
    blocks = df.groupBy(*keys, BLOCK).agg(last_in_block.alias("_block_last"))
    w_blocks = Window.partitionBy(*keys).orderBy(BLOCK)
    carry = blocks.select(*keys, BLOCK, F.lag("_block_last").over(w_blocks).alias("_carry"))
    local = df.withColumns({
        "_first": F.row_number().over(w_in) == 1,
        "_local": F.lag(value).over(w_in),
    })
    joined = local.join(carry, [*keys, BLOCK], "left")
    return joined.withColumn(out, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_local"))).drop(
        BLOCK, "_first", "_local", "_carry"
    )


def with_halo(df: DataFrame, order: str, width: int, back: int, ahead: int) -> DataFrame:
    """Replicate rows into neighbouring blocks so frames reaching ``back``
    units before and ``ahead`` units after a row stay inside its block's
    partition. Adds ``_block`` (partition block) and ``_core`` (the row's own
    block). Blocks are at least as wide as the frames reach."""
    width = max(width, back + 1, ahead + 1)
    home = block_of(order, width)
    offset = F.col(order) - home * F.lit(width)
    targets = F.array(
        F.struct(home.alias("b"), F.lit(True).alias("core")),
        # Rows early in a block are needed by the previous block's look-ahead.
        F.when(offset < F.lit(ahead), F.struct((home - 1).alias("b"), F.lit(False).alias("core"))),
        # Rows late in a block are needed by the next block's look-back.
        F.when(offset >= F.lit(width - back), F.struct((home + 1).alias("b"), F.lit(False).alias("core"))),
    )
    exploded = df.withColumn("_t", F.explode(F.filter(targets, lambda x: x.isNotNull())))
    return exploded.withColumns({BLOCK: F.col("_t.b"), CORE: F.col("_t.core")}).drop("_t")
