"""Split crowded groups so that their members can be compared in many tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_crowded(entries: DataFrame, key: str, member: str, most: int) -> DataFrame:
    """Add the columns low, high and upper to rows (key, member, ...).

    A group with more than ``most`` rows is dealt into blocks of about that
    size, and every two blocks meet in one group (key, low, high), where
    ``upper`` tells them apart. With low = high all members are compared with
    each other, otherwise only those that differ in ``upper``. So every two
    members meet exactly once."""
    crowded = (entries.groupBy(key).count().where(F.col("count") > most)
               .select(key, F.ceil(F.col("count") / most).cast("int").alias("blocks")))
    dealt = entries.join(crowded, key, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64(member), "blocks"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return dealt.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other"),
                              "upper": F.col("own") > F.col("other")}).drop("own", "other", "blocks")
