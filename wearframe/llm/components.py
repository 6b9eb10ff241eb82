"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearframe.sources.sinks import checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component_id) of every id in a link; the component is its smallest id.

    Each round points every neighbour of a vertex to the smallest one around
    it. Rounds grow with the logarithm of the longest chain. Links stay in
    tables under the shared checkpoint folder; only their number and a digest
    reach the driver. Self links and repeated links do no harm."""
    a, b = links.columns
    links = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b")
    links = checkpoint(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        digest = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if digest == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component_id")).unionAll(
                links.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct())
        before = digest
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.where("a <> b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(
            F.explode(F.array(F.struct("a", "m"), F.struct(F.col("b").alias("a"), "m"))).alias("e")).select("e.a", "e.m")
        links = checkpoint(smaller.where("a <> m").select("a", F.col("m").alias("b")).distinct())
