"""Locate corruption between two replicas of web archives.

Each record is hashed, records that start in one range of offsets are hashed in
order into a leaf, and leaves into a tree for each archive file. Replicas compare
roots first and go down only where hashes differ, so two petabyte copies with a
few bad records exchange a few nodes. Hashes are built by grouping on file and
range: a file that holds a third of all records is still spread over its ranges.

Input: a table with the columns archive (file name), offset (of the record in
it) and content (the record's bytes). Defined results for odd input: a null
content is hashed apart from an empty one; rows without an archive or offset are
ignored; a repeated row counts, so a copy with a record twice differs; empty
tables have no trees, and every record of the other replica is reported.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearframe.sources.sinks import checkpoint

#: Bytes of archive in one leaf, and children of one node.
RANGE_BYTES, FAN_OUT = 1 << 20, 16


@dataclass(frozen=True)
class Tree:
    """``records``: archive, node, offset, hash; ``levels``: archive, node and
    hash from the leaves up to the roots."""

    records: DataFrame
    levels: list[DataFrame]


def _node_hash(order: str):
    """One hash over the hashes of a group, in order. Groups are bounded by
    the range size or the fan-out."""
    ordered = F.array_sort(F.collect_list(F.struct(order, "hash")))
    return F.sha2(F.array_join(F.transform(ordered, lambda x: F.concat_ws(":", x[order], x["hash"])), ",")
                  .cast("binary"), 256).alias("hash")


def hash_tree(records: DataFrame, height: int) -> Tree:
    """The trees of all archives of one replica, ``height`` levels above the leaves."""
    content = F.coalesce(F.sha2("content", 256), F.lit("none"))
    hashed = checkpoint(records.where("archive IS NOT NULL AND offset IS NOT NULL").select(
        "archive", F.floor(F.col("offset") / RANGE_BYTES).alias("node"), "offset", content.alias("hash")))
    levels = [checkpoint(hashed.groupBy("archive", "node").agg(_node_hash("offset")))]
    for _ in range(height):
        parents = levels[-1].withColumn("parent", F.floor(F.col("node") / FAN_OUT))
        levels.append(parents.groupBy("archive", "parent").agg(_node_hash("node")).withColumnRenamed("parent", "node"))
    return Tree(hashed, levels)


def _differing(left: DataFrame, right: DataFrame) -> DataFrame:
    """Nodes whose hashes differ or that only one side has."""
    other = right.withColumnRenamed("hash", "other")
    return left.join(other, ["archive", "node"], "full").where(~F.col("hash").eqNullSafe(F.col("other"))).select("archive", "node")


def locate_corruption(replica: DataFrame, other: DataFrame) -> DataFrame:
    """(archive, offset, status) of each record that differs: ``changed``,
    ``missing`` (from the second replica) or ``extra`` (only there)."""
    last = replica.select("offset").unionAll(other.select("offset")).agg(F.max("offset")).first()[0] or 0
    height, leaves = 0, last // RANGE_BYTES + 1
    while leaves > 1:
        height, leaves = height + 1, -(-leaves // FAN_OUT)
    a, b = hash_tree(replica, height), hash_tree(other, height)
    bad = _differing(a.levels[-1], b.levels[-1])
    for left, right in zip(a.levels[-2::-1], b.levels[-2::-1]):
        parents = bad.withColumnRenamed("node", "parent")

        def below(level: DataFrame) -> DataFrame:
            return level.withColumn("parent", F.floor(F.col("node") / FAN_OUT)).join(
                parents, ["archive", "parent"], "left_semi").drop("parent")

        bad = checkpoint(_differing(below(left), below(right)))

    def suspects(tree: Tree, name: str) -> DataFrame:
        return (tree.records.join(bad, ["archive", "node"], "left_semi").groupBy("archive", "offset")
                .agg(F.array_sort(F.collect_list("hash")).alias(name)))

    status = F.when(F.col("there").isNull(), "missing").when(F.col("here").isNull(), "extra").otherwise("changed")
    return (suspects(a, "here").join(suspects(b, "there"), ["archive", "offset"], "full")
            .where(~F.col("here").eqNullSafe(F.col("there"))).select("archive", "offset", status.alias("status")))
