"""Where jobs write: the interim and model tables, CSV reports, fitted models.

Every output goes under one shared root. It is read from the session setting
``spark.wearframe.outputDir``; when that is unset, a folder under the
cluster's checkpoint directory (``spark.checkpoint.dir``) is used, so writes
always land on storage every executor can reach.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_SETTING = "spark.wearframe.outputDir"


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "No shared folder configured: set spark.checkpoint.dir "
            f"(or {OUTPUT_DIR_SETTING}) on the session"
        )
    return root.rstrip("/")


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get(OUTPUT_DIR_SETTING, None)
    if root:
        return root.rstrip("/")
    return f"{checkpoint_root(spark)}/wearframe-output"


def source_tag(data_dir: str) -> str:
    """Short stable tag of an input folder, so outputs of different inputs
    never overwrite each other."""
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]


def output_path(spark: SparkSession, data_dir: str, name: str) -> str:
    return f"{output_root(spark)}/{source_tag(data_dir)}/{name}"


def write_table(df: DataFrame, path: str, sort_by: list[str] | tuple[str, ...] | None = None) -> None:
    """Replace a Parquet table. With ``sort_by``, rows are range-partitioned
    and sorted so the stored files hold them in key order."""
    if sort_by:
        df = df.repartitionByRange(*sort_by).sortWithinPartitions(*sort_by)
    df.write.mode("overwrite").parquet(path)


def write_report(df: DataFrame, path: str, order_by: list | tuple | None = None) -> None:
    """Write a small aggregate as one headed CSV file in report order. The
    rows are gathered into one partition and sorted there, which needs no
    range-sampling job (the input is an aggregate of bounded size)."""
    df = df.repartition(1)
    if order_by:
        df = df.sortWithinPartitions(*order_by)
    (df.write.mode("overwrite").option("header", True).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))


def checkpoint(df: DataFrame) -> DataFrame:
    """Cut lineage: write ``df`` once as a Parquet table in a new folder under
    the shared checkpoint folder and return it read back. Unlike an eager
    checkpoint of an unpersisted frame, which runs the plan once to count and
    again to save, the plan runs once; later reads get column pruning and
    filter pushdown."""
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/wearframe-tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)
