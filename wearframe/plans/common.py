"""Shared steps of the jobs: reading inputs once per job and writing outputs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from wearframe.sources import files, sinks


def report(spark: SparkSession, data_dir: str, name: str, df: DataFrame, order_by) -> DataFrame:
    """Write ``df`` as a headed CSV report and return its rows. They are
    computed once, into a table under the shared checkpoint folder, so text
    that CSV cannot hold exactly comes back as it was."""
    df = sinks.checkpoint(df)
    sinks.write_report(df, sinks.output_path(spark, data_dir, f"reports/{name}"), order_by)
    return df


def stored_table(spark: SparkSession, data_dir: str, name: str, df: DataFrame, sort_by=None) -> DataFrame:
    """Replace the stored table ``name`` and return it read back.

    Each run writes a folder of its own; then a small file beside it is switched
    to name that folder. Readers of ``current_table`` see the earlier table until
    the new one is complete, and results returned earlier stay readable."""
    base, version = sinks.output_path(spark, data_dir, name), uuid.uuid4().hex
    sinks.write_table(df, f"{base}/{version}", sort_by)
    files.write_text(spark, f"{base}/current", version)
    return spark.read.parquet(f"{base}/{version}")


def current_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The newest complete table that was stored under ``name``."""
    base = sinks.output_path(spark, data_dir, name)
    version = files.read_text(spark, f"{base}/current")
    if version is None:
        raise FileNotFoundError(f"no table {name!r} is stored under {base}")
    return spark.read.parquet(f"{base}/{version}")


def old_versions(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    """Folders of earlier versions of a table. They can be deleted once nobody
    reads results that were returned before the newest run."""
    base = sinks.output_path(spark, data_dir, name)
    version = files.read_text(spark, f"{base}/current")
    return [path for path in files.folders_in(spark, base) if not path.endswith(f"/{version}")]
