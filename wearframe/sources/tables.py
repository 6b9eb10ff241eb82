"""Readers for the stored tables of a data folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearframe import config
from wearframe.functions.columns import nan_to_null


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def sensor_samples(spark: SparkSession, data_dir: str, session: str | None = None,
                   name: str = config.DEFAULTS.samples) -> DataFrame:
    """Parsed sample lines of the table ``name``. ``session`` keeps one session folder; the filter
    reaches the Parquet scan. Any IEEE NaN in a measurement reads as NULL."""
    df = read_table(spark, data_dir, name)
    if session is not None:
        df = df.where(F.col("session") == session)
    doubles = [c for c in config.SAMPLE_VALUE_COLUMNS if c not in config.INTEGER_SAMPLE_COLUMNS]
    return df.withColumns({c: nan_to_null(c) for c in doubles if c in df.columns})


def protocol_samples(spark: SparkSession, data_dir: str, name: str = config.DEFAULTS.samples) -> DataFrame:
    return sensor_samples(spark, data_dir, session="protocol", name=name)


def activity_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "activity_labels").select("activity_id", "activity_label")


def column_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "column_manifest").select("column_name", "column_index")


def subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subjects")


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_lines")


def recording_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "recording_files")


def forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecasts")


def class_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "class_predictions")


def label_table_csv(spark: SparkSession, path: str) -> DataFrame:
    """The activity dimension from a headed CSV file (``activity_id``,
    ``activity_label``). Ids are read as text and cast strictly: an id that
    is not a whole number is an error, never a silent NULL. The dimension is
    a short list, so checking it costs one small job."""
    raw = spark.read.option("header", True).schema("activity_id string, activity_label string").csv(path)
    ids = F.trim("activity_id")
    typed = raw.select(ids.try_cast("long").alias("activity_id"), F.trim("activity_label").alias("activity_label"),
                       ids.alias("_text"))
    bad = typed.where(F.col("activity_id").isNull()).select("_text").limit(5).collect()
    if bad:
        raise ValueError(f"activity ids that are not whole numbers: {[r[0] for r in bad]}")
    return typed.drop("_text")
