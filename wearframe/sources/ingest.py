"""Incremental ingest of recording files into one stored samples table.

Each run parses the recording files that are not yet recorded as done and
stores them; rerunning after a stop at any point neither loses nor repeats a
line:

* the samples table is partitioned by ``source_file`` and every batch is
  written with dynamic partition overwrite, so a file's lines are replaced as
  a whole - a batch cut short and run again rewrites the same partitions;
* which files are left is a join of the input's files with the ledger, so no list
  of files passes through the driver;
* a file is added to the ledger of done files only after its batch is
  stored, and files in the ledger are skipped on the next run.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wearframe import config
from wearframe.sources.raw_text import IDENTITY_COLUMNS, SAMPLE_TYPES, parse_lines, recording_lines
from wearframe.sources.sinks import checkpoint

SAMPLES_SCHEMA = ", ".join(
    [f"{c} {t}" for c, t in zip(IDENTITY_COLUMNS, ("string", "bigint", "bigint", "string"))]
    + [f"{c} {SAMPLE_TYPES[c]}" for c in config.SAMPLE_VALUE_COLUMNS]
)
LEDGER_SCHEMA = "source_file string"


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def done_files(spark: SparkSession, root: str) -> DataFrame:
    return _read_or_empty(spark, f"{root}/done_files", LEDGER_SCHEMA).distinct()


def stored_samples(spark: SparkSession, root: str) -> DataFrame:
    cols = [c.split(" ")[0] for c in SAMPLES_SCHEMA.split(", ")]
    return _read_or_empty(spark, f"{root}/samples", SAMPLES_SCHEMA).select(*cols)


def pending_files(spark: SparkSession, raw: DataFrame, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Recording files present in ``raw`` and not yet done, with the number of the
    batch that takes them, in name order. The numbering sees one row for each file."""
    present = recording_lines(raw).select(F.col("file_name").alias("source_file")).distinct()
    todo = present.join(done_files(spark, root), "source_file", "left_anti")
    if not files_per_batch:
        return todo.withColumn("batch", F.lit(0))
    place = F.row_number().over(Window.orderBy("source_file")) - 1
    return todo.withColumn("batch", F.floor(place / files_per_batch).cast("int"))


def store_batch(raw: DataFrame, positions: Mapping[str, int], files: DataFrame, root: str) -> None:
    """Parse and store the lines of ``files`` (``source_file``), replacing whatever
    an earlier, interrupted attempt stored for them."""
    parsed = parse_lines(raw.join(files, F.col("file_name") == F.col("source_file"), "left_semi"), positions)
    (parsed.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("source_file")
     .parquet(f"{root}/samples"))


def mark_done(files: DataFrame, root: str) -> None:
    files.select("source_file").coalesce(1).write.mode("append").parquet(f"{root}/done_files")


def ingest(spark: SparkSession, raw: DataFrame, positions: Mapping[str, int], root: str,
           files_per_batch: int | None = None, max_batches: int | None = None) -> DataFrame:
    """Ingest every pending recording file of ``raw`` under ``root`` and
    return the whole stored samples table.

    ``files_per_batch`` bounds how many files one batch writes (default: all
    pending files in one batch, one scan of the input); ``max_batches`` stops
    the run early, leaving the rest for the next run."""
    # Stored before the first batch is marked done, so the batches stay as they are.
    pending = checkpoint(pending_files(spark, raw, root, files_per_batch))
    last = pending.agg(F.max("batch")).first()[0]
    batches = 0 if last is None else last + 1
    for n in range(batches if max_batches is None else min(batches, max_batches)):
        files = pending.where(F.col("batch") == n)
        store_batch(raw, positions, files, root)
        mark_done(files, root)
    return stored_samples(spark, root)
