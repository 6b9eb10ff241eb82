"""One-second summaries kept up to date while sample lines arrive as a stream.

Sample lines may arrive in any order, late relative to their timestamps, and
repeated (the same file and line number more than once). A line may be late
without limit, so all lines have to be kept somewhere: they go into a table, not
into the stream's state, which stays empty.

The table's folders hold one stretch of time of one bucket of people each. Every
micro-batch adds its lines, reads the folders it touched, and computes the seconds
it touched anew from all their lines, repeated ones counted once. So its work
follows from what arrived and from the folders that got it, not from everything
that ever arrived.

A micro-batch owns a folder ``batch_id=<n>`` in the table of lines and in that of
seconds, and replaces both if it is replayed after a failure. Together with the
checkpoint this makes a restart neither lose nor double-count lines. Reading the
seconds keeps, per second, the row of the newest batch.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wearframe import config
from wearframe.operators import resample
from wearframe.sources import sinks

SECOND_KEYS = ("subject_id", "session", "timestamp_s")
SUMMARY_COLUMNS = ("sample_count", "activity_id", "heart_rate_bpm", *config.MAGNITUDE_COLUMNS)
BATCH_COLUMN = "batch_id"
#: Folders of the table of lines: seconds in one stretch, and buckets of people.
STRETCH_SECONDS, PEOPLE_BUCKETS = 900, 16
FOLDER = ("stretch", "people")
SECONDS_SCHEMA = ", ".join(
    ["subject_id bigint", "session string", "timestamp_s bigint", "sample_count bigint", "activity_id bigint",
     "heart_rate_bpm double", *[f"{m} double" for m in config.MAGNITUDE_COLUMNS]]
)
STREAM_INPUTS = (*config.SERIES_KEYS, *config.LINE_KEYS, *resample.RESAMPLE_INPUTS)


def table_glob(data_dir: str, name: str) -> str:
    """A glob that matches exactly ``<data_dir>/<name>.parquet``, file or
    folder. A file source needs a folder or a glob; a single-file table is
    reached through the glob."""
    return f"{data_dir.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"


def sample_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet sample files under ``source`` (a folder or glob),
    reading only the columns the summaries need."""
    schema = spark.read.parquet(source).select(*STREAM_INPUTS).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def add_lines(lines: DataFrame, lines_path: str, batch_id: int) -> None:
    """Store one batch of lines, each in the folder of its time and person."""
    keyed = resample.with_second(lines.select(*STREAM_INPUTS)).withColumns({
        "stretch": F.floor(F.col("second") / STRETCH_SECONDS),
        "people": F.pmod(F.xxhash64("subject_id"), F.lit(PEOPLE_BUCKETS)),
    })
    # Lines of one folder are dealt over a few tasks, so a busy stretch is no single task.
    (keyed.repartition(*FOLDER, F.pmod(F.col("second"), F.lit(4))).write.mode("overwrite")
     .partitionBy(*FOLDER).parquet(f"{lines_path}/{BATCH_COLUMN}={batch_id}"))


def touched_seconds(spark: SparkSession, lines_path: str, batch_id: int) -> DataFrame:
    """Summaries, with the columns of the batch resample, of every second that
    the batch brought lines for, from all lines that have arrived.

    The batch's own folders prune the scan of the table. Their list is broadcast:
    it has one row for each folder that the batch has just written."""
    lines = spark.read.parquet(lines_path)
    new = lines.where(F.col(BATCH_COLUMN) == batch_id)
    seconds = new.select("subject_id", "session", "second").distinct()
    found = (lines.join(F.broadcast(new.select(*FOLDER).distinct()), list(FOLDER), "left_semi")
             .join(seconds, ["subject_id", "session", "second"], "left_semi"))
    distinct = resample.distinct_lines_by_second(found, resample.RESAMPLE_INPUTS)
    return resample.aggregate_seconds(distinct).select(*SECOND_KEYS, *SUMMARY_COLUMNS)


def _write_batch(table_path: str, lines_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        add_lines(batch, lines_path, batch_id)
        touched = touched_seconds(batch.sparkSession, lines_path, batch_id)
        touched.write.mode("overwrite").parquet(f"{table_path}/{BATCH_COLUMN}={batch_id}")
    return write


def start_resample(
    spark: SparkSession,
    source: str,
    table_path: str,
    lines_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the stream from ``source`` into the seconds table at
    ``table_path``, keeping arrived lines at ``lines_path``. With ``available_now`` it processes what has arrived and
    stops; otherwise it runs until stopped, every ``processing_time``."""
    writer = (
        sample_stream(spark, source, max_files_per_trigger)
        .writeStream
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(_write_batch(table_path, lines_path))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_seconds(spark: SparkSession, table_path: str) -> DataFrame:
    """The current seconds table: per second, the row of the newest batch.
    One aggregation with map-side partial results (max_by is declarative)."""
    try:
        updates = spark.read.parquet(table_path)
    except AnalysisException:
        # Nothing has arrived yet, so no batch has been written.
        return spark.createDataFrame([], SECONDS_SCHEMA)
    newest = updates.groupBy(*SECOND_KEYS).agg(
        F.max_by(F.struct(*SUMMARY_COLUMNS), F.col(BATCH_COLUMN)).alias("v")
    )
    return newest.select(*SECOND_KEYS, *[F.col(f"v.{c}").alias(c) for c in SUMMARY_COLUMNS])


def streaming_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``sensor_samples`` of ``data_dir`` through the one-second
    summaries until everything present has been processed, and return the
    seconds table. A rerun resumes from the checkpoint: files already
    processed are not read again."""
    base = sinks.output_path(spark, data_dir, "streaming/seconds")
    query = start_resample(
        spark, table_glob(data_dir, "sensor_samples"), f"{base}/seconds", f"{base}/lines",
        f"{base}/checkpoint",
        available_now=True,
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_seconds(spark, f"{base}/seconds")
