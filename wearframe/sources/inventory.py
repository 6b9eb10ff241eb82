"""Recording-file inventory: which subject files exist in which session folder.

Works on a table of file metadata (``path``, ``size_bytes``, ...), one row
per file seen in the data folders, zero-byte files included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearframe.functions.columns import is_recording_file, parent_folder, session_from_path, subject_from_path


def recordings(files: DataFrame) -> DataFrame:
    """Rows whose last path part is ``subject<digits>.dat``, with subject and
    session (lower-cased parent folder)."""
    return files.where(is_recording_file("path")).withColumns({
        "subject_id": subject_from_path("path"),
        "session": session_from_path("path"),
    })


def file_inventory(files: DataFrame) -> DataFrame:
    """Every subject file in a folder named ``Optional``, empty files included."""
    rec = recordings(files).where(parent_folder("path") == "Optional")
    return rec.select("subject_id", "path", "size_bytes")


def session_file_summary(files: DataFrame) -> DataFrame:
    """Per session folder: file count, distinct subjects and their sorted ids.
    The id list is one entry per person, a small bounded set."""
    return recordings(files).groupBy("session").agg(
        F.count(F.lit(1)).alias("file_count"),
        F.count_distinct("subject_id").alias("subject_count"),
        F.array_sort(F.collect_set("subject_id")).alias("subjects"),
    )


def session_overlap(files: DataFrame) -> DataFrame:
    """Subjects with at least one protocol file and one optional file."""
    rec = recordings(files)
    protocol = rec.where(F.col("session") == "protocol").select("subject_id")
    optional = rec.where(F.col("session") == "optional").select("subject_id")
    return protocol.intersect(optional)
