"""Find files that repeat the lines of other files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearframe.sources.sinks import checkpoint


def copied_files(lines: DataFrame) -> DataFrame:
    """Pairs of files (``file_name``, ``line``) with some content in common.

    The content of a line is its tokens; blanks and line ends don't matter. Each
    content is reduced to the list of its files, and equal lists are counted
    before they are taken apart into pairs. So a file copied many times costs one
    list, however many lines it has."""
    content = F.trim(F.regexp_replace("line", r"[ \t\r\n]+", " "))
    held = lines.select("file_name", content.alias("content")).where("content <> ''")
    lists = held.groupBy("content").agg(F.sort_array(F.collect_set("file_name")).alias("files"))
    lists = checkpoint(lists.groupBy("files").agg(F.count("*").alias("contents")))

    sizes = lists.select(F.explode("files").alias("file"), "contents").groupBy("file").agg(F.sum("contents").alias("lines"))
    shared = lists.where(F.size("files") > 1).select(F.posexplode("files").alias("at", "file_a"), "files", "contents")
    shared = shared.select("file_a", F.explode(F.slice("files", F.col("at") + 2, F.size("files"))).alias("file_b"), "contents")
    shared = shared.groupBy("file_a", "file_b").agg(F.sum("contents").alias("shared_lines"))
    side = lambda s: sizes.select(F.col("file").alias(f"file_{s}"), F.col("lines").alias(f"lines_{s}"))
    return shared.join(side("a"), "file_a").join(side("b"), "file_b").select(
        "file_a", "file_b", "lines_a", "lines_b", "shared_lines",
        (F.col("shared_lines") / F.least("lines_a", "lines_b")).alias("contained"))
