"""Small text files and renames on whatever storage Spark's paths lead to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _storage(spark: SparkSession, path: str):
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    place = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, conf, place, place.getFileSystem(conf)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Put a file in place in one step: readers find the old text or the new."""
    jvm, conf, place, storage = _storage(spark, path)
    draft = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}")
    out = storage.create(draft)
    out.write(bytearray(text.encode()))
    out.close()
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(storage.getUri(), conf).rename(draft, place, options)


def read_text(spark: SparkSession, path: str) -> str | None:
    """The text of a small file, or None if there is none."""
    _, _, place, storage = _storage(spark, path)
    if not storage.exists(place):
        return None
    return "\n".join(r["value"] for r in spark.read.text(path).collect())


def folders_in(spark: SparkSession, path: str) -> list[str]:
    """Paths of the folders directly under ``path``."""
    _, _, place, storage = _storage(spark, path)
    found = storage.listStatus(place) if storage.exists(place) else []
    return sorted(f.getPath().toString() for f in found if f.isDirectory())
