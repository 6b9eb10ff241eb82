"""Checks on the stored one-second table: schema, one row per key, time
order, label domain and heart-rate fill. Each check is a row of
(check, passed, violations)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wearframe import config
from wearframe.functions.columns import ratio
from wearframe.operators import series

CHECK_SCHEMA = "check string, passed boolean, violations bigint"
STRICT_CHECKS = ("schema", "unique_key", "time_order", "label_domain")


class ValidationError(RuntimeError):
    """Raised when a strict check on a stored table fails."""


def check_row(name: str, violations) -> F.Column:
    v = F.coalesce(F.lit(violations) if isinstance(violations, int) else violations, F.lit(0)).cast("long")
    return F.struct(F.lit(name).alias("check"), (v == 0).alias("passed"), v.alias("violations"))


def schema_violations(schema: StructType, expected: Sequence[tuple[str, str]] = config.INTERIM_SCHEMA) -> int:
    """Columns whose name, position or type differ from ``expected``, plus
    extra or missing columns."""
    got = [(f.name, f.dataType.simpleString()) for f in schema.fields]
    bad = sum(1 for g, e in zip(got, expected) if g != e)
    return bad + abs(len(got) - len(expected))


def unique_key_violations(df: DataFrame, keys: Sequence[str] = ("subject_id", "session", "timestamp_s")) -> DataFrame:
    """Rows beyond the first of each key, as a one-row frame ``v``."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(F.sum(F.col("n") - 1).alias("v"))


def stored_order_violations(stored: DataFrame, keys: Sequence[str] = config.SERIES_KEYS,
                            order: str = "timestamp_s") -> DataFrame:
    """Rows whose ``order`` value is below the previous stored row's of the
    same series, reading rows in file order (part number, then position in
    the file), as a one-row frame ``v``."""
    meta = stored.select(
        *keys, order,
        F.regexp_extract("_metadata.file_name", r"part-([0-9]+)", 1).cast("long").alias("_part"),
        F.col("_metadata.row_index").alias("_row"),
    )
    placed = meta.withColumn("_pos", F.col("_part") * F.lit(1 << 40) + F.col("_row"))
    stepped = series.previous_value(placed, keys, "_pos", order, "_prev", width=1 << 20)
    return stepped.agg(F.count_if(F.col(order) < F.col("_prev")).alias("v"))


def label_domain_violations(df: DataFrame, kept: DataFrame) -> DataFrame:
    """Rows whose activity is NULL or outside ``kept`` (one column
    ``activity_id``), as a one-row frame ``v``."""
    outside = df.select("activity_id").join(kept, "activity_id", "left_anti")
    return outside.agg(F.count(F.lit(1)).alias("v"))


def fill_violations(df: DataFrame, column: str = "heart_rate_bpm") -> DataFrame:
    return df.agg(F.count_if(F.col(column).isNull()).alias("v"))


def fill_by_subject(df: DataFrame, column: str = "heart_rate_bpm") -> DataFrame:
    """Per subject: rows still missing ``column``, rows, share, passed."""
    return df.groupBy("subject_id").agg(
        F.count_if(F.col(column).isNull()).alias("hr_missing_rows"),
        F.count(F.lit(1)).alias("total_rows"),
    ).select(
        "subject_id", "hr_missing_rows", "total_rows",
        ratio("hr_missing_rows", "total_rows").alias("hr_missing_fraction"),
        (F.col("hr_missing_rows") == 0).alias("passed"),
    )


def report_of(spark: SparkSession, counts: dict[str, DataFrame | int]) -> DataFrame:
    """One (check, passed, violations) row per entry; frame entries are
    one-row frames with column ``v``."""
    rows = []
    for name, c in counts.items():
        if isinstance(c, int):
            rows.append(spark.range(1).select(check_row(name, c).alias("r")))
        else:
            rows.append(c.select(check_row(name, F.col("v")).alias("r")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.select("r.*")


def interim_report(stored: DataFrame, kept: DataFrame) -> DataFrame:
    """The five checks of a stored one-second table, run once; ``kept`` holds
    the activity ids it may have."""
    spark = stored.sparkSession
    report = report_of(spark, {
        "schema": schema_violations(stored.schema),
        "unique_key": unique_key_violations(stored),
        "time_order": stored_order_violations(stored),
        "label_domain": label_domain_violations(stored, kept),
        "fill_complete": fill_violations(stored),
    })
    return spark.createDataFrame(report.collect(), CHECK_SCHEMA)


def enforce(report: DataFrame, strict: Sequence[str] = STRICT_CHECKS) -> DataFrame:
    """Fail when a strict check did not pass; return the (small) report."""
    failed = [r["check"] for r in report.where(~F.col("passed") & F.col("check").isin(list(strict))).collect()]
    if failed:
        raise ValidationError(f"checks failed: {', '.join(sorted(failed))}")
    return report
