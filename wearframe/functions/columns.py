"""Column expressions used across the jobs. All are built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RECORDING_FILE_PATTERN = r"(^|/)subject[0-9]+\.dat$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
MISSING_TOKEN = "NaN"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_recording_file(path: str | Column) -> Column:
    """True when the last path part is ``subject<digits>.dat``."""
    return col(path).rlike(RECORDING_FILE_PATTERN)


def subject_from_path(path: str | Column) -> Column:
    """``.../subject101.dat`` gives 101; any other name gives NULL."""
    digits = F.regexp_extract(col(path), r"(^|/)subject([0-9]+)\.dat$", 2)
    return F.when(digits != "", digits.cast("long"))


def parent_folder(path: str | Column) -> Column:
    """Name of the folder holding the file, or NULL for a bare file name."""
    name = F.regexp_extract(col(path), r"([^/]+)/[^/]+$", 1)
    return F.when(name != "", name)


def session_from_path(path: str | Column) -> Column:
    """Session is the lower-cased parent folder (``protocol`` or ``optional``)."""
    return F.lower(parent_folder(path))


def magnitude(x: str | Column, y: str | Column, z: str | Column) -> Column:
    """Euclidean length; NULL when any axis is NULL."""
    x, y, z = col(x), col(y), col(z)
    return F.sqrt(x * x + y * y + z * z)


def second_of(t: str | Column, width_s: int = 1) -> Column:
    """Floor a time in seconds to its bucket start (correct for negatives)."""
    if width_s == 1:
        return F.floor(col(t)).cast("long")
    return (F.floor(col(t) / F.lit(width_s)) * F.lit(width_s)).cast("long")


def nan_to_null(c: str | Column) -> Column:
    """Treat IEEE NaN as missing, the way the raw text's ``NaN`` token is."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def normalized_text(c: str | Column) -> Column:
    """Lower case without surrounding white space of any kind."""
    return F.lower(F.regexp_replace(col(c), r"^\s+|\s+$", ""))


def normalized_model(c: str | Column = "model") -> Column:
    return normalized_text(c)


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """Double division that yields NULL instead of failing on a zero divisor."""
    return F.try_divide(col(numerator).cast("double"), col(denominator).cast("double"))


def is_invalid_label(activity: str | Column = "activity_id") -> Column:
    """Missing activity or the transient id 0."""
    return F.coalesce(col(activity), F.lit(0)) == 0


def last_non_null_by(value: str | Column, order: str | Column) -> Column:
    """Aggregate: the value on the row with the greatest ``order`` among rows
    whose value is present; equal orders go to the greatest value."""
    value, order = col(value), col(order)
    latest = F.max(F.when(value.isNotNull(), F.struct(order.alias("o"), value.alias("v"))))
    return latest.getField("v")
