"""Column names, signal lists and default parameters shared by every job.

The defaults describe body-worn recordings with three inertial units (hand,
chest, ankle) and a heart-rate strap, one file per subject and session.
"""

from __future__ import annotations

from dataclasses import dataclass, field

UNITS = ("hand", "chest", "ankle")

# Series identity: a recording is one subject in one session folder.
SERIES_KEYS = ("subject_id", "session")
LINE_KEYS = ("source_file", "line_no")

ACC_AXES = tuple(f"{u}_acc_16g_{a}" for u in UNITS for a in "xyz")
GYRO_AXES = tuple(f"{u}_gyro_{a}" for u in UNITS for a in "xyz")
TEMPERATURES = tuple(f"{u}_temperature_c" for u in UNITS)

# Magnitude column -> its three axis columns, in interim-table order.
MAGNITUDES = {
    **{f"{u}_acc_16g_mag": tuple(f"{u}_acc_16g_{a}" for a in "xyz") for u in UNITS},
    **{f"{u}_gyro_mag": tuple(f"{u}_gyro_{a}" for a in "xyz") for u in UNITS},
}
MAGNITUDE_COLUMNS = tuple(MAGNITUDES)

# Signals that get lag, rolling and delta features.
SIGNALS = ("heart_rate_bpm",) + MAGNITUDE_COLUMNS

# The 21 raw columns the audit inspects (temperatures are not among them).
AUDIT_COLUMNS = ("timestamp_s", "activity_id", "heart_rate_bpm") + tuple(
    c for u in UNITS for c in (
        f"{u}_acc_16g_x", f"{u}_acc_16g_y", f"{u}_acc_16g_z",
        f"{u}_gyro_x", f"{u}_gyro_y", f"{u}_gyro_z",
    )
)

# Parsed sample columns, in output order, after the line identity columns.
SAMPLE_VALUE_COLUMNS = ("timestamp_s", "activity_id", "heart_rate_bpm") + tuple(
    c for u in UNITS for c in (
        f"{u}_temperature_c",
        f"{u}_acc_16g_x", f"{u}_acc_16g_y", f"{u}_acc_16g_z",
        f"{u}_gyro_x", f"{u}_gyro_y", f"{u}_gyro_z",
    )
)
INTEGER_SAMPLE_COLUMNS = ("activity_id",)

INTERIM_SCHEMA = (
    ("subject_id", "bigint"),
    ("session", "string"),
    ("timestamp_s", "bigint"),
    ("activity_id", "bigint"),
    ("activity_label", "string"),
    ("heart_rate_bpm", "double"),
) + tuple((m, "double") for m in MAGNITUDE_COLUMNS)
INTERIM_COLUMNS = tuple(name for name, _ in INTERIM_SCHEMA)

# Feature suffixes, in model-table order.
FEATURE_SUFFIXES = (
    "lag_1", "lag_5", "rollmean_5", "rollstd_5", "rollmean_10", "rollstd_10",
    "delta_from_rollmean_5",
)
DERIVED_FEATURES = tuple(f"{s}_{x}" for s in SIGNALS for x in FEATURE_SUFFIXES)
# Model inputs: each signal's current value plus its derived features (56).
MODEL_FEATURES = SIGNALS + DERIVED_FEATURES

REGRESSION_TARGET = "hr_target_30s"
CLASS_TARGET = "activity_target"

SPLITS = ("train", "validation", "test", "excluded")
REGRESSION_BASELINES = ("persistence", "rolling_mean_10s")
CLASSIFICATION_BASELINES = ("majority",)


@dataclass(frozen=True)
class Settings:
    """Tunable parameters; defaults are the project's published choices."""

    min_subjects: int = 6
    min_rows: int = 90_000
    lags_s: tuple[int, ...] = (1, 5)
    windows_s: tuple[int, ...] = (5, 10)
    delta_window_s: int = 5
    horizon_s: int = 30
    coverage: float = 0.9
    seed: int = 42
    # Length of the time blocks that series windows are split into, so a very
    # long recording never lands in one task.
    block_s: int = 3600
    signals: tuple[str, ...] = field(default=SIGNALS)
    # The table of sample lines that a job starts from.
    samples: str = "sensor_samples"


DEFAULTS = Settings()
#: The longer recordings that models are fitted and judged on.
STUDY = Settings(samples="study_samples")
