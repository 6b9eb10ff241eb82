"""The streaming one-second summaries: lines arrive as files in shuffled
order, late and repeated, over two runs with a stop in between; the final
table equals the batch resample of all lines, and on the real folders it
equals the plain SQL of the batch resample."""

from __future__ import annotations

import os
import random
import tempfile

import pytest

from conftest import assert_matches_sql, assert_same_rows, data_dir, duck
from wearframe import config
from wearframe.operators import resample
from wearframe.plans import interim as pi
from wearframe.streaming import resample as sr

COLUMNS = ["source_file", "line_no", "subject_id", "session", "timestamp_s", "activity_id", "heart_rate_bpm",
           *config.ACC_AXES, *config.GYRO_AXES]
SCHEMA = ", ".join(
    ["source_file string", "line_no long", "subject_id long", "session string", "timestamp_s double",
     "activity_id long", "heart_rate_bpm double", *[f"{c} double" for c in (*config.ACC_AXES, *config.GYRO_AXES)]]
)


def _lines(seed: int = 3) -> list[tuple]:
    """Made-up sample lines for two people and both sessions: 100 Hz ticks,
    HR on one line in ten, a transient label, NULL labels and a unit
    reporting NULL axes for a stretch."""
    rng = random.Random(seed)
    out = []
    for sid in (1, 2):
        for session in ("protocol", "optional"):
            f = f"b1/{session.title()}/subject{sid}.dat"
            for i in range(600):
                t = round(i * 0.01 + (0.003 if sid == 2 else 0.0), 3)
                act = None if i % 97 == 5 else (0 if 200 <= i < 230 else 1 + (i // 150))
                hr = float(70 + i // 20) if i % 10 == 0 else None
                axes = [rng.uniform(-9, 9) for _ in range(18)]
                if 300 <= i < 340:
                    axes[0:3] = [None, None, None]
                out.append((f, i + 1, sid, session, t, act, hr, *axes))
    return out


def _write_files(spark, folder: str, chunks: list[list[tuple]], start: int) -> None:
    for k, chunk in enumerate(chunks):
        spark.createDataFrame(chunk, SCHEMA).coalesce(1).write.parquet(f"{folder}/part{start + k:03d}")


@pytest.fixture(scope="module")
def lines():
    return _lines()


def test_stream_equals_batch_over_restarts(spark, lines):
    rng = random.Random(11)
    arrivals = list(lines)
    rng.shuffle(arrivals)  # any arrival order: seconds receive late lines
    arrivals += rng.sample(lines, 150)  # repeated lines, some in later files
    chunks = [arrivals[i:i + 300] for i in range(0, len(arrivals), 300)]
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, table, kept, ck = (f"{root}/{name}" for name in ("landing", "seconds", "lines", "checkpoint"))
    half = len(chunks) // 2

    _write_files(spark, landing, chunks[:half], 0)
    q = sr.start_resample(spark, f"{landing}/*", table, kept, ck, max_files_per_trigger=2, available_now=True)
    q.awaitTermination()
    assert not q.lastProgress.stateOperators, "lines are kept in a table, not in the stream's state"
    first = sr.read_seconds(spark, table).collect()
    assert first, "the first run wrote seconds"

    _write_files(spark, landing, chunks[half:], half)
    q = sr.start_resample(spark, f"{landing}/*", table, kept, ck, max_files_per_trigger=3, available_now=True)
    q.awaitTermination()
    got = sr.read_seconds(spark, table)

    batch = resample.resample_seconds(spark.createDataFrame(lines, SCHEMA)).select(
        *sr.SECOND_KEYS, *sr.SUMMARY_COLUMNS)
    assert got.columns == batch.columns
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in batch.collect()])
    # One more run with nothing new leaves the table as it is.
    q = sr.start_resample(spark, f"{landing}/*", table, kept, ck, available_now=True)
    q.awaitTermination()
    assert_same_rows([tuple(r) for r in sr.read_seconds(spark, table).collect()],
                     [tuple(r) for r in batch.collect()])


def test_batch_reads_only_the_folders_it_touched(spark, lines):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    later = [(*r[:4], r[4] + 10 * sr.STRETCH_SECONDS, *r[5:]) for r in lines]
    sr.add_lines(spark.createDataFrame(lines[::2] + later, SCHEMA), root, 0)
    sr.add_lines(spark.createDataFrame(lines[1::2], SCHEMA), root, 1)
    sr.add_lines(spark.createDataFrame(lines[1::2], SCHEMA), root, 1)  # replayed after a failure
    got = sr.touched_seconds(spark, root, 1)
    assert "dynamicpruning" in got._jdf.queryExecution().toString()
    batch = resample.resample_seconds(spark.createDataFrame(lines, SCHEMA)).select(*got.columns)
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in batch.collect()])


def test_empty_table_reads_as_no_seconds(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    empty = sr.read_seconds(spark, os.path.join(root, "none"))
    assert empty.count() == 0
    assert empty.columns == [*sr.SECOND_KEYS, *sr.SUMMARY_COLUMNS]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_matches_batch_sql(spark, folder):
    got = sr.streaming_resample(spark, data_dir(folder))
    assert_matches_sql(got, duck(data_dir(folder)), pi.RESAMPLE_SECONDS_SQL)
