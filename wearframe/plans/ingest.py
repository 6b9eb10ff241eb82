"""Jobs over raw recording text and the file inventory, plus per-file timing
checks of the parsed sample lines.

The ``*_SQL`` constants state each result in plain SQL over the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearframe import config
from wearframe.functions.columns import DECIMAL_PATTERN, RECORDING_FILE_PATTERN
from wearframe.operators import timing
from wearframe.operators.copies import copied_files
from wearframe.plans.common import report, stored_table
from wearframe.sources import ingest, inventory, raw_text, sinks, tables

_STRIPPED = r"regexp_replace(line, '^\s+|\s+$', '', 'g')"
RAW_TOKENS_SQL = rf"""
WITH r0 AS (SELECT file_name, line_no, line, {_STRIPPED} AS s FROM raw_lines
            WHERE regexp_matches(file_name, '{RECORDING_FILE_PATTERN}')),
r AS (SELECT file_name, line_no, line,
             CASE WHEN s = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(s, '\s+') END AS t FROM r0)
"""


def _token_sql(column: str) -> str:
    token = f"t[(SELECT column_index FROM column_manifest WHERE column_name = '{column}')]"
    value = f"CASE WHEN regexp_matches({token}, '{DECIMAL_PATTERN}') THEN CAST({token} AS DOUBLE) END"
    return f"CAST({value} AS BIGINT)" if raw_text.SAMPLE_TYPES[column] == "bigint" else value


def parsed_lines_sql(columns=config.SAMPLE_VALUE_COLUMNS) -> str:
    values = ",\n       ".join(f"{_token_sql(c)} AS {c}" for c in columns)
    return RAW_TOKENS_SQL + rf"""
SELECT file_name AS source_file, line_no,
       CAST(regexp_extract(file_name, '(^|/)subject([0-9]+)\.dat$', 2) AS BIGINT) AS subject_id,
       lower(regexp_extract(file_name, '([^/]+)/[^/]+$', 1)) AS session,
       {values}
FROM r WHERE len(t) > 0
"""


PARSE_RAW_LINES_SQL = parsed_lines_sql()


def _positions(spark: SparkSession, data_dir: str) -> dict[str, int]:
    return raw_text.manifest_positions(tables.column_manifest(spark, data_dir))


def parse_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every recording file's text lines into typed samples and store
    them as the parsed samples table."""
    parsed = raw_text.parse_lines(tables.raw_lines(spark, data_dir), _positions(spark, data_dir))
    return stored_table(spark, data_dir, "parsed_samples", parsed)


QUARANTINE_RAW_LINES_SQL = RAW_TOKENS_SQL + rf""",
bad AS (SELECT DISTINCT r.file_name, r.line_no FROM r, column_manifest m
        WHERE NOT (regexp_matches(t[m.column_index], '{DECIMAL_PATTERN}') OR t[m.column_index] = 'NaN')),
q AS (SELECT r.file_name, r.line_no, r.line,
             CASE WHEN len(t) = 0 THEN 'blank'
                  WHEN len(t) < (SELECT MAX(column_index) FROM column_manifest) THEN 'short'
                  WHEN b.line_no IS NOT NULL THEN 'bad_token' END AS reason
      FROM r LEFT JOIN bad b ON r.file_name = b.file_name AND r.line_no = b.line_no)
SELECT * FROM q WHERE reason IS NOT NULL
"""


def quarantine_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store recording lines that cannot be parsed in full, with the reason,
    apart from the parsed samples."""
    bad = raw_text.quarantine_lines(tables.raw_lines(spark, data_dir), _positions(spark, data_dir))
    return stored_table(spark, data_dir, "quarantined_lines", bad)


INGEST_COLUMNS = ("source_file", "line_no", "subject_id", "session", "timestamp_s", "activity_id", "heart_rate_bpm")
INCREMENTAL_INGEST_SQL = parsed_lines_sql(INGEST_COLUMNS[4:])


def incremental_ingest(spark: SparkSession, data_dir: str, files_per_batch: int | None = None,
                       max_batches: int | None = None) -> DataFrame:
    """Add recording files not yet ingested to the stored samples table and
    return the table. Safe to stop and rerun at any point."""
    root = sinks.output_path(spark, data_dir, "ingest")
    stored = ingest.ingest(spark, tables.raw_lines(spark, data_dir), _positions(spark, data_dir), root,
                           files_per_batch, max_batches)
    return stored.select(*INGEST_COLUMNS)


COPIED_RECORDINGS_SQL = r"""
WITH c AS (SELECT DISTINCT file_name, trim(regexp_replace(line, '[ \t\r\n]+', ' ', 'g'), ' ') AS content FROM raw_lines),
l AS (SELECT * FROM c WHERE content <> ''),
n AS (SELECT file_name, COUNT(*) AS lines FROM l GROUP BY file_name),
s AS (SELECT a.file_name AS file_a, b.file_name AS file_b, COUNT(*) AS shared_lines
      FROM l a JOIN l b ON a.content = b.content AND a.file_name < b.file_name GROUP BY ALL)
SELECT file_a, file_b, x.lines::BIGINT AS lines_a, y.lines::BIGINT AS lines_b, shared_lines::BIGINT AS shared_lines,
       shared_lines / LEAST(x.lines, y.lines) AS contained
FROM s JOIN n x ON x.file_name = file_a JOIN n y ON y.file_name = file_b
"""


def copied_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of files that repeat each other's lines, backups included."""
    return copied_files(tables.raw_lines(spark, data_dir).select("file_name", "line"))


RECORDINGS_SQL = rf"""
WITH rec AS (SELECT path, size_bytes,
                    CAST(regexp_extract(path, '(^|/)subject([0-9]+)\.dat$', 2) AS BIGINT) AS subject_id,
                    regexp_extract(path, '([^/]+)/[^/]+$', 1) AS folder
             FROM recording_files WHERE regexp_matches(path, '{RECORDING_FILE_PATTERN}'))
"""

FILE_INVENTORY_SQL = RECORDINGS_SQL + """
SELECT subject_id, path, size_bytes FROM rec WHERE folder = 'Optional'
"""


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recording files in Optional folders with subject and size, empty files
    included, written as a report ordered by subject."""
    df = inventory.file_inventory(tables.recording_files(spark, data_dir))
    return report(spark, data_dir, "optional_file_inventory", df, ["subject_id", "path"])


SESSION_FILE_SUMMARY_SQL = RECORDINGS_SQL + """
SELECT lower(folder) AS session, COUNT(*)::BIGINT AS file_count, COUNT(DISTINCT subject_id)::BIGINT AS subject_count,
       list_sort(list(DISTINCT subject_id)) AS subjects
FROM rec GROUP BY lower(folder)
"""


def session_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recording files and subjects per session folder."""
    return inventory.session_file_summary(tables.recording_files(spark, data_dir))


SESSION_OVERLAP_SQL = RECORDINGS_SQL + """
SELECT subject_id FROM rec WHERE lower(folder) = 'protocol'
INTERSECT
SELECT subject_id FROM rec WHERE lower(folder) = 'optional'
"""


def session_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subjects recorded in both the protocol and the optional session."""
    return inventory.session_overlap(tables.recording_files(spark, data_dir))


FILE_LINES_SQL = """
WITH l AS (SELECT DISTINCT source_file, line_no, subject_id, session, timestamp_s, activity_id FROM sensor_samples)
"""

CHECK_TIME_ORDER_SQL = FILE_LINES_SQL + """
SELECT source_file, COUNT(*)::BIGINT AS lines,
       COUNT(*) FILTER (WHERE timestamp_s < prev)::BIGINT AS backward_steps,
       COUNT(*) FILTER (WHERE timestamp_s = prev)::BIGINT AS equal_steps,
       COUNT(*) FILTER (WHERE timestamp_s < prev) = 0 AS passed
FROM (SELECT *, LAG(timestamp_s) OVER (PARTITION BY source_file ORDER BY line_no) AS prev FROM l)
GROUP BY source_file
"""


def _file_lines(spark: SparkSession, data_dir: str, columns) -> DataFrame:
    return timing.distinct_file_lines(tables.sensor_samples(spark, data_dir), columns)


def check_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file, lines whose timestamp goes backwards or repeats."""
    return timing.time_order(_file_lines(spark, data_dir, ["timestamp_s"]))


RECORDING_PROFILE_SQL = FILE_LINES_SQL + """,
st AS (SELECT source_file, COUNT(*) AS nd, MIN(d) AS mn, MAX(d) AS mx
       FROM (SELECT source_file, timestamp_s - LAG(timestamp_s) OVER (PARTITION BY source_file ORDER BY timestamp_s) AS d
             FROM (SELECT DISTINCT source_file, timestamp_s FROM l))
       GROUP BY source_file),
lt AS (SELECT source_file, COUNT(*) FILTER (WHERE timestamp_s < mb) AS late
       FROM (SELECT *, MAX(timestamp_s) OVER (PARTITION BY source_file ORDER BY line_no
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb FROM l)
       GROUP BY source_file),
b AS (SELECT source_file, ANY_VALUE(subject_id) AS subject_id, ANY_VALUE(session) AS session,
             COUNT(*) AS row_count, MIN(timestamp_s) AS first_s, MAX(timestamp_s) AS last_s,
             COUNT(DISTINCT activity_id) AS activity_ids,
             COUNT(*) FILTER (WHERE activity_id IS NULL) AS null_activity_rows
      FROM l GROUP BY source_file)
SELECT b.source_file, subject_id, session, row_count::BIGINT AS row_count, first_s, last_s,
       mn AS min_step_s, mx AS max_step_s, (row_count - nd)::BIGINT AS duplicate_timestamps,
       late::BIGINT AS late_lines, activity_ids::BIGINT AS activity_ids, null_activity_rows::BIGINT AS null_activity_rows
FROM b JOIN st USING (source_file) JOIN lt USING (source_file)
"""


def recording_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per recording file: span, sampling steps, repeats, late lines, labels."""
    return timing.recording_profile(
        _file_lines(spark, data_dir, ["subject_id", "session", "timestamp_s", "activity_id"]))
