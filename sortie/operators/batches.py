"""Upload batches of raw session files: validation, loading and merging.

A batch is every file with one ``batch_id``. It loads only when it is whole:
it has session files, no data line has a blank session id or an unusable
time, and no ``(session_id, t_s)`` key repeats inside it. A later loaded
batch replaces every earlier row of each session it contains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortie.config import TELEMETRY_COLUMNS
from sortie.operators import sessions
from sortie.sources import raw_logs

STATUS_ORDER = ("no_files", "blank_id", "bad_time", "duplicate_key", "loaded")

# Telemetry as stored by batch; given when reading, since a store may hold no rows yet.
STORED_TELEMETRY_DDL = (
    "session_id STRING, t_s BIGINT, voltage_v DOUBLE, current_a DOUBLE, temp_c DOUBLE, cpu_load_pct DOUBLE, "
    "link_q DOUBLE, event STRING, fail_reason STRING, batch_id BIGINT"
)

STORED_SESSIONS_DDL = (
    "session_id STRING, duration_s BIGINT, had_fail INT, fail_reason STRING, first_fail_t_s BIGINT, "
    "generated_at STRING, batch_id BIGINT"
)


def batch_status(files: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per batch: status, data lines and sessions (0 unless loaded), manifest stamp.

    ``files`` is classified (see :func:`sortie.sources.raw_logs.classify_files`)
    and ``lines`` its parsed session lines. The checks are one cascade of
    aggregates: per key, then per batch, each combined map-side.
    """
    per_key = lines.groupBy("batch_id", "session_id", "t_s").agg(
        F.count(F.lit(1)).alias("_c"),
        F.max(F.col("blank_id").cast("int")).alias("_blank"),
        F.max(F.col("bad_time").cast("int")).alias("_bad"),
    )
    valid = (F.col("_blank") == 0) & (F.col("_bad") == 0)
    per_batch = per_key.groupBy("batch_id").agg(
        F.sum("_c").alias("_lines"),
        F.max("_blank").alias("_any_blank"),
        F.max("_bad").alias("_any_bad"),
        F.max(F.when(valid, F.col("_c"))).alias("_max_copies"),
        F.count_distinct(F.when(valid, F.col("session_id"))).alias("_sessions"),
    )
    n_files = files.groupBy("batch_id").agg(F.count_if(F.col("is_session_file")).alias("_files"))
    stamps = raw_logs.manifests_of(files).select("batch_id", "generated_at")
    joined = n_files.join(per_batch, "batch_id", "left").join(stamps, "batch_id", "left")
    status = (
        F.when(F.col("_files") == 0, F.lit("no_files"))
        .when(F.coalesce(F.col("_any_blank"), F.lit(0)) > 0, F.lit("blank_id"))
        .when(F.coalesce(F.col("_any_bad"), F.lit(0)) > 0, F.lit("bad_time"))
        .when(F.coalesce(F.col("_max_copies"), F.lit(0)) > 1, F.lit("duplicate_key"))
        .otherwise(F.lit("loaded"))
    )
    loaded = status == "loaded"
    return joined.select(
        "batch_id",
        status.alias("status"),
        F.when(loaded, F.coalesce("_lines", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("telemetry_rows"),
        F.when(loaded, F.coalesce("_sessions", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("sessions"),
        F.coalesce(F.col("generated_at"), F.lit("")).alias("generated_at"),
    )


def loaded_telemetry(lines: DataFrame, status: DataFrame) -> DataFrame:
    """Typed telemetry rows of the loaded batches, with ``batch_id``."""
    ok = status.where(F.col("status") == "loaded").select("batch_id")
    return lines.join(ok, "batch_id", "left_semi").select("batch_id", *TELEMETRY_COLUMNS)


def batch_sessions(telemetry: DataFrame, status: DataFrame) -> DataFrame:
    """One sessions row per (batch, session) of loaded telemetry, stamped with the batch's manifest."""
    summary = sessions.session_rollup(telemetry, ("batch_id", "session_id"))
    stamped = summary.join(status.select("batch_id", "generated_at"), "batch_id", "left")
    return stamped.select(
        "batch_id",
        "session_id",
        "duration_s",
        "had_fail",
        "fail_reason",
        "first_fail_t_s",
        F.coalesce("generated_at", F.lit("")).alias("generated_at"),
    )


def latest_per_session(rows: DataFrame) -> DataFrame:
    """Rows of the largest ``batch_id`` present for each session (a later upload wins).

    Applying batches in ascending order, each replacing its sessions' rows,
    leaves exactly these rows; the result does not depend on the order in
    which batches were applied, and applying one twice changes nothing.
    """
    latest = rows.groupBy("session_id").agg(F.max("batch_id").alias("batch_id"))
    return rows.join(latest, ["session_id", "batch_id"], "left_semi")


def readable_files(lines: DataFrame) -> DataFrame:
    """Lines of files none of whose lines has a blank id or an unusable time."""
    bad = lines.where(F.col("blank_id") | F.col("bad_time")).select("path").distinct()
    return lines.join(bad, "path", "left_anti")


def parse_errors(lines: DataFrame) -> DataFrame:
    """One row per (line, problem): blank ids and unusable times, with the field as written."""
    blank = lines.where("blank_id").select(
        "path", "line_no", F.lit("blank_id").alias("problem"), F.coalesce("raw_session_id", F.lit("")).alias("value")
    )
    bad = lines.where("bad_time").select(
        "path", "line_no", F.lit("bad_time").alias("problem"), F.coalesce("raw_t_s", F.lit("")).alias("value")
    )
    return blank.unionByName(bad)
