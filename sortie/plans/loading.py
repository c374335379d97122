"""Loading jobs for raw uploads: batch validation, typed rows, merges and exports."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from itertools import groupby
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sortie.config import CSV_WRITE_OPTIONS, TELEMETRY_COLUMNS
from sortie.operators import batches, sessions
from sortie.runtime import broadcast_if_small, output_dir, reliable_checkpoint
from sortie.sources import keyed, raw_logs, tables, versioned


class NoSessionFiles(FileNotFoundError):
    """No uploaded file matched the session file pattern."""


def classified_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_logs.classify_files(tables.log_files(spark, data_dir))


def session_lines(files: DataFrame) -> DataFrame:
    """Parsed data lines of every session file, stored once as a reliable checkpoint.

    The lines feed several aggregates and filters; storing them parses each
    file once and keeps the parsing expressions out of the later plans.
    """
    return reliable_checkpoint(raw_logs.parse_session_lines(files.where(F.col("is_session_file"))))


def statuses(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Stored per-batch status (small: one row per batch)."""
    return reliable_checkpoint(batches.batch_status(files, lines))


def raw_batch_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed telemetry rows of every batch that loads cleanly."""
    files = classified_files(spark, data_dir)
    lines = session_lines(files)
    return batches.loaded_telemetry(lines, broadcast_if_small(statuses(files, lines)))


def raw_batch_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per (batch, session) of the cleanly loaded batches."""
    files = classified_files(spark, data_dir)
    lines = session_lines(files)
    status = broadcast_if_small(statuses(files, lines))
    return batches.batch_sessions(batches.loaded_telemetry(lines, status), status)


def load_batches(files: DataFrame, out: str) -> DataFrame:
    """Validate every batch, then write the loaded ones' telemetry and sessions.

    Both tables are partitioned by ``batch_id`` and written with dynamic
    partition overwrite: a rerun replaces exactly the partitions of the
    batches it loads, and a rejected batch writes nothing, so its earlier
    output stays intact. A batch reloaded without data lines has no partition
    to replace; its stored status says that its earlier rows no longer count.
    Returns the per-batch status and load counts.
    """
    lines = session_lines(files)
    status = statuses(files, lines)
    small = broadcast_if_small(status)
    telemetry = batches.loaded_telemetry(lines, small)
    writer = {"partitionOverwriteMode": "dynamic"}
    telemetry.write.mode("overwrite").options(**writer).partitionBy("batch_id").parquet(f"{out}/telemetry")
    loaded = status.where(F.col("status") == "loaded")
    loaded.write.mode("overwrite").options(**writer).partitionBy("batch_id").parquet(f"{out}/status")
    with_rows = loaded.where(F.col("telemetry_rows") > 0).select("batch_id")
    # The schema is given, because a load may have stored no rows at all.
    stored = files.sparkSession.read.schema(telemetry.schema).parquet(f"{out}/telemetry").join(with_rows, "batch_id", "left_semi")
    batches.batch_sessions(stored, small).write.mode("overwrite").options(**writer).partitionBy("batch_id").parquet(
        f"{out}/sessions"
    )
    return status


def raw_batch_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load each upload batch into telemetry and sessions tables, rejecting defective batches whole."""
    return load_batches(classified_files(spark, data_dir), out_dir or output_dir(spark, "raw_batches"))


def load_log_folder(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Load one plain folder of ``S*.csv`` session logs and its optional ``manifest.json``.

    The folder may have any name. Without a session file this is an error.
    Lines and keys are checked before anything is written: a blank id, an
    unusable time or a repeated (session, second) key refuses the load, which
    then returns no rows and leaves the stored tables alone. Otherwise the
    ``telemetry``, ``sessions`` and ``load_counts`` tables under ``out`` are
    replaced together. Returns the sessions.
    """
    files = raw_logs.classify_files(raw_logs.read_log_folder(spark, folder, 0), folder_prefix=None)
    if files.where("is_session_file").isEmpty():
        raise NoSessionFiles(f"no file in {folder} matches the session file pattern S*.csv")
    lines = session_lines(files)
    status = statuses(files, lines)
    # All lines have the same batch_id, so a join that shuffles by it would give them all to one task.
    small = broadcast_if_small(status)
    loaded = batches.loaded_telemetry(lines, small)
    summary = batches.batch_sessions(loaded, small).drop("batch_id")
    if status.first()["status"] != "loaded":
        return spark.createDataFrame([], summary.schema)
    version = versioned.new_version(out)
    versioned.add_table(spark, version, "telemetry", loaded.drop("batch_id"))
    stored = versioned.add_table(spark, version, "sessions", summary)
    versioned.add_table(spark, version, "load_counts", status.select("telemetry_rows", "sessions"))
    versioned.make_current(spark, version)
    return stored


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data line of every readable session file, matched by column name, repeats kept."""
    files = classified_files(spark, data_dir)
    session_files = files.where(F.col("is_session_file"))
    if session_files.isEmpty():
        raise NoSessionFiles("no uploaded file matches the session file pattern S*.csv")
    lines = session_lines(files)
    return batches.readable_files(lines).select("path", *TELEMETRY_COLUMNS)


def csv_parse_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines with a blank session id or an unusable time offset."""
    return batches.parse_errors(session_lines(classified_files(spark, data_dir)))


def manifest_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each upload folder's manifest: presence, generation stamp and listed sessions."""
    return raw_logs.manifests_of(classified_files(spark, data_dir))


def telemetry_session_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the loaded batches into the tables stored in ``out_dir``: a session's later upload replaces its earlier rows."""
    return merge_batches(spark, out_dir or output_dir(spark, "telemetry_store"), classified_files(spark, data_dir))


def stored_telemetry(spark: SparkSession, store: str) -> keyed.KeyedTable:
    """Merged samples: for each session those of the latest batch that holds it, with its ``batch_id``."""
    return keyed.KeyedTable(spark, f"{store}/telemetry", batches.STORED_TELEMETRY_DDL)


def stored_sessions(spark: SparkSession, store: str) -> keyed.KeyedTable:
    """One row per session of :func:`stored_telemetry`."""
    return keyed.KeyedTable(spark, f"{store}/sessions", batches.STORED_SESSIONS_DDL)


def merge_batches(spark: SparkSession, store: str, files: DataFrame) -> DataFrame:
    """Merge uploaded batches into the telemetry and sessions tables under ``store``.

    A session in a cleanly loaded batch replaces its earlier rows, unless the
    store has it from a later batch. A batch that is loaded again without some
    session withdraws it. Only buckets with a change are written, and merging
    the same batches again writes nothing. Telemetry comes first and the
    sessions tell what is stored, so a broken run is made good by the next.
    Returns the merged telemetry.
    """
    telemetry, sessions_now = stored_telemetry(spark, store), stored_sessions(spark, store)
    lines = session_lines(files)
    status = statuses(files, lines)
    small = broadcast_if_small(status)
    known = sessions_now.read().select("session_id", F.col("batch_id").alias("known"))
    latest = batches.latest_per_session(batches.loaded_telemetry(lines, small))
    newer = latest.join(known, "session_id", "left").where("known is null or known <= batch_id").drop("known")
    uploaded = reliable_checkpoint(newer)
    summary = reliable_checkpoint(batches.batch_sessions(uploaded, small))
    reloaded = known.join(status.where("status = 'loaded'"), F.col("known") == F.col("batch_id"), "left_semi")
    gone = reliable_checkpoint(reloaded.join(summary, "session_id", "left_anti").select("session_id"))
    telemetry.replace(uploaded, gone)
    sessions_now.replace(summary, gone)
    return telemetry.read().select(*TELEMETRY_COLUMNS, "batch_id")


# Session ids made only of these characters name their log folder as written. Any other id
# (blanks, slashes, colons, empty text) is named by "~" and its hex code; such names never
# clash with a plain id, so every session keeps its own folder.
PLAIN_ID_PATTERN = r"^[A-Za-z0-9_.-]+$"


def log_folder_key(session_id: Column) -> Column:
    """The folder name part of a session's log: the id itself when plain, else ``~`` + hex."""
    return F.when(session_id.rlike(PLAIN_ID_PATTERN), session_id).otherwise(F.concat(F.lit("~"), F.hex(session_id)))


def session_log_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split the sample feed into one CSV log per session plus a manifest (see :func:`write_session_logs`)."""
    out = out_dir or output_dir(spark, "session_logs")
    return write_session_logs(tables.telemetry_samples(spark, data_dir), out)


def write_logs_to_disk(lines: DataFrame, folder: str) -> None:
    """Write ``(session, line)`` rows, sorted by session in each partition, to ``session=<key>`` folders on a shared disk.

    Each task opens its files itself. Spark's writer would begin several
    processes for each file and folder on a disk, to set permissions, and then
    move all folders one by one. A file appears under its name when it is
    whole, and a task that runs again replaces its files.
    """
    header = ",".join(TELEMETRY_COLUMNS) + "\n"

    def write(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = f"part-{TaskContext.get().partitionId():06d}.csv"
        rows = (row for part in parts for row in zip(part.column(0).to_pylist(), part.column(1).to_pylist()))
        for session, own in groupby(rows, lambda row: row[0]):
            log = f"{folder}/session={session}"
            os.makedirs(log, exist_ok=True)
            draft = f"{log}/.{name}-{uuid.uuid4().hex}"
            with open(draft, "w", encoding="utf-8", newline="") as out:
                out.write(header)
                out.writelines(f"{line}\n" for _, line in own)
            os.replace(draft, f"{log}/{name}")
        yield from ()

    lines.mapInArrow(write, "session string").write.format("noop").mode("overwrite").save()


def write_session_logs(telemetry: DataFrame, out: str) -> DataFrame:
    """Write one CSV log per session plus a manifest, replacing an earlier export in ``out``.

    Logs go to ``<out>/logs/session=<key>/`` (see :func:`log_folder_key`)
    with a header and the nine telemetry columns, rows in ``t_s`` order. The
    rows are range-partitioned on ``(key, t_s)``, so a very long session is
    written by several tasks as consecutive part files of its one folder
    instead of by one task. The manifest is written last, as JSON lines to
    ``<out>/manifest`` (one entry per session, each with the export's
    ``generated_at``) and returned.
    """
    keyed = telemetry.withColumn("session", log_folder_key(F.col("session_id")))
    ordered = keyed.repartitionByRange("session", "t_s").sortWithinPartitions("session", "t_s")
    store = telemetry.sparkSession.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS")
    on_disk = urlparse(out if urlparse(out).scheme else store).scheme == "file"
    # On a disk this only clears an earlier export.
    rows = ordered.limit(0) if on_disk else ordered
    rows.write.mode("overwrite").partitionBy("session").options(**CSV_WRITE_OPTIONS).csv(f"{out}/logs")
    if on_disk:
        options = {k: str(v).lower() if isinstance(v, bool) else v for k, v in CSV_WRITE_OPTIONS.items()}
        line = F.to_csv(F.struct(*TELEMETRY_COLUMNS), options).alias("line")
        write_logs_to_disk(ordered.select("session", line), re.sub("^file:/+", "/", f"{out}/logs"))
    stamp = F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    manifest = telemetry.groupBy("session_id").agg(
        (F.max("t_s") + 1).alias("duration_s"), F.count(F.lit(1)).alias("rows")
    ).select(
        "session_id",
        "duration_s",
        "rows",
        F.concat(F.lit(f"{out}/logs/session="), log_folder_key(F.col("session_id"))).alias("file"),
        stamp.alias("generated_at"),
    )
    manifest = reliable_checkpoint(manifest)
    manifest.write.mode("overwrite").json(f"{out}/manifest")
    return manifest.select("session_id", "duration_s", "rows", "file")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)

MANIFEST_SCAN_SQL = """WITH f AS (
  SELECT batch_id, path, content,
    regexp_extract(path, '([^/]*)$', 1) AS name,
    regexp_extract(regexp_extract(path, '^(.*)/[^/]*$', 1), '([^/]*)$', 1) AS parent
  FROM log_files
),
m AS (
  SELECT batch_id, content FROM f WHERE parent = 'b' || batch_id AND name = 'manifest.json'
)
SELECT b.batch_id, m.batch_id IS NOT NULL AS has_manifest,
  coalesce(json_extract_string(m.content, '$.generated_at'), '') AS generated_at,
  coalesce(json_array_length(m.content, '$.sessions'), 0)::BIGINT AS listed_sessions
FROM (SELECT DISTINCT batch_id FROM log_files) b LEFT JOIN m USING (batch_id)"""
