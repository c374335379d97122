"""Raw session logs: CSV files uploaded in batch folders, parsed by header name.

Files arrive as rows of ``(batch_id, path, content)``: the ``log_files``
table, or a folder read with ``wholetext`` (one row per file, see
:func:`read_log_folder`). Each file is one session, so splitting its text
into lines is a narrow, per-row operation. Fields are parsed with Spark's
CSV parser (``from_csv``, which handles quoting) into a generic list of text
fields, and each column is then picked by its position in the file's own
header, so reordered, extra or missing columns are matched by name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sortie.config import SENSOR_COLUMNS
from sortie.sources.manifests import MANIFEST_SCHEMA

# A quote inside a quoted field is doubled, as CSV writers do.
_CSV_OPTIONS = {"mode": "PERMISSIVE", "escape": '"'}

# A decimal number as written: optional sign, digits with an optional fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# Session file names (case-sensitive) and the manifest's name.
SESSION_FILE_PATTERN = r"^S.*\.csv$"
MANIFEST_NAME = "manifest.json"


def read_log_folder(spark: SparkSession, pattern: str, batch_id: int | None = None) -> DataFrame:
    """Files matching ``pattern`` as ``(batch_id, path, content)`` rows, one per file.

    Reads each file whole, so a file's lines stay together and in order.
    Raises when nothing matches (the glob is resolved by Spark).
    """
    df = spark.read.text(pattern, wholetext=True)
    return df.select(
        F.lit(batch_id).cast("bigint").alias("batch_id"),
        F.col("_metadata.file_path").alias("path"),
        F.col("value").alias("content"),
    )


def _file_parts(path: Column) -> tuple[Column, Column]:
    name = F.regexp_extract(path, r"([^/]*)$", 1)
    parent = F.regexp_extract(path, r"^(.*)/[^/]*$", 1)
    return name, F.regexp_extract(parent, r"([^/]*)$", 1)


def classify_files(files: DataFrame, folder_prefix: str | None = "b") -> DataFrame:
    """Add ``is_session_file`` and ``is_manifest``.

    A batch's folder is named ``<folder_prefix><batch_id>``; only files
    directly inside it count (sub-folders such as ``backup/`` are ignored).
    Session files match ``S*.csv`` case-sensitively. With no prefix every
    file counts, whatever its folder is called.
    """
    name, parent = _file_parts(F.col("path"))
    direct = F.lit(True) if folder_prefix is None else parent == F.concat(F.lit(folder_prefix), F.col("batch_id").cast("string"))
    return files.withColumn("is_session_file", direct & name.rlike(SESSION_FILE_PATTERN)).withColumn(
        "is_manifest", direct & (name == MANIFEST_NAME)
    )


def _as_array(parsed: str, width: int) -> Column:
    return F.array(*[F.col(parsed)[f"f{i}"] for i in range(width)])


def _widest_header(session_files: DataFrame) -> int:
    """Most fields that any file's header line can have."""
    header = F.substring_index("content", "\n", 1)
    return session_files.agg(F.max(F.size(F.split(header, ",")))).first()[0] or 1


def _pick(header: Column, fields: Column, name: str) -> Column:
    idx = F.array_position(header, name)
    return F.when(idx > 0, F.element_at(fields, idx.cast("int")))


def _decimal(text: Column) -> Column:
    return F.coalesce(text.rlike(DECIMAL_PATTERN), F.lit(False))


def parse_session_lines(session_files: DataFrame) -> DataFrame:
    """One row per data line of every session file, typed, with line checks.

    Columns: ``batch_id, path, line_no`` (header is line 1), the raw
    ``raw_session_id`` and ``raw_t_s`` text, the typed telemetry columns, and
    ``blank_id`` / ``bad_time`` flags. Lines end in LF or CRLF; empty lines
    (such as the one after the final line end) are not data lines.
    """
    width = _widest_header(session_files)
    schema = ", ".join(f"f{i} STRING" for i in range(width))
    # A stored table may hold very many files in few scan tasks; dealt anew, a task has a bounded share of the text.
    files = session_files.select("batch_id", "path", "content").hint("rebalance", "path")
    lines = files.select(
        "batch_id", "path", F.split(F.regexp_replace(F.col("content"), "\r\n", "\n"), "\n").alias("_lines")
    )
    # Each step is its own projection so the CSV parser runs once per line.
    exploded = lines.select(
        "batch_id",
        "path",
        F.from_csv(F.element_at("_lines", 1), schema, _CSV_OPTIONS).alias("_hs"),
        F.posexplode(F.slice("_lines", 2, F.greatest(F.size("_lines") - 1, F.lit(1)))).alias("_pos", "_line"),
    ).where(F.col("_line") != "")
    parsed = exploded.select(
        "batch_id", "path", "_pos", "_hs", F.from_csv(F.col("_line"), schema, _CSV_OPTIONS).alias("_s")
    )
    staged = parsed.select("batch_id", "path", "_pos", _as_array("_hs", width).alias("_header"), _as_array("_s", width).alias("_f"))
    h, f = F.col("_header"), F.col("_f")
    sid = _pick(h, f, "session_id")
    t_raw = _pick(h, f, "t_s")
    # A number too large for a second is unusable like any other junk.
    t_s = F.when(_decimal(t_raw), t_raw.try_cast("decimal(38,9)").try_cast("bigint"))
    event = _pick(h, f, "event")
    sensors = {c: _pick(h, f, c) for c in SENSOR_COLUMNS}
    return staged.select(
        "batch_id",
        "path",
        (F.col("_pos") + 2).cast("bigint").alias("line_no"),
        sid.alias("raw_session_id"),
        t_raw.alias("raw_t_s"),
        sid.alias("session_id"),
        t_s.alias("t_s"),
        *[F.when(_decimal(v), v.cast("double")).alias(c) for c, v in sensors.items()],
        F.when(event != "", event).alias("event"),
        F.coalesce(_pick(h, f, "fail_reason"), F.lit("")).alias("fail_reason"),
        (sid.isNull() | (sid == "")).alias("blank_id"),
        t_s.isNull().alias("bad_time"),
    )


def manifests_of(files: DataFrame) -> DataFrame:
    """Per batch: ``has_manifest``, ``generated_at`` ("" when missing) and ``listed_sessions``."""
    batches = files.select("batch_id").distinct()
    docs = (
        files.where(F.col("is_manifest"))
        .select("batch_id", F.from_json("content", MANIFEST_SCHEMA).alias("doc"))
        .groupBy("batch_id")
        .agg(F.first("doc", ignorenulls=True).alias("doc"), F.count(F.lit(1)).alias("_n"))
    )
    out = batches.join(docs, "batch_id", "left")
    return out.select(
        "batch_id",
        F.coalesce(F.col("_n") > 0, F.lit(False)).alias("has_manifest"),
        F.coalesce(F.col("doc.generated_at"), F.lit("")).alias("generated_at"),
        F.when(F.col("doc.sessions").isNull(), F.lit(0)).otherwise(F.size("doc.sessions")).cast("bigint").alias(
            "listed_sessions"
        ),
    )
